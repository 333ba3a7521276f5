import pytest

from ludomart.functions.keys import digest_key, hash_key, legacy_key
from tests.support import to_row_tuples

AMBIGUOUS_KEYS = [
    ("ab", "c"),
    ("a", "bc"),
    ("a", None),
    (None, "a"),
    ("a", ""),
    (None, None),
    ("", ""),
]


@pytest.mark.parametrize("key", [hash_key, digest_key])
def test_ambiguous_composite_keys_do_not_collide(spark, key):
    ids = to_row_tuples(
        spark.createDataFrame(AMBIGUOUS_KEYS, "a string, b string").select(
            key("a", "b")
        )
    )
    assert len(set(ids) - {(None,)}) == len(AMBIGUOUS_KEYS)


def test_legacy_ids_skip_nulls(spark):
    keys_df = spark.createDataFrame(
        [("ABC", None), (None, "ABC")], "a string, b string"
    )
    assert to_row_tuples(keys_df.select(legacy_key("a", "b"))) == [(1389880815,)] * 2
