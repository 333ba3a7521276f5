import struct
from collections import Counter

from ludomart.jobs import layers
from tests import catalogues
from tests.support import assert_rows_equal, to_row_tuples, run_named_query


def legacy_id(*values):
    """Compute the legacy ID: Murmur3 with seed 42, mixing each tail byte as a signed block."""

    def rotate_left(word, bits):
        word %= 2**32
        return word << bits | word >> 32 - bits

    data = "\x01".join(value for value in values if value is not None).encode()
    state = 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state - (state >> 31 << 32)) % (2**31 - 1)


def test_crosswalk_matches_legacy_surrogate_keys(spark, awkward):
    keys = to_row_tuples(
        run_named_query(awkward, "silver_build"), ["title", "platform_code"]
    )
    expected = [(*key, *map(legacy_id, key), legacy_id(*key)) for key in keys]
    assert_rows_equal(layers.surrogate_key_compat(spark, awkward), expected)


def test_reports_surrogate_key_collisions_and_join_fanout(spark, tmp_path):
    ids = {title: legacy_id(title) for title in (f"Quest {i}" for i in range(100_000))}
    ((colliding_id, _),) = Counter(ids.values()).most_common(1)
    title_a, title_b = (title for title in ids if ids[title] == colliding_id)
    listings = [
        (title_a, "A", "1.5"),
        (title_a, "B", "2"),
        (title_b, "A", None),
        ("Alone", "A", "9"),
    ]
    listings += [(None, "A", "4"), ("  ", "A", "3")]
    records = [
        {"file_id": 1, "title": t, "console": c, "total_sales": s}
        for t, c, s in listings
    ]
    assert_rows_equal(
        layers.surrogate_key_collisions(
            spark, catalogues.write(tmp_path, game_listings=records)
        ),
        [
            (title_a, colliding_id, 2, 2, 2, 3.5),
            (title_b, colliding_id, 2, 1, 1, 0.0),
            (None, legacy_id(""), 2, 1, 0, 0.0),
            ("", legacy_id(""), 2, 1, 1, 3.0),
        ],
    )
