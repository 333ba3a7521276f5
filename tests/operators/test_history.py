from datetime import timedelta

from ludomart.operators.history import TIME_BUCKET_SECONDS, build_scd2_history
from tests.catalogues import BASE_TIME
from tests.support import assert_rows_equal


def bucket_timestamp(bucket_offset):
    return BASE_TIME + timedelta(seconds=bucket_offset * TIME_BUCKET_SECONDS)


def build_history(spark, *changes):
    rows = [
        (None, value, bucket_timestamp(offset), seq)
        for seq, (offset, value) in enumerate(changes)
    ]
    changes_df = spark.createDataFrame(
        rows, "key string, value int, time timestamp, number int"
    )
    return build_scd2_history(changes_df, ["key"], ["value"], "time", "number").drop(
        "key"
    )


def test_unchanged_version_spans_time_buckets(spark):
    assert_rows_equal(
        build_history(spark, (0, 1), (0.5, 1), (1, 1), (5, 1), (5.5, 2), (9, 2)),
        [
            (1, 1, bucket_timestamp(0), bucket_timestamp(5.5), False),
            (2, 2, bucket_timestamp(5.5), None, True),
        ],
    )


def test_null_and_reverted_values_create_new_versions(spark):
    assert_rows_equal(
        build_history(spark, (3, None), (0, None), (0.5, 1)),
        [
            (1, None, bucket_timestamp(0), bucket_timestamp(0.5), False),
            (2, 1, bucket_timestamp(0.5), bucket_timestamp(3), False),
            (3, None, bucket_timestamp(3), None, True),
        ],
    )


def test_timestamp_ties_keep_highest_sequence_number(spark):
    assert_rows_equal(
        build_history(spark, (0, 1), (1, 2), (1, 1)),
        [(1, 1, bucket_timestamp(0), None, True)],
    )
