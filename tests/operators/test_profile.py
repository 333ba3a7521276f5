import pytest
from pyspark.sql.functions import col, expr, when

from ludomart.operators import profile
from tests.support import assert_rows_equal, to_row_tuples, measure_shuffle_write_bytes


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("a", 0), ("A", None), ("", None)], "name string, size int"
    )


def test_count_metrics(rows):
    assert to_row_tuples(profile.row_count(rows)) == [(3,)]
    assert to_row_tuples(
        profile.count_by_condition(rows, {"zero": col("size") == 0})
    ) == [(1,)]
    assert to_row_tuples(
        profile.profile_cardinality(rows, {"n": "name", "s": "size"})
    ) == [(3, 3, 1)]
    assert to_row_tuples(profile.reconcile_row_counts(rows, rows.limit(1), {})) == [
        (3, 1, 2)
    ]


def test_empty_string_and_zero_are_not_null(rows):
    assert to_row_tuples(profile.null_profile(rows)) == [
        ("size", 2, 66.7),
        ("name", 0, 0.0),
    ]


def test_preaggregated_null_profile_matches_joined_rows(spark, rows):
    lookup_df = spark.createDataFrame(
        [(0, "zero", None), (7, "", 1)], "size int, word string, n int"
    )
    duplicated_df = rows.union(rows).replace("A", None)
    expected = [
        ("n", 6, 100.0),
        ("size", 4, 66.7),
        ("word", 4, 66.7),
        ("name", 2, 33.3),
    ]
    assert (
        to_row_tuples(profile.profile_joined_nulls(duplicated_df, lookup_df, "size"))
        == expected
    )
    empty_profile_df = profile.profile_joined_nulls(rows.limit(0), lookup_df, "size")
    assert to_row_tuples(empty_profile_df) == [
        (name, 0, None) for name in ("n", "name", "size", "word")
    ]


def test_table_census_includes_empty_tables(rows):
    stats_df = profile.table_census(
        {"full": rows, "bare": rows.limit(0)}, sums={"full": "size"}
    )
    assert_rows_equal(stats_df, [("full", 3, 0.0), ("bare", 0, None)])


def test_contents_are_compared_as_multisets_in_both_directions(rows):
    left_df = rows.union(rows.filter("name = 'A'"))
    right_df = rows.replace("a", "b")
    assert to_row_tuples(profile.compare_contents(left_df, right_df)) == [
        (4, 3, 2, 1, False)
    ]
    assert to_row_tuples(profile.compare_contents(rows, right_df, ["name"])) == [
        (3, 3, 0, 0, True)
    ]


def test_comparison_is_sensitive_to_null_position(spark):
    schema = "x string, y string, z array<string>"
    left_df = spark.createDataFrame(
        [("a", None, None), (None, None, ["a", None])], schema
    )
    right_df = spark.createDataFrame(
        [(None, "a", None), (None, None, [None, "a"])], schema
    )
    assert to_row_tuples(profile.compare_contents(left_df, right_df)) == [
        (2, 2, 2, 2, False)
    ]


def test_detects_single_changed_row_without_full_shuffle(spark):
    left_df = spark.range(50_000, numPartitions=1).withColumn(
        "text", expr("sha2(string(id), 512)")
    )
    right_df = left_df.withColumn("text", when(col("id") != 77, col("text")))
    results = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: results.extend(
            to_row_tuples(profile.compare_contents(left_df, right_df))
        ),
    )
    assert results == [(50_000, 50_000, 1, 1, False)]
    assert (
        shuffle_bytes
        < measure_shuffle_write_bytes(spark, left_df.repartition(8).toArrow) / 4
    )
