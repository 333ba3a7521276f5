"""Tests that approximate results are within their documented error bounds."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when
from ludomart.jobs import estimates
from ludomart.jobs.sql import statement
from ludomart.operators import sketches
from ludomart.schema import RAW_COLUMNS, RAW_NAME_COLUMNS
from tests.support import to_row_tuples, run_sql


def test_approx_cardinality_is_within_tolerance(spark, any_catalogue):
    raw = run_sql(any_catalogue, "FROM game_listings")
    profile = to_row_tuples(estimates.approx_cardinality_profile(spark, any_catalogue))
    assert [column for column, *_ in profile] == list(RAW_COLUMNS)
    for column, non_null_count, estimate in profile:
        values = raw[column].drop_null()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.03)


def test_approx_frequent_values_are_within_tolerance(spark, any_catalogue):
    raw = run_sql(any_catalogue, "FROM game_listings")
    exact_counts = Counter(
        (name, value)
        for name in RAW_NAME_COLUMNS
        for value in raw[name].drop_null().to_pylist()
    )
    frequent_values = to_row_tuples(
        estimates.approx_frequent_values(spark, any_catalogue)
    )
    actual = {(column, value): count for column, value, count in frequent_values}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(raw)
    } <= set(actual)
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.008 * len(raw)
        assert estimate == pytest.approx(exact_counts[key], abs=0.002 * len(raw))


def test_approx_titles_rollup_is_within_tolerance(spark, any_catalogue):
    exact_rollup = run_sql(
        any_catalogue,
        f"""
        SELECT ['cell', 'family', 'decade', 'all'][grouping(platform_family, decade) + 1],
            platform_family, decade, count(*), count(DISTINCT title)
        FROM ({statement("flat")})
        WHERE title IS NOT NULL AND platform_family IS NOT NULL AND decade IS NOT NULL
        GROUP BY CUBE (platform_family, decade)
        """,
    )
    actual, expected = (
        {row[:-1]: row[-1] for row in to_row_tuples(table)}
        for table in (
            estimates.approx_titles_rollup(spark, any_catalogue),
            exact_rollup,
        )
    )
    assert actual == pytest.approx(expected, rel=0.03)


@pytest.mark.usefixtures("as_if_large")
def test_merges_sketches_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    name_col = when(col("id") % 50 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(200_000, numPartitions=8).select(name_col.alias("name"))
    assert to_row_tuples(sketches.profile_approx_cardinality(df, ["name"])) == [
        ("name", 200_000, pytest.approx(196_001, rel=0.03))
    ]
    assert to_row_tuples(sketches.approx_frequent_values(df, ["name"])) == [
        ("name", "hot", pytest.approx(4000, abs=200))
    ]
