from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, length, lit, nullifzero, repeat

from ludomart.operators import joins
from ludomart.runtime.scratch import materialize
from tests.support import assert_rows_equal, get_executed_plan, to_row_tuples


def test_unmatched_lookup_key_uses_fallback(spark):
    df = spark.createDataFrame([("A1",), ("a1",), (None,)], "code string")
    lookup_df = spark.createDataFrame(
        [("A1", "Alpha", "First")], ["code", "name", "kin"]
    )
    assert_rows_equal(
        joins.enrich_with_lookup(
            df, lookup_df, "code", {"name": col("code"), "kin": None}
        ),
        [("A1", "Alpha", "First"), ("a1", "a1", None), (None, None, None)],
    )


def test_alias_resolution_is_not_transitive(spark):
    aliases_df = spark.createDataFrame(
        [("a", "b"), ("b", "c")], "firm string, owner string"
    )
    df = spark.createDataFrame([("a",), ("z",), (None,)], "firm string")
    resolved_df = joins.resolve_aliases(df, "firm", aliases_df, "owner")
    assert_rows_equal(resolved_df, [("a", "b"), ("z", "z"), (None, None)])


def test_adds_lineage_from_constants_with_explicit_load_time(spark):
    load_time = datetime(2025, 1, 2, tzinfo=UTC)
    lineage_df = joins.add_lineage(
        spark.range(1), {"name": "x"}, ["name", "url"], "loaded", load_time
    )
    assert to_row_tuples(lineage_df) == [(0, "x", None, load_time)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("budget", "is_broadcast"), [(2 * 10**6, True), (10**6, False)]
)
def test_file_registry_is_broadcast_only_if_strings_fit_budget(
    spark, monkeypatch, budget, is_broadcast
):
    monkeypatch.setattr(joins, "broadcast_budget", lambda spark: budget)
    files_df = spark.range(1000).toDF("file_id")
    registry_df = materialize(files_df.withColumn("url", lit("x" * 1000)), "register")
    lineage_df = joins.add_lineage(files_df, registry_df, ["url"], "loaded")
    assert ("Broadcast" in get_executed_plan(lineage_df)) == is_broadcast
    assert_rows_equal(lineage_df.drop("loaded"), registry_df)


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", "")], "x string, y string"
    )
    right_df = spark.createDataFrame([("a", None)] * 2, "x string, y string")
    assert_rows_equal(
        joins.null_safe_semi_join(left_df, right_df, ["x", "y"]), [("a", None)]
    )
    assert_rows_equal(
        joins.unmatched_rows(left_df, right_df, ["x", "y"]), [(None, "a"), ("a", "")]
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    title_expr = concat(repeat(lit("Long "), 2000), col("id").cast("string"))
    titles_df = materialize(
        spark.range(5000, numPartitions=1).withColumn("title", title_expr), "titles"
    )
    enriched_df = joins.enrich_with_lookup(
        spark.range(10**6), titles_df, "id", {"title": None}
    )
    assert "Broadcast" not in get_executed_plan(enriched_df.agg(F.max(length("title"))))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("giant_rows", "remedy"), [(1000, "Broadcast"), (10**6, "skew=true")]
)
def test_aggregate_enrichment_uses_broadcast_or_skew_join_for_hot_keys(
    spark, monkeypatch, giant_rows, remedy
):
    monkeypatch.setattr(joins, "GIANT_ROWS", giant_rows)
    df = spark.range(30_000).withColumn("key", nullifzero(least("id", lit(3000))))
    counts_df = df.groupBy("key").count()
    enriched_df = joins.enrich_with_aggregates(
        df, counts_df, "key", {"count": lit(0)}, size="count"
    )
    assert remedy in get_executed_plan(enriched_df)
    assert_rows_equal(
        enriched_df.groupBy("count").count(), [(0, 1), (1, 2999), (27_000, 27_000)]
    )
