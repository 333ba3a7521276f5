"""Top platforms per decade, maintained incrementally from the update feed.

Each micro-batch adds its upserted records to running totals and retracts the records they replace.
Totals are decimals, so retractions cause no floating-point drift and no full recompute is needed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from ludomart.analytics.questions import decade_leaders
from ludomart.functions.exact import split_figure
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.derive import decade_label, extract_year
from ludomart.operators.rows import filter_present, union_all
from ludomart.plans import merge, silver
from ludomart.runtime.scratch import materialized
from ludomart.runtime.session import run_concurrently
from ludomart.schema import LISTING_KEY
from ludomart.sources.warehouse import TableVersion, Warehouse
from ludomart.streaming import batches

COUNTED_RECORDS = "live.counted_records"
PLATFORM_TOTALS = "live.platform_totals"
DECADE_LEADERS = "live.decade_leaders"


def track_decade_leaders(
    updates: DataFrame,
    warehouse: Warehouse,
    platforms: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain rankings in `live.decade_leaders`, counting only the best record per listing."""

    def stage_rankings(upserts_df: DataFrame) -> list[TableVersion]:
        previous_df = warehouse.find(PLATFORM_TOTALS)
        totals_version = warehouse.stage(
            PLATFORM_TOTALS, _update_platform_totals(previous_df, upserts_df, platforms)
        )
        sales = zeroifnull("held").cast("double") + col("rest")
        leaders_df = decade_leaders(
            warehouse.load(totals_version).withColumn("sales", sales)
        )
        rankings_df = leaders_df.select(
            "decade", "position", "platform", "listings", "sales"
        )
        return [totals_version, warehouse.stage(DECADE_LEADERS, rankings_df)]

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        existing_df = merge.read_affected_buckets(warehouse, COUNTED_RECORDS, batch_df)
        with materialized(
            merge.winning_updates(existing_df, batch_df), "winning-updates"
        ) as upserts_df:
            records_df = upserts_df.drop("replaced")
            records_version, ranking_versions = run_concurrently(
                warehouse.spark,
                partial(
                    warehouse.stage_upsert, COUNTED_RECORDS, records_df, LISTING_KEY
                ),
                partial(stage_rankings, upserts_df),
            )
        return [records_version, *ranking_versions]

    return batches.start(updates, warehouse, "decade_leaders", stage_batch, every)


def _update_platform_totals(
    previous_df: DataFrame | None, upserts_df: DataFrame, platforms: DataFrame
) -> DataFrame:
    signed_dfs = [
        upserts_df.withColumn("sign", lit(1)),
        upserts_df.select("replaced.*", lit(-1).alias("sign")),
    ]
    enriched_df = (
        filter_present(union_all(signed_dfs), ["total_sales", "release_date"])
        .transform(extract_year, "release_date", "year")
        .transform(decade_label, "year", "decade")
        .transform(silver.with_platform, platforms)
    )
    group_keys = ["decade", "platform"]
    measures = ["listings", "held", "rest"]
    signed_sales = split_figure(col("sign") * col("total_sales"))
    deltas_df = enriched_df.select(*group_keys, "sign", *signed_sales).toDF(
        *group_keys, *measures
    )
    combined_df = (
        deltas_df if previous_df is None else previous_df.unionByName(deltas_df)
    )
    totals_df = aggregate_by(
        combined_df, group_keys, **{name: F.sum(name) for name in measures}
    )
    return totals_df.filter(col("listings") > 0)
