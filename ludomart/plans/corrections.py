"""Warehouse corrections: withdrawing source files and restating curated lookup tables.

Each correction produces the same result as a full rebuild and publishes its tables atomically,
so an interrupted run is safe to retry.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from ludomart.operators import sieve
from ludomart.operators.joins import broadcast_if_small
from ludomart.operators.rows import union_all
from ludomart.operators.star import build_dimension
from ludomart.plans import gold, merge, silver
from ludomart.runtime.scratch import materialized
from ludomart.runtime.session import run_concurrently
from ludomart.schema import (
    BRONZE_SALES,
    DERIVED_COLUMNS,
    FACT_SALES,
    LISTING_KEY,
    PLATFORM_LOOKUP,
    SILVER_SALES,
)
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import Warehouse

WITHDRAWN_RECORDS = "bronze.withdrawn_records"


def withdraw_files(warehouse: Warehouse, files_df: DataFrame, lookups: Lookups) -> None:
    """Quarantine the bronze records of each `file_id` and roll them back in all layers.

    Only listings whose best record came from a withdrawn file are recomputed. Each falls back to
    its next best record, or is deleted if none remains.
    """
    merge.require_current_star(warehouse)
    bronze_df = warehouse.read(BRONZE_SALES)
    files_df = broadcast_if_small(files_df.select("file_id"))
    staged_bronze, staged_withdrawn = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.stage,
            BRONZE_SALES,
            bronze_df.join(files_df, "file_id", "left_anti"),
        ),
        partial(
            warehouse.stage,
            WITHDRAWN_RECORDS,
            bronze_df.join(files_df, "file_id", "left_semi"),
        ),
    )
    affected_df = warehouse.read(SILVER_SALES).join(files_df, "file_id", "left_semi")
    with materialized(affected_df.select(*LISTING_KEY), "orphaned") as stale_keys_df:
        remaining_df = silver.clean_records(
            silver.union_bronze_updates(warehouse, warehouse.load(staged_bronze))
        )
        replacements_df = silver.best_records(
            sieve.bloom_semi_join(remaining_df, stale_keys_df, LISTING_KEY)
        )
        with materialized(
            silver.enrich_listings(replacements_df, lookups), "successors"
        ) as changed_df:
            staged_star = merge.stage_star(warehouse, changed_df, stale_keys_df)
    warehouse.publish(
        staged_bronze,
        warehouse.appended(staged_withdrawn),
        *staged_star,
        built_to="gold"
    )


def restate_lookups(warehouse: Warehouse, lookups: Lookups) -> None:
    """Apply corrected lookups to silver and the platform and publisher dimensions.

    Bronze and the fact table are not rewritten.
    """
    merge.require_current_star(warehouse)
    key = gold.get_stored_key_function(warehouse)
    platform_codes_df = warehouse.read(gold.PLATFORM.table).select("platform_code")
    publishers_df = warehouse.read(gold.PUBLISHER.table).select("publisher")
    enriched_dfs = {
        gold.PLATFORM: silver.with_platform(platform_codes_df, lookups.platforms),
        gold.PUBLISHER: silver.with_publisher_group(publishers_df, lookups.aliases),
    }
    tables = {
        PLATFORM_LOOKUP: lookups.platforms.withColumn("rule", lit(silver.LOOKUP_RULE)),
        SILVER_SALES: silver.enrich_listings(
            warehouse.read(SILVER_SALES).drop(*DERIVED_COLUMNS), lookups
        ),
        **{
            dim.table: build_dimension(df, dim, key) for dim, df in enriched_dfs.items()
        },
    }
    warehouse.publish(*warehouse.stage_all(tables).values(), built_to="gold")


def find_restated_fact_candidates(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of facts whose platform or publisher changed. May include false positives."""
    candidate_dfs = []
    for dim in (gold.PLATFORM, gold.PUBLISHER):
        changed_df = after[dim.table].exceptAll(before[dim.table])
        candidate_dfs.append(
            sieve.candidates(after[FACT_SALES], changed_df, [dim.id_column])
        )
    return union_all(candidate_dfs).select(gold.GRAIN_ID)


def join_old_and_new(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Left join two snapshots on the listing key, nesting their values as `old` and `new`."""

    def to_key_value(df: DataFrame, name: str) -> DataFrame:
        values = struct(*df.drop(*LISTING_KEY).columns)
        return df.select(struct(*LISTING_KEY).alias("listing"), values.alias(name))

    joined_df = to_key_value(before_df, "old").join(
        to_key_value(after_df, "new"), "listing", "left"
    )
    return joined_df.select("listing.*", "old", "new")
