"""Incremental upserts of new and corrected records, equivalent to a full rebuild.

Ranking the stored record against the updates gives the same result as ranking the full history,
so bronze is not read. Large tables are bucketed by title, and a merge reads and rewrites only the
buckets of the incoming titles. To apply a change to the lookups, see `corrections`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    current_timestamp,
    isnull,
    lead,
    lit,
    row_number,
    struct,
)

from ludomart.operators import sieve
from ludomart.operators.joins import null_safe_semi_join, unmatched_rows
from ludomart.operators.ranking import deduplicate_by_key
from ludomart.operators.rows import empty_like, union_all
from ludomart.operators.star import (
    Dimension,
    build_dimension,
    filter_referenced_members,
)
from ludomart.plans import bronze, gold, intake, medallion, silver
from ludomart.runtime.scratch import materialized
from ludomart.runtime.session import run_concurrently, packed_scans
from ludomart.schema import (
    DERIVED_COLUMNS,
    FACT_SALES,
    LISTING_COLUMNS,
    LISTING_KEY,
    LOAD_TIME_COLUMN,
    SILVER_SALES,
)
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import TableVersion, Warehouse

# Pass this as a warehouse's `bucket_by` to bucket these tables on the initial write. Otherwise the
# first merge rewrites them to create the buckets.
BUCKET_COLUMNS = {
    SILVER_SALES: "title",
    FACT_SALES: "title_id",
    gold.TITLE.table: "title_id",
}

# The silver columns that determine a listing's dimension members.
_DIMENSION_SOURCE_COLUMNS = (
    *LISTING_KEY,
    "developer",
    "genre",
    "publisher",
    "release_year",
)


def touched_by(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Prefilter to listings with an update, without shuffling them. May keep false positives."""
    return sieve.candidates(listings, silver.clean_records(updates), LISTING_KEY)


def read_affected_buckets(
    warehouse: Warehouse, table: str, updates: DataFrame
) -> DataFrame | None:
    """Read the buckets that may contain the updated listings, or None if the table is missing."""
    return warehouse.find_near(table, silver.clean_records(updates))


def winning_updates(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Apply `select_winning_updates` against a stored table, which may not exist yet."""
    return select_winning_updates(_get_matching_records(stored, updates), updates)


def select_winning_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's best cleaned update if it is new or outranks the `existing` record.

    The result has the columns of `existing`, plus the superseded record, if any, in `replaced`.
    Ties go to the existing record, which makes the merge idempotent.
    """
    candidates = union_all(
        [existing, silver.best_records(_prepare_updates(existing, updates))]
    )
    window = Window.partitionBy(*LISTING_KEY).orderBy(*_get_merge_order(existing))
    ranked = candidates.withColumns(
        {
            "_place": row_number().over(window),
            "replaced": lead(struct(*LISTING_COLUMNS)).over(window),
        }
    )
    return ranked.filter((col("_place") == 1) & col("_offered")).drop(
        "_place", "_offered"
    )


def get_changed_rows(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the updates that insert or replace a stored silver record, as silver rows.

    Superseded records are not needed, so updates and existing records are ranked in one shuffle.
    """
    existing = _get_matching_records(
        read_affected_buckets(warehouse, SILVER_SALES, updates), updates
    )
    candidates = union_all([existing, _prepare_updates(existing, updates)])
    deduplicated = deduplicate_by_key(
        candidates, LISTING_KEY, _get_merge_order(existing)
    )
    return silver.enrich_listings(
        deduplicated.filter("_offered").drop("_offered"), lookups
    )


def stage_silver(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups
) -> TableVersion:
    """Stage a silver upsert that inserts new listings and replaces superseded ones."""
    with materialized(
        get_changed_rows(warehouse, updates, lookups), "changes"
    ) as changed:
        return warehouse.stage_upsert(SILVER_SALES, changed, LISTING_KEY)


def merge_into_silver(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups
) -> None:
    """Merge updates into the stored silver table."""
    warehouse.publish(stage_silver(warehouse, updates, lookups), built_to="silver")


def merge_into_gold(warehouse: Warehouse, updates: DataFrame, lookups: Lookups) -> None:
    """Merge updates into silver and the star schema, and publish both atomically."""
    require_current_star(warehouse)
    _merge_into_star(warehouse, updates, lookups)


def merge_new_files(
    warehouse: Warehouse, folder: str, lineage: bronze.Lineage, lookups: Lookups
) -> None:
    """Append a landing folder's new files to bronze, and merge only their records through to gold.

    If the star schema was missing or stale, silver and gold are left for `medallion.run` to build.
    """
    star_was_current = "gold" not in medallion.find_stale_layers(warehouse)
    new_records = intake.load_new_files(warehouse, folder, lineage)
    if star_was_current:
        _merge_into_star(warehouse, new_records, lookups)


def require_current_star(warehouse: Warehouse) -> None:
    """Raise if the star schema is missing or behind silver, which a merge cannot repair."""
    if "gold" in medallion.find_stale_layers(warehouse):
        raise RuntimeError("the star is not current; build the gold layer first")


def stage_star(
    warehouse: Warehouse, changed: DataFrame, outdated: DataFrame
) -> list[TableVersion]:
    """Stage silver and the star schema, deleting `outdated` listings and inserting `changed` rows.

    `outdated` must include the key of every changed row, even if that listing is not stored yet.
    """
    key_fn = gold.get_stored_key_function(warehouse)
    title_dim = gold.TITLE
    bucket_rows = warehouse.find_near(SILVER_SALES, outdated).select(
        *_DIMENSION_SOURCE_COLUMNS
    )
    affected_listings = sieve.bloom_semi_join(bucket_rows, outdated, ["title"])
    fact_key = [title_dim.id_column, gold.GRAIN_ID]
    old_fact_keys = outdated.select(
        title_dim.fact_id(key_fn), key_fn(*LISTING_KEY).alias(gold.GRAIN_ID)
    )
    old_title_keys = outdated.select(key_fn("title").alias(title_dim.id_column))

    with (
        materialized(affected_listings, "same-titles") as before,
        materialized(
            unmatched_rows(before, outdated, LISTING_KEY), "unchanged"
        ) as unchanged,
    ):
        # A title's developer depends on all its listings.
        after = unchanged.union(changed.select(*_DIMENSION_SOURCE_COLUMNS))
        titles, facts = build_dimension(after, title_dim, key_fn), gold.fact(
            changed, key_fn
        )
        staged = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.stage_upsert, SILVER_SALES, changed, LISTING_KEY, outdated
            ),
            partial(warehouse.stage_upsert, FACT_SALES, facts, fact_key, old_fact_keys),
            partial(
                warehouse.stage_upsert,
                title_dim.table,
                titles,
                [title_dim.id_column],
                old_title_keys,
            ),
        )
        listings, facts = map(warehouse.load, staged[:2])

        def stage_dimension(dimension: Dimension) -> TableVersion:
            """Stage a dimension. Only members the affected titles no longer use can be orphaned."""
            natural_key = [dimension.natural_key]
            stored = warehouse.read(dimension.table)
            keys_before, keys_after = (
                gold.with_calendar(df).select(natural_key) for df in (before, after)
            )
            grouped = union_all(
                [keys_before, keys_after.withColumn("_kept", lit(True))]
            ).groupBy(natural_key)
            removed_keys = grouped.agg(F.max("_kept").alias("_kept")).filter(
                isnull("_kept")
            )
            parts = [stored, gold.with_calendar(changed)]
            if not removed_keys.isEmpty():
                orphan_candidates = null_safe_semi_join(
                    stored, removed_keys, natural_key
                )
                parts[0] = unmatched_rows(stored, removed_keys, natural_key)
                parts.append(
                    filter_referenced_members(orphan_candidates, dimension, facts)
                )
            members = build_dimension(union_all(parts), dimension, key_fn)
            return warehouse.stage(dimension.table, members)

        _, *dimensions = run_concurrently(
            warehouse.spark,
            partial(gold.require_same_grain, listings, facts),
            *[
                partial(stage_dimension, dim)
                for dim in gold.DIMENSIONS
                if dim != title_dim
            ],
        )
    return [*staged, *dimensions]


def _get_matching_records(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    if stored is None:
        return empty_like(
            silver.clean_records(updates).select(*LISTING_COLUMNS, "update_id")
        )
    return touched_by(updates, stored).drop(*DERIVED_COLUMNS)


def _prepare_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    incoming = silver.clean_records(updates)
    if LOAD_TIME_COLUMN not in incoming.columns:
        incoming = incoming.withColumn(LOAD_TIME_COLUMN, current_timestamp())
    common_columns = [name for name in existing.columns if name in incoming.columns]
    return incoming.select(*common_columns, lit(True).alias("_offered"))


def _get_merge_order(existing: DataFrame) -> list[Column]:
    return [*silver.get_dedup_order(existing.columns), asc_nulls_first("_offered")]


def _merge_into_star(
    warehouse: Warehouse, updates: DataFrame, lookups: Lookups
) -> None:
    with (
        packed_scans(warehouse.spark),
        materialized(
            get_changed_rows(warehouse, updates, lookups), "changes"
        ) as changed,
    ):
        warehouse.publish(*stage_star(warehouse, changed, changed), built_to="gold")
