"""Jobs that apply the feed of new and corrected records in a single batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import conflicts, timing
from ludomart.operators.history import build_scd2_history
from ludomart.plans import gold, merge, silver
from ludomart.plans.listings import silver_rows
from ludomart.schema import DERIVED_COLUMNS, LISTING_COLUMNS, LISTING_KEY, SILVER_SALES
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse

LISTING_HISTORY = "silver.listing_history"
TRACKED_COLUMNS = ("total_sales", "critic_score", "publisher")


def silver_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write silver, then upsert the updates into it without reprocessing the raw listings."""
    catalogue = Catalogue(spark, folder)
    warehouse = _init_silver_warehouse(spark, folder, location)
    merge.merge_into_silver(warehouse, catalogue.listing_updates, catalogue.lookups)
    return warehouse.read(SILVER_SALES)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that a merge would insert or update, with the changed columns.

    This is a dry run that writes nothing, so a batch can be reviewed before it is merged.
    """
    updates_df = Catalogue(spark, folder).listing_updates
    existing_df = silver_rows(
        spark, folder, *LISTING_COLUMNS, among=partial(merge.touched_by, updates_df)
    )
    return conflicts.build_change_feed(
        merge.select_winning_updates(existing_df, updates_df)
    )


def gold_refresh(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the star schema, then merge the updates into it, preserving existing surrogate keys."""
    catalogue = Catalogue(spark, folder)
    warehouse = _init_silver_warehouse(spark, folder, location)
    gold.build(warehouse)
    merge.merge_into_gold(warehouse, catalogue.listing_updates, catalogue.lookups)
    return gold.publish_view(warehouse)


def listing_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each listing's reported sales, score and publisher.

    Silver keeps only the top-ranked record, so it cannot answer point-in-time queries.
    """
    return Warehouse(spark, location).overwrite(
        LISTING_HISTORY, _build_listing_history(spark, folder)
    )


def reported_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report the feed's total sales as of the end of each day, including restatements."""
    return timing.reported_sales_by_day(_build_listing_history(spark, folder))


def _build_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    changes_df = silver.clean_records(Catalogue(spark, folder).listing_updates)
    return build_scd2_history(
        changes_df, LISTING_KEY, TRACKED_COLUMNS, "changed_at", "update_id"
    )


def _init_silver_warehouse(
    spark: SparkSession, folder: str, location: str | None
) -> Warehouse:
    """Initialise a warehouse with silver, omitting lineage because updates have no source file."""
    warehouse = Warehouse(spark, location, bucket_by=merge.BUCKET_COLUMNS)
    silver_df = silver_rows(
        spark, folder, *LISTING_COLUMNS, *DERIVED_COLUMNS, in_place=True
    )
    warehouse.overwrite(SILVER_SALES, silver_df, built_to="silver")
    return warehouse
