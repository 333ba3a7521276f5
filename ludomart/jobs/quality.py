"""Data quality reports on the raw listings and on the effects of cleaning and deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from ludomart.analytics import conflicts, quality
from ludomart.operators import cleaning, profile
from ludomart.plans import audit, silver
from ludomart.plans.listings import read_flat_rows, read_raw_records, silver_rows
from ludomart.schema import (
    LINEAGE_COLUMNS,
    LISTING_KEY,
    LOAD_TIME_COLUMN,
    SALES_COLUMNS,
    SILVER_SALES,
)
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse

REJECTED_VALUES = "silver.quarantined_values"


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records and their distinct titles, consoles, genres and publishers.

    This is the first check after a load: a misaligned column shows up as very high cardinality.
    """
    return audit.profile_raw_cardinality(read_raw_records(spark, folder))


def layer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and silver row counts, and report the main data quality counts.

    Only deduplication may remove rows, so the difference is the number of duplicates.
    """
    silver_df = silver_rows(
        spark, folder, "has_sales", "has_score", "is_approx_date", "publisher"
    )
    return audit.reconcile_raw_to_silver(read_raw_records(spark, folder), silver_df)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every silver column, in descending order of null count."""
    if (stored_df := Warehouse(spark, folder).find(SILVER_SALES)) is not None:
        return profile.null_profile(stored_df)
    catalogue = Catalogue(spark, folder)
    silver_df = silver.to_silver_rows(catalogue.game_listings, catalogue.lookups)
    timestamped_df = silver_df.withColumn(LOAD_TIME_COLUMN, current_timestamp())
    lineage_df = catalogue.source_files.select("file_id", *LINEAGE_COLUMNS)
    return profile.profile_joined_nulls(timestamped_df, lineage_df, "file_id")


def cleaning_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that cleaning kept, changed or nulled, by raw column and reason.

    An increase in malformed values usually means that a source has changed its format.
    """
    return cleaning.audit_rules(read_raw_records(spark, folder), silver.RULES)


def rejected_values(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Quarantine every raw number or date that cleaning nulls, so it can be fixed upstream."""
    raw_df = read_raw_records(spark, folder)
    rejected_df = cleaning.get_rejected_cells(
        raw_df, silver.TYPED_RULES, ["file_id", "title", "console"]
    )
    return Warehouse(spark, location).overwrite(
        REJECTED_VALUES, silver.clean_records(rejected_df)
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate listings, where their records conflict, and what deduplication kept.

    Records with a score take precedence, so the retained sales can be lower than the maximum.
    """
    return conflicts.duplicate_conflicts(
        silver.clean_records(read_raw_records(spark, folder))
    )


def developer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles whose developer differs across platforms.

    The title dimension stores one developer per title, so the flat view overrides the others.
    """
    return conflicts.developer_conflicts(
        silver_rows(spark, folder, "title", "developer")
    )


def unmapped_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """List the codes missing from the platform map, with their impact and a suggested code.

    Until a code is mapped, every ranking treats it as a separate platform.
    """
    platforms_df = Catalogue(spark, folder).platform_map
    filter_unmapped = partial(quality.on_unmapped_platforms, platforms=platforms_df)
    columns = ("platform_code", "total_sales", "release_year")
    return quality.unmapped_codes(
        silver_rows(spark, folder, *columns, among=filter_unmapped), platforms_df
    )


def regional_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings whose regional sales are missing or do not sum to their total."""
    return quality.regional_total_mismatch(
        silver_rows(spark, folder, *LISTING_KEY, *SALES_COLUMNS)
    )


def source_file_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the data received, rejected and retained in silver for each source file."""
    catalogue = Catalogue(spark, folder)
    silver_df = silver_rows(spark, folder, "file_id", "total_sales")
    return quality.file_scorecard(
        catalogue.game_listings, silver.TYPED_RULES, silver_df, catalogue.source_files
    )


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of sales, scores, dates and cover images by release year.

    A year with sparse data should not be mistaken for a market decline.
    """
    flag_columns = ("has_sales", "has_score", "is_approx_date", "is_placeholder_img")
    flat_df = read_flat_rows(
        spark, folder, "year_id", "in_coverage", "title", *flag_columns
    )
    return quality.coverage_by_year(flat_df)
