"""Approximate profiles and statistics for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import estimates
from ludomart.operators import sketches
from ludomart.plans.listings import SALES, read_flat_rows, silver_rows
from ludomart.schema import RAW_COLUMNS, RAW_NAME_COLUMNS
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse

TITLE_SKETCHES = "summary.title_sketches"


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every raw column, with about 1% relative error."""
    return sketches.profile_approx_cardinality(
        Catalogue(spark, folder).game_listings, RAW_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values with at least 1% frequency per raw name column, e.g. placeholders or hot keys."""
    return sketches.approx_frequent_values(
        Catalogue(spark, folder).game_listings, RAW_NAME_COLUMNS
    )


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of sales in each score band."""
    return estimates.sales_quantiles(
        silver_rows(spark, folder, "critic_score", having=SALES)
    )


def approx_titles_rollup(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store a distinct-title sketch per platform family and decade, then roll up the sketches.

    Distinct counts are not additive, but sketches are mergeable, so subtotals need no second scan.
    """
    flat = read_flat_rows(spark, folder, "title", "platform_family", "decade")
    stored = Warehouse(spark, location).overwrite(
        TITLE_SKETCHES, estimates.title_sketches(flat)
    )
    return estimates.titles_rollup(stored)
