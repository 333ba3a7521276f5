"""Measures and groupings shared across analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ludomart.functions.exact import exact_sum
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.derive import period_bucket, value_band
from ludomart.operators.rows import filter_present, filter_range

Periods = Mapping[str, tuple[int, int]]

PERIODS = {"2000s": (2000, 2009), "2010s": (2010, 2019)}

# Critic score thresholds that start a new band, and the band labels, in ascending order.
SCORE_EDGES = (6, 7, 8, 9)
SCORE_BANDS = ("0-5", "6-6,9", "7-7,9", "8-8,9", "9-10")


def aggregate_sales(listings: DataFrame, *keys: str) -> DataFrame:
    """Count `listings` with non-null sales and compute their exact total `sales` per key."""
    with_sales = filter_present(listings, ["total_sales"])
    return aggregate_by(
        with_sales, keys, listings=count("*"), sales=exact_sum("total_sales")
    )


def aggregate_sales_by_period(
    flat: DataFrame, seller: str, periods: Periods
) -> DataFrame:
    """Apply `aggregate_sales` by release period and non-null seller."""
    years = [year for bounds in periods.values() for year in bounds]
    in_range = filter_range(flat, "year_id", min(years), max(years))
    bucketed = period_bucket(in_range, "year_id", periods, "period")
    return aggregate_sales(
        filter_present(bucketed, ["period", seller]), "period", seller
    )


def with_score_band(listings: DataFrame) -> DataFrame:
    """Add `score_band`; null for a listing without a score."""
    return value_band(listings, "critic_score", SCORE_EDGES, SCORE_BANDS, "score_band")
