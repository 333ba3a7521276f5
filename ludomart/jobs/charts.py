"""Datasets for the standard charts, ready for any plotting tool."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import charts
from ludomart.jobs import market, quality


def report_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for the 15 silver columns with the highest null rate."""
    return charts.top_null_columns(quality.null_profile(spark, folder))


def report_decade_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for top platforms, one panel per decade, excluding the incomplete 2020s."""
    return charts.decade_panels(market.top_platforms_by_decade(spark, folder))


def report_stacked_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Build stacked bar chart data for regional sales by decade."""
    return charts.stacked_regions(market.regional_sales_by_decade(spark, folder))


def report_pair_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for the top ten genre-publisher pairs."""
    return charts.pair_labels(market.top_genre_publisher(spark, folder))


def report_share_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for top publishers, one panel per period."""
    return charts.share_panels(market.publisher_market_share(spark, folder))


def report_band_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for mean sales per score band."""
    return charts.band_labels(market.sales_by_score_band(spark, folder))


def report_title_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data for the 15 best-selling acclaimed listings."""
    return charts.title_labels(market.top_acclaimed_titles(spark, folder))
