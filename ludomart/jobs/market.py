"""Market analysis jobs: six standard reports, plus platform, publisher and title drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import (
    genres,
    platforms,
    publishers,
    questions,
    series,
    timing,
    titles,
)
from ludomart.plans.gold import with_calendar
from ludomart.plans.listings import SALES, SALES_AND_SCORE, read_flat_rows, silver_rows
from ludomart.schema import REGIONAL_SALES


def top_platforms_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Find each decade's five best-selling platforms, with their shares of the top-five total."""
    flat_df = read_flat_rows(spark, folder, "decade", "platform", having=SALES)
    return questions.top_platforms_by_decade(flat_df)


def regional_sales_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each decade's sales by region: North America, Japan, PAL and other."""
    flat_df = read_flat_rows(spark, folder, "decade", *REGIONAL_SALES, having=SALES)
    return questions.regional_sales_by_decade(flat_df)


def top_genre_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten best-selling genre and publisher combinations from 2010 to 2019."""
    flat_df = read_flat_rows(
        spark, folder, "year_id", "genre", "publisher", having=SALES
    )
    return questions.top_genre_publisher(flat_df)


def publisher_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the five largest publishers of the 2000s and the 2010s by market share."""
    flat_df = read_flat_rows(spark, folder, "year_id", "publisher", having=SALES)
    return questions.publisher_market_share(flat_df)


def sales_by_score_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean sales across five critic score bands."""
    return questions.sales_by_score_band(
        read_flat_rows(spark, folder, having=SALES_AND_SCORE)
    )


def top_acclaimed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 best-selling listings with a critic score of 9 or more."""
    columns = ("title", "platform", "year_id", "publisher")
    flat_df = read_flat_rows(spark, folder, *columns, having=SALES_AND_SCORE)
    return questions.top_acclaimed_titles(flat_df)


def platform_share_of_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all platforms within each decade, with their shares of the decade's total sales."""
    return platforms.share_of_decade(
        read_flat_rows(spark, folder, "decade", "platform", having=SALES)
    )


def platform_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Report each platform's sales trend by release year.

    Every year from its first to its last has a row, with sales, market share and growth.
    """
    flat_df = read_flat_rows(
        spark, folder, "platform", "year_id", "in_coverage", having=SALES
    )
    return platforms.lifecycle(flat_df)


def platform_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report title overlap between platform pairs, and which platform tends to release first."""
    silver_df = silver_rows(
        spark, folder, "title", "platform", "release_date", "is_approx_date"
    )
    return platforms.overlap(silver_df)


def port_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each platform's releases are ports, with their release lag and sales."""
    columns = ("title", "platform", "release_date", "is_approx_date", "total_sales")
    return timing.port_performance(silver_rows(spark, folder, *columns))


def release_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare release volume and sales performance by release month."""
    silver_df = silver_rows(
        spark, folder, "release_date", "is_approx_date", having=SALES
    )
    return timing.seasonality(silver_df)


def concentration_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top five publishers' combined market share in the 2000s and in the 2010s."""
    flat_df = read_flat_rows(spark, folder, "year_id", "publisher", having=SALES)
    return publishers.concentration_ratio(flat_df)


def genre_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure publisher concentration per genre and decade, and identify the market leader."""
    flat_df = read_flat_rows(
        spark, folder, "decade", "genre", "publisher_group", having=SALES
    )
    return publishers.genre_concentration(flat_df)


def publisher_group_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each publisher group's change in market share from the 2000s to the 2010s.

    Aliases are aggregated here, whereas the standard reports rank each spelling separately.
    """
    flat_df = read_flat_rows(spark, folder, "year_id", "publisher_group", having=SALES)
    return publishers.group_share_change(flat_df)


def top_titles_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """List every publisher's five best-selling titles, with their share of its sales."""
    return publishers.top_titles(
        silver_rows(spark, folder, "publisher", "title", having=SALES)
    )


def publisher_hit_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each publisher's sales are in its best-selling listings.

    Reports its median and top listing, and the fewest listings that make up 80% of its sales.
    """
    return publishers.hit_dependence(
        silver_rows(spark, folder, "publisher", having=SALES)
    )


def regional_genre_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the genre mix of sales by region and decade.

    A genre's `lift` is its share in the region divided by its share across all regions.
    """
    flat_df = read_flat_rows(
        spark, folder, "decade", "genre", *REGIONAL_SALES, having=SALES
    )
    return genres.regional_mix(flat_df)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by decade, platform family and genre, with all subtotals."""
    flat_df = read_flat_rows(
        spark, folder, *genres.CUBE_AXES, "title", "total_sales", "critic_score"
    )
    return genres.sales_cube(flat_df)


def score_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between critic score and sales for each genre.

    Pearson's coefficient is sensitive to sales outliers, so Spearman's is reported as well.
    """
    silver_df = silver_rows(spark, folder, "genre", having=SALES_AND_SCORE)
    return genres.score_sales_correlation(silver_df)


def title_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each title's sales across platforms, with its release span and top platform."""
    columns = ("title", "platform", "release_date", "total_sales", "critic_score")
    return titles.sales_rollup(silver_rows(spark, folder, *columns))


def title_series_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Group sequels, editions and spin-offs into series, and rank the series by sales."""
    columns = (
        "title",
        "platform_code",
        "publisher",
        "developer",
        "release_year",
        "total_sales",
    )
    return series.rank_series(
        with_calendar(silver_rows(spark, folder, *columns, in_place=True))
    )
