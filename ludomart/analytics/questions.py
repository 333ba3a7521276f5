"""The six standard business questions. Each reads the flat view and skips listings with null sales.

Sales are not dated, so they are attributed to the decade in which the title was released.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ludomart.analytics.measures import (
    PERIODS,
    Periods,
    aggregate_sales,
    aggregate_sales_by_period,
    with_score_band,
)
from ludomart.functions.exact import exact_sum, ratio
from ludomart.operators.aggregates import (
    aggregate_by,
    with_group_share,
    with_window_share,
    sort_by_aggregate,
)
from ludomart.operators.ranking import desc_with_tie_breaks, top_k, top_n_per_group
from ludomart.operators.rows import filter_present, filter_range
from ludomart.schema import REGIONAL_SALES


def decade_leaders(totals: DataFrame, n: int = 5) -> DataFrame:
    """Round the exact `sales` per decade and platform, then return each decade's top `n`."""
    totals = totals.withColumn("sales", F.round("sales", 1))
    return top_n_per_group(
        totals, ["decade"], desc_with_tie_breaks("sales", "platform"), n
    )


def top_platforms_by_decade(flat: DataFrame, n: int = 5) -> DataFrame:
    """Return each decade's `n` best-selling platforms, with their share of the top-`n` total.

    For shares of the whole decade, see `platforms.share_of_decade`.
    """
    leaders = decade_leaders(
        aggregate_sales(filter_present(flat, ["decade"]), "decade", "platform"), n
    )
    shares = with_window_share(leaders, ["decade"], "sales", digits=1)
    return shares.orderBy("decade", "position").drop("listings", "position")


def regional_sales_by_decade(flat: DataFrame) -> DataFrame:
    """Sum regional and total sales per decade. A region with no reported sales is null."""
    sums = {
        name: F.round(exact_sum(name), 1) for name in (*REGIONAL_SALES, "total_sales")
    }
    with_sales = filter_present(flat, ["decade", "total_sales"])
    return aggregate_by(with_sales, ["decade"], **sums).orderBy("decade")


def top_genre_publisher(
    flat: DataFrame, years: tuple[int, int] = PERIODS["2010s"], k: int = 10
) -> DataFrame:
    """Return the `k` best-selling pairs of genre and non-null publisher for releases in `years`."""
    in_range = filter_range(filter_present(flat, ["publisher"]), "year_id", *years)
    pairs = aggregate_sales(in_range, "genre", "publisher").withColumnRenamed(
        "listings", "games"
    )
    return top_k(pairs.withColumn("sales", F.round("sales", 1)), [desc("sales")], k)


def publisher_market_share(
    flat: DataFrame, periods: Periods = PERIODS, n: int = 5, seller: str = "publisher"
) -> DataFrame:
    """Return each period's top `n` sellers, with their share of sales among non-null sellers."""
    totals = aggregate_sales_by_period(flat, seller, periods)
    leaders = top_n_per_group(
        totals, ["period"], desc_with_tie_breaks("sales", seller), n
    )
    shares = with_group_share(leaders, ["period"], "sales", digits=1, among=totals)
    return shares.orderBy("period", "position").select(
        "period", seller, F.round("sales", 1).alias("sales"), "share_pct"
    )


def sales_by_score_band(flat: DataFrame) -> DataFrame:
    """Compute the listing count and mean sales per critic score band."""
    banded = with_score_band(filter_present(flat, ["critic_score", "total_sales"]))
    n_games = count("*")
    measures = {
        "games": n_games,
        "avg_sales": ratio(exact_sum("total_sales"), n_games, digits=3),
    }
    return sort_by_aggregate(banded, ["score_band"], measures, by=F.min("critic_score"))


def top_acclaimed_titles(
    flat: DataFrame, min_score: float = 9, k: int = 100
) -> DataFrame:
    """Return the `k` best-selling listings with a critic score of at least `min_score`."""
    acclaimed = filter_range(
        filter_present(flat, ["total_sales"]), "critic_score", min_score
    )
    listings = acclaimed.select(
        "title",
        "platform",
        col("year_id").alias("year"),
        "publisher",
        F.round("critic_score", 1).alias("critic_score"),
        F.round("total_sales", 2).alias("sales"),
    )
    return top_k(listings, [desc("sales")], k)


# Maps each question to the flat view columns it reads in addition to `total_sales`.
STANDARD_QUESTIONS = {
    top_platforms_by_decade: ("decade", "platform"),
    regional_sales_by_decade: ("decade", *REGIONAL_SALES),
    top_genre_publisher: ("year_id", "genre", "publisher"),
    publisher_market_share: ("year_id", "publisher"),
    sales_by_score_band: ("critic_score",),
    top_acclaimed_titles: ("title", "platform", "year_id", "publisher", "critic_score"),
}
