"""Publisher analytics: market concentration, share changes and dependence on top sellers.

The publisher key is high-cardinality and heavily skewed, so no single task ever sorts all
publishers or all listings of one publisher.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, least, when, zeroifnull

from ludomart.analytics.measures import (
    PERIODS,
    Periods,
    aggregate_sales,
    aggregate_sales_by_period,
)
from ludomart.functions.exact import (
    exact_sum,
    exact_total,
    percent,
    ratio,
    round_to_double_precision,
)
from ludomart.operators.aggregates import (
    compute_concentration,
    aggregate_by,
    with_group_share,
)
from ludomart.operators.ordered import rank_by_value, with_running_totals
from ludomart.operators.ranking import desc_with_tie_breaks, top_n_per_group
from ludomart.operators.rows import filter_present


def concentration_ratio(
    flat: DataFrame, periods: Periods = PERIODS, n: int = 5
) -> DataFrame:
    """Compute the combined market share of the top `n` publishers in each period."""
    totals = aggregate_sales_by_period(flat, "publisher", periods)
    return compute_concentration(totals, ["period"], "publisher", "sales", n).select(
        "period",
        col("entities").alias("publishers"),
        F.round("total", 1).alias("market_sales"),
        F.round("top_total", 1).alias(f"top{n}_sales"),
        percent("top_total", "total", 1).alias(f"top{n}_share_pct"),
    )


def genre_concentration(flat: DataFrame, n: int = 5) -> DataFrame:
    """Return the leading publisher group, top-`n` share and HHI per decade and genre."""
    keys = ["decade", "genre", "publisher_group"]
    totals = aggregate_sales(filter_present(flat, keys), *keys)
    return compute_concentration(
        totals, ["decade", "genre"], "publisher_group", "sales", n
    ).select(
        "decade",
        "genre",
        col("entities").alias("publisher_groups"),
        col("total").alias("sales"),
        "leader",
        percent("top_total", "total").alias(f"top{n}_share_pct"),
        "hhi",
    )


def group_share_change(flat: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Return each publisher group's sales, share and rank in two periods, and its share change."""
    earlier, later = periods

    def pivot_by_period(value: Column) -> dict[str, Column]:
        return {
            period: F.max(when(col("period") == period, value)) for period in periods
        }

    # A group missing from a period gets a share of 0 and does not affect other groups' ranks.
    totals = aggregate_sales_by_period(flat, "publisher_group", periods)
    zero_filled = (
        aggregate_by(totals, ["publisher_group"], **pivot_by_period(col("sales")))
        .unpivot("publisher_group", list(periods), "period", "reported")
        .withColumn("sales", zeroifnull("reported"))
    )
    sales = pivot_by_period(col("sales"))
    share = pivot_by_period(percent("sales", "group_total"))
    rank = pivot_by_period(when(isnotnull("reported"), col("rank")))
    return aggregate_by(
        rank_by_value(zero_filled, ["period"], "sales"),
        ["publisher_group"],
        **{f"sales_{period}": value for period, value in sales.items()},
        **{f"share_{period}": value for period, value in share.items()},
        change_points=share[later] - share[earlier],
        **{f"rank_{period}": value for period, value in rank.items()},
    )


def top_titles(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return each publisher's top `n` titles by sales, with their share of its total title sales."""
    titles = aggregate_sales(
        filter_present(silver, ["publisher", "title"]), "publisher", "title"
    )
    top_sellers = top_n_per_group(
        titles, ["publisher"], desc_with_tie_breaks("sales", "title"), n
    )
    shares = with_group_share(top_sellers, ["publisher"], "sales", among=titles)
    columns = ["publisher", "position", "title", "listings", "sales", "share_pct"]
    return shares.select(*columns)


def hit_dependence(silver: DataFrame, share_pct: int = 80) -> DataFrame:
    """Return each publisher's max and median sales, and the fewest listings to reach `share_pct`.

    Listings with equal sales are first aggregated into buckets. Running totals of listings and
    sales in higher buckets then identify which buckets contain the median and the share threshold.
    """
    buckets = aggregate_sales(
        filter_present(silver, ["publisher"]), "publisher", "total_sales"
    )
    buckets = with_running_totals(
        buckets, ["publisher"], "total_sales", ["listings", "sales"]
    )
    value = col("total_sales")
    n_above = col("listings_above")
    n_total = col("listings_total")
    median_value = when(
        n_total.between(2 * n_above, 2 * (n_above + col("listings"))), value
    )

    buckets = buckets.withColumn(
        "goal", round_to_double_precision(col("sales_total") * share_pct / 100)
    )
    n_to_target = ceil(
        least("listings", round_to_double_precision(ratio("missing", value)))
    )
    n_required = when(col("missing") > 0, n_to_target).otherwise(0)
    return aggregate_by(
        buckets.withColumn("missing", exact_total("goal", -col("sales_above"))),
        ["publisher"],
        listings=F.sum("listings"),
        sales=exact_sum("sales"),
        best_sales=F.max("total_sales"),
        median_sales=ratio(exact_sum(median_value), count(median_value)),
        **{f"listings_for_{share_pct}pct": F.sum(n_required)},
    )
