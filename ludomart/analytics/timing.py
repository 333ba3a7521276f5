"""Time-based analytics: port delays, release seasonality and sales restatements.

Approximate dates, where only the year is known, are excluded wherever the exact day matters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    inline,
    lit,
    month,
    nullifzero,
    struct,
    unix_seconds,
    when,
)

from ludomart.analytics.measures import aggregate_sales
from ludomart.functions.exact import exact_sum, percent, ratio, sum_or_zero
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.derive import decade_label, extract_year
from ludomart.operators.joins import enrich_with_aggregates
from ludomart.operators.rows import filter_present
from ludomart.runtime.scratch import materialize

_SECONDS_PER_DAY = 86_400


def port_performance(silver: DataFrame) -> DataFrame:
    """Count dated releases and `ports` per platform, with the ports' delay and relative sales.

    A port is a release after its title's launch date. `sales_vs_launch` divides the ports' sales
    by those of the same titles' best-selling launch-day listings, where both are non-null.
    """
    dated = filter_present(_filter_exact_dates(silver), ["title", "platform"])
    dated = materialize(
        dated.select("title", "platform", "release_date", "total_sales"), "dated"
    )
    sales = col("total_sales")
    launch = F.min(struct("release_date", sales.isNull(), -sales, sales))
    titles = aggregate_by(
        dated,
        ["title"],
        launch=launch,
        last_day=F.max("release_date"),
        releases=count("*"),
    )
    ported = titles.filter(col("launch.release_date") < col("last_day"))

    delay_days = nullifzero(datediff("release_date", "launch.release_date"))
    launch_sales = col("launch.total_sales")
    is_comparable = (
        delay_days.isNotNull() & sales.isNotNull() & launch_sales.isNotNull()
    )
    return aggregate_by(
        enrich_with_aggregates(
            dated, ported, "title", {"launch": None}, size="releases"
        ),
        ["platform"],
        releases=count("*"),
        ports=count(delay_days),
        avg_delay_days=avg(delay_days),
        sales_vs_launch=ratio(
            exact_sum(when(is_comparable, sales)),
            exact_sum(when(is_comparable, launch_sales)),
        ),
    )


def seasonality(silver: DataFrame) -> DataFrame:
    """Compute each month's share of its decade's releases and sales, for releases with sales.

    A `sales_index` above 1 means that the month's releases outsell the decade's average.
    """
    releases = (
        _filter_exact_dates(silver)
        .transform(extract_year, "release_date", "year")
        .transform(decade_label, "year", "decade")
        .withColumn("month", month("release_date"))
    )
    decade_window = Window.partitionBy("decade")
    shares = {
        f"{measure}_share_pct": percent(measure, exact_sum(measure, decade_window))
        for measure in ("listings", "sales")
    }
    monthly_sales = aggregate_sales(releases, "decade", "month").withColumns(shares)
    sales_index = ratio("sales_share_pct", "listings_share_pct")
    return monthly_sales.withColumn("sales_index", sales_index)


def reported_sales_by_day(versions: DataFrame) -> DataFrame:
    """Compute deltas and running totals of listings and sales for each UTC day with a change.

    Each version adds its sales on `valid_from` and subtracts them on `valid_to`, which avoids
    a range join between versions and days.
    """

    def build_delta(time_col: str, sign: int) -> Column:
        day = date_from_unix_date(
            floor(unix_seconds(time_col) / _SECONDS_PER_DAY).cast("int")
        )
        return struct(day.alias("day"), lit(sign).alias("sign"))

    deltas = inline(array(build_delta("valid_from", 1), build_delta("valid_to", -1)))
    daily_changes = aggregate_by(
        filter_present(versions.select("total_sales", deltas), ["day"]),
        ["day"],
        new_listings=F.sum("sign"),
        restatements=count_if(col("sign") < 0),
        sales_change=sum_or_zero(col("sign") * col("total_sales")),
    )
    # An unpartitioned window is safe here: there is one row per day regardless of feed size.
    window = Window.orderBy("day")
    listings = F.sum("new_listings").over(window)
    sales = exact_sum("sales_change", window)
    return daily_changes.withColumns({"listings": listings, "reported_sales": sales})


def _filter_exact_dates(silver: DataFrame) -> DataFrame:
    return filter_present(silver, ["release_date"]).filter(~col("is_approx_date"))
