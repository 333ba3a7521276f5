"""Genre analytics: regional sales mix, the sales cube, and score-sales correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from ludomart.functions.exact import exact_sum, percent, ratio
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.correlation import compute_correlations
from ludomart.operators.cube import cube_distinct_counts, cube_sums
from ludomart.operators.rows import filter_present, union_all
from ludomart.schema import REGIONS

CUBE_AXES = ("decade", "platform_family", "genre")


def regional_mix(flat: DataFrame) -> DataFrame:
    """Compute each genre's share of regional sales per decade; `lift` > 1 means it over-indexes."""
    with_sales = filter_present(flat, ["decade", "genre", "total_sales"])
    region_sums = {region: exact_sum(column) for region, column in REGIONS.items()}
    totals = aggregate_by(with_sales, ["decade", "genre"], **region_sums).unpivot(
        ["decade", "genre"], list(REGIONS), "region", "sales"
    )

    def sum_sales_over(*keys: str) -> Column:
        return exact_sum("sales", Window.partitionBy("decade", *keys))

    share = percent("sales", sum_sales_over("region"))
    lift = ratio(share, percent(sum_sales_over("genre"), "decade_sales"))
    reported = filter_present(totals, ["sales"]).withColumn(
        "decade_sales", sum_sales_over()
    )
    return reported.withColumns({"share_pct": share, "lift": lift}).drop("decade_sales")


def sales_cube(flat: DataFrame) -> DataFrame:
    """Build a cube of listing counts, distinct titles, sales and mean score over `CUBE_AXES`.

    `level` is a bitmask of the rolled-up dimensions (decade = 4, platform family = 2, genre = 1),
    which distinguishes a subtotal from a group with a null key.
    """
    sums = cube_sums(
        flat,
        CUBE_AXES,
        listings=count("*"),
        sales=exact_sum("total_sales"),
        points=exact_sum("critic_score"),
        scores=count("critic_score"),
    )
    return aggregate_by(
        union_all([sums, cube_distinct_counts(flat, CUBE_AXES, "title")]),
        ["level", *CUBE_AXES],
        listings=zeroifnull(F.sum("listings")),
        titles=zeroifnull(F.sum("distinct_count")),
        sales=F.sum("sales"),
        avg_score=ratio(F.sum("points"), F.sum("scores")),
    )


def score_sales_correlation(silver: DataFrame) -> DataFrame:
    """Compute the linear and rank correlations between critic score and sales per genre."""
    rated = filter_present(silver, ["genre", "critic_score", "total_sales"])
    return compute_correlations(
        rated, ["genre"], "critic_score", "total_sales"
    ).withColumnRenamed("count", "listings")
