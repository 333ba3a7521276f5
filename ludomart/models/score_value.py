"""Estimate the effect of critic score on sales for each genre.

Least squares needs only means and covariances, which support partial aggregation. All genres are
therefore fitted in a single aggregation, without shuffling a genre's rows to one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log1p, try_divide, when

from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.rows import filter_present, filter_range
from ludomart.schema import COVERAGE_YEARS

BASE_YEAR = 2000

# Score and year are treated as collinear if 1 - r^2 between them does not exceed this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_per_genre(silver: DataFrame, min_listings: int = 30) -> DataFrame:
    """Fit `ln(1 + sales) = intercept + score_coef * score + year_coef * (year - 2000)`.

    The coefficients and `r2` are null where there is no unique solution.
    """
    rated = filter_present(silver, ["genre", "critic_score", "total_sales"])
    observations = filter_range(rated, "release_year", *COVERAGE_YEARS).select(
        "genre",
        col("critic_score").alias("s"),
        (col("release_year") - BASE_YEAR).alias("t"),
        log1p("total_sales").alias("y"),
    )
    stats = aggregate_by(
        observations,
        ["genre"],
        listings=count("*"),
        **{f"mean_{a}": avg(a) for a in "sty"},
        **{f"{a}_varies": F.min(a) < F.max(a) for a in "sty"},
        **{a + b: covar_pop(a, b) for a, b in ("ss", "tt", "yy", "st", "sy", "ty")},
    ).filter(col("listings") >= min_listings)

    determinant = stats.ss * stats.tt - stats.st * stats.st
    is_full_rank = (
        stats.s_varies
        & stats.t_varies
        & (determinant > _COLLINEARITY_TOLERANCE * stats.ss * stats.tt)
    )
    score_coef = when(
        is_full_rank, try_divide(stats.sy * stats.tt - stats.ty * stats.st, determinant)
    )
    year_coef = when(
        is_full_rank, try_divide(stats.ty * stats.ss - stats.sy * stats.st, determinant)
    )
    return stats.select(
        "genre",
        "listings",
        (stats.mean_y - score_coef * stats.mean_s - year_coef * stats.mean_t).alias(
            "intercept"
        ),
        score_coef.alias("score_coef"),
        year_coef.alias("year_coef"),
        when(
            stats.y_varies,
            try_divide(score_coef * stats.sy + year_coef * stats.ty, stats.yy),
        ).alias("r2"),
    )
