"""Approximate market metrics that use fixed-size sketches to avoid a full sort or shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    zeroifnull,
)

from ludomart.analytics.measures import with_score_band
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.rows import filter_present, union_all
from ludomart.operators.sketches import build_hll_sketch

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_SKETCH_KEYS = ["platform_family", "decade"]


def sales_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate median and upper sales quantiles per score band, which are robust to outliers."""
    banded = with_score_band(filter_present(silver, ["total_sales"]))
    quantiles = percentile_approx(
        "total_sales", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return aggregate_by(
        banded.fillna({"score_band": "unscored"}),
        ["score_band"],
        listings=count("*"),
        **{name: quantiles[index] for index, name in enumerate(QUANTILES)},
    )


def title_sketches(flat: DataFrame) -> DataFrame:
    """Count `listings` and build an HLL sketch of `titles` per platform family and decade."""
    valid = filter_present(flat, ["title", *_SKETCH_KEYS])
    return aggregate_by(
        valid, _SKETCH_KEYS, listings=count("*"), titles=build_hll_sketch("title")
    )


def titles_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up listing counts and estimated distinct titles by cell, family, decade and overall.

    Merging sketches counts each title once, even if it appears in multiple cells.
    """
    measures = [
        zeroifnull(F.sum("listings")).alias("listings"),
        hll_sketch_estimate(hll_union_agg("titles")).alias("titles_estimate"),
    ]
    level = get(lit(["cell", "family", "decade"]), grouping_id().cast("int"))
    grouped = sketches.groupingSets(
        [_SKETCH_KEYS, ["platform_family"], ["decade"]], *_SKETCH_KEYS
    )
    rollup = [
        grouped.agg(level.alias("level"), *measures),
        sketches.agg(lit("all").alias("level"), *measures),
    ]
    return union_all(rollup).select(
        "level", *_SKETCH_KEYS, "listings", "titles_estimate"
    )
