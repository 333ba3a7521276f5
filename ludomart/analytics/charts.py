"""Reshape analysis results for bar charts: bar order, panels, stack offsets and labels.

Each function expects the small result of a standard question or profile, never a large table.
Horizontal bars are drawn bottom-up, so `position` usually starts at the smallest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    col,
    concat,
    dense_rank,
    desc,
    format_string,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from ludomart.analytics.measures import SCORE_BANDS
from ludomart.functions.exact import sum_or_zero
from ludomart.operators.ranking import ascending, top_k
from ludomart.schema import REGIONS


def top_null_columns(profile: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` profiled columns with the highest null rate, labelled with the percentage."""
    return top_k(profile, [desc("null_pct")], k).select(
        _position("null_pct", "column_name"),
        "column_name",
        "null_pct",
        concat(_one_decimal("null_pct"), lit("%")).alias("label"),
    )


def decade_panels(
    leaders: DataFrame, incomplete_decades: Sequence[str] = ("2020",)
) -> DataFrame:
    """Build one panel of top platforms per decade, excluding `incomplete_decades`."""
    return leaders.filter(~col("decade").isin(*incomplete_decades)).select(
        dense_rank().over(Window.orderBy("decade")).alias("panel"),
        _position("sales", "platform", within=["decade"]),
        "decade",
        "platform",
        "sales",
    )


def stacked_regions(regional: DataFrame) -> DataFrame:
    """Build a stacked bar of regional sales per decade; `base` is each segment's start offset."""
    segments = [
        struct(lit(region).alias("region"), zeroifnull(column).alias("sales"))
        for region, column in REGIONS.items()
    ]
    stacked = regional.select(
        "decade", posexplode(array(*segments)).alias("below", "segment")
    )
    stacked = stacked.select(
        "decade", (col("below") + 1).alias("position"), "segment.*"
    )
    base_window = (
        Window.partitionBy("decade").orderBy("position").rowsBetween(-len(REGIONS), -1)
    )
    return stacked.withColumn("base", sum_or_zero("sales", base_window))


def pair_labels(pairs: DataFrame) -> DataFrame:
    """Order the top genre-publisher pairs and label each with both names."""
    return pairs.select(
        _position("sales", "genre", "publisher"),
        "genre",
        "publisher",
        concat("genre", lit(" \N{MULTIPLICATION SIGN} "), "publisher").alias("label"),
        "sales",
    )


def share_panels(shares: DataFrame) -> DataFrame:
    """Build one panel of top publishers per period, with labels like `12.0% (346 mi)`."""
    millions = format_string("%.0f", bround("sales"))
    label = concat(_one_decimal("share_pct"), lit("% ("), millions, lit(" mi)"))
    position = _position("share_pct", "publisher", within=["period"])
    bars = shares.select("period", position, "publisher", "sales", "share_pct")
    return bars.withColumn("label", label)


def band_labels(bands: DataFrame) -> DataFrame:
    """Return mean sales per score band, lowest band first, labelled with the listing count."""
    band_index = array_position(lit(list(SCORE_BANDS)), col("score_band"))
    indexed = bands.withColumn("_band", band_index)
    label = concat(lit("n="), col("games").cast("string"))
    return indexed.select(
        _position("_band"), "score_band", "avg_sales", label.alias("label")
    )


def title_labels(acclaimed: DataFrame, k: int = 15, width: int = 32) -> DataFrame:
    """Return the top `k` acclaimed listings by sales, labelled with truncated title and score."""
    score = _one_decimal("critic_score")
    label = concat(substring("title", 1, width), lit(" ("), score, lit(")"))
    return top_k(acclaimed, [desc("sales")], k).select(
        _position("sales", *acclaimed.columns), label.alias("label"), "sales"
    )


def _position(*order_by: str, within: Sequence[str] = ()) -> Column:
    window = Window.partitionBy(*within).orderBy(*ascending(*order_by))
    return row_number().over(window).alias("position")


def _one_decimal(column: str) -> Column:
    return when(isnotnull(column), format_string("%.1f", F.round(column, 1)))
