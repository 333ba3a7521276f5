"""Platform analytics: market share, lifecycle and catalogue overlap.

Window functions here run over platform-level aggregates, never over individual listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ludomart.analytics.measures import aggregate_sales
from ludomart.functions.exact import exact_sum, exact_total, percent, ratio
from ludomart.operators.aggregates import aggregate_by, with_window_share
from ludomart.operators.ranking import desc_with_tie_breaks
from ludomart.operators.rows import filter_present

# Release patterns with more platforms than this are split across tasks.
PLATFORMS_PER_BLOCK = 32


def share_of_decade(flat: DataFrame) -> DataFrame:
    """Rank platforms by sales within each decade, with individual and cumulative market share."""
    totals = aggregate_sales(filter_present(flat, ["decade"]), "decade", "platform")
    decade_window = Window.partitionBy("decade")
    rank_window = decade_window.orderBy(*desc_with_tie_breaks("sales", "platform"))
    decade_sales = exact_sum("sales", decade_window)
    return totals.select(
        "decade",
        "platform",
        row_number().over(rank_window).alias("position"),
        "sales",
        percent("sales", decade_sales).alias("share_pct"),
        percent(exact_sum("sales", rank_window), decade_sales).alias("cumulative_pct"),
    )


def lifecycle(flat: DataFrame) -> DataFrame:
    """Compute each platform's yearly sales, market share and growth, zero-filling gap years."""
    covered = filter_present(flat, ["platform"]).filter("in_coverage")
    totals = aggregate_sales(covered, "platform", "year_id")
    next_release_year = lead("year_id").over(
        Window.partitionBy("platform").orderBy("year_id")
    )
    spans = totals.withColumn("until", coalesce(next_release_year - 1, "year_id"))
    yearly = spans.withColumn("year", explode(sequence("year_id", "until")))
    is_gap_year = col("year") != col("year_id")
    yearly = yearly.withColumns(
        {
            name: when(is_gap_year, 0).otherwise(col(name))
            for name in ("listings", "sales")
        }
    )

    window = Window.partitionBy("platform")
    yearly = yearly.withColumn("previous", lag("sales").over(window.orderBy("year")))
    peak_year = first("year").over(
        window.orderBy(*desc_with_tie_breaks("sales", "year"))
    )
    return with_window_share(yearly, ["year"], "sales").select(
        "platform",
        "year",
        "listings",
        "sales",
        exact_sum("sales", window.orderBy("year")).alias("cumulative_sales"),
        "share_pct",
        percent(exact_total("sales", -col("previous")), "previous").alias("growth_pct"),
        (col("year") == peak_year).alias("is_peak"),
    )


def overlap(silver: DataFrame) -> DataFrame:
    """Count shared titles per overlapping platform pair, and how many each side released first.

    Individual titles are never self-joined or exploded. They are counted per release pattern, and
    each distinct pattern then adds its count to the corresponding cells of the platform matrix.
    """
    block = F.slice("pattern", col("start"), PLATFORMS_PER_BLOCK)
    pattern_suffix = F.slice("pattern", col("start") + col("offset"), size("pattern"))
    cells = (
        _release_patterns(silver)
        .select("*", posexplode(block).alias("offset", "a"))
        .select("titles", "a", explode(pattern_suffix).alias("b"))
    )

    def count_titles_if(condition: Column) -> Column:
        return F.sum(when(condition, col("titles")).otherwise(0))

    matrix = aggregate_by(
        cells,
        [col("a.platform").alias("platform_a"), col("b.platform").alias("platform_b")],
        shared_titles=F.sum("titles"),
        a_first=count_titles_if(col("a.turn") < col("b.turn")),
        b_first=count_titles_if(col("a.turn") > col("b.turn")),
        same_day=count_titles_if(col("a.turn") == col("b.turn")),
    )
    # The matrix diagonal holds each platform's total title count.
    is_diagonal = col("platform_a") == col("platform_b")
    title_count = F.max(when(is_diagonal, col("shared_titles")))
    count_a = title_count.over(Window.partitionBy("platform_a"))
    count_b = title_count.over(Window.partitionBy("platform_b"))
    jaccard = ratio("shared_titles", count_a + count_b - col("shared_titles")).alias(
        "jaccard"
    )
    return matrix.select(*matrix.columns[:3], jaccard, *matrix.columns[3:]).filter(
        ~is_diagonal
    )


def _release_patterns(silver: DataFrame) -> DataFrame:
    """Count `titles` per release `pattern`, with one row for each block's `start` index.

    A pattern lists a title's distinct platforms, each with its rank by release date (`turn`).
    """
    exact_date = when(~col("is_approx_date"), col("release_date"))
    releases = aggregate_by(
        filter_present(silver, ["title", "platform"]),
        ["title", "platform"],
        day=F.min(exact_date),
    )
    titles = aggregate_by(
        releases,
        ["title"],
        releases=sort_array(collect_list(struct("platform", "day"))),
        days=sort_array(collect_list("day")),
    )
    pattern = transform(
        "releases",
        lambda release: struct(
            release.platform.alias("platform"),
            array_position("days", release.day).alias("turn"),
        ),
    )
    block_starts = sequence(lit(1), size("pattern"), lit(PLATFORMS_PER_BLOCK))
    blocks = titles.select(pattern.alias("pattern")).withColumn(
        "start", explode(block_starts)
    )
    return aggregate_by(blocks, ["pattern", "start"], titles=count("*"))
