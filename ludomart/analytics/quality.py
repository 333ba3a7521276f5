"""Data quality reports: rejected values, source completeness and sales reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ludomart.functions.exact import exact_sum, exact_total, percent, sum_or_zero
from ludomart.functions.text import fold_code
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.cleaning import CleaningRule, has_rejected_value
from ludomart.operators.joins import enrich_with_lookup
from ludomart.operators.rows import filter_present, union_all
from ludomart.schema import REGIONAL_SALES

# Maximum combined error of five values that are each rounded to two decimal places.
ROUNDING_TOLERANCE = 0.025


def file_scorecard(
    records: DataFrame,
    rules: Mapping[str, CleaningRule],
    silver: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Summarize each file's raw rows, rows with rejected values, and rows and sales in silver."""
    raw_stats = aggregate_by(
        records,
        ["file_id"],
        raw_rows=count("*"),
        rows_with_rejects=count_if(has_rejected_value(rules)),
    )
    silver_stats = aggregate_by(
        silver,
        ["file_id"],
        surviving_rows=count("*"),
        surviving_sales=sum_or_zero("total_sales"),
    )
    combined = union_all([raw_stats, silver_stats])
    totals = {
        name: zeroifnull(F.sum(name)) for name in combined.columns if name != "file_id"
    }
    source_defaults = {"is_listed": lit(False), "source_name": None}
    registered_files = register.withColumn("is_listed", lit(True))
    file_stats = aggregate_by(combined, ["file_id"], **totals)
    scorecard = enrich_with_lookup(
        file_stats, registered_files, "file_id", source_defaults
    )
    return scorecard.select("file_id", *source_defaults, *totals)


def on_unmapped_platforms(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return rows whose non-null platform code is missing from the platform lookup table."""
    mapped = broadcast(platforms.select("platform_code"))
    return filter_present(listings, ["platform_code"]).join(
        mapped, "platform_code", "left_anti"
    )


def unmapped_codes(unmapped: DataFrame, platforms: DataFrame) -> DataFrame:
    """Aggregate unmapped silver rows by platform code and suggest the likely intended code."""
    codes = aggregate_by(
        unmapped,
        ["platform_code"],
        listings=count("*"),
        sales=exact_sum("total_sales"),
        first_year=F.min("release_year"),
        last_year=F.max("release_year"),
    )
    normalized_code = fold_code("platform_code").alias("folded")
    suggestions = aggregate_by(
        platforms, [normalized_code], suggested_code=F.min("platform_code")
    )
    enriched = codes.select("*", normalized_code).join(
        broadcast(suggestions), "folded", "left"
    )
    return enriched.drop("folded")


def regional_total_mismatch(
    silver: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Find listings whose regional sum has no total or differs from it by more than `tolerance`."""
    regions = [zeroifnull(name) for name in REGIONAL_SALES]
    sums = struct(
        exact_total(*regions).alias("regional_sum"),
        exact_total("total_sales", *[-region for region in regions]).alias("gap"),
    )
    # Use a generator so the sums are evaluated once rather than in every predicate on the gap.
    with_sums = silver.filter(coalesce(*REGIONAL_SALES).isNotNull()).select(
        "title", "platform_code", "total_sales", inline(array(sums))
    )
    gap = col("gap")
    mismatch_type = (
        when(gap.isNull(), "no_total")
        .when(gap > tolerance, "total_higher")
        .when(gap < -tolerance, "total_lower")
    )
    return filter_present(with_sums.withColumn("problem", mismatch_type), ["problem"])


def coverage_by_year(flat: DataFrame) -> DataFrame:
    """Report completeness per release year, so sparse data is not mistaken for market decline."""
    return aggregate_by(
        flat,
        ["year_id", "in_coverage"],
        listings=count("*"),
        titles=count_distinct("title"),
        with_sales=count_if("has_sales"),
        with_score=count_if("has_score"),
        approx_dates=count_if("is_approx_date"),
        placeholder_imgs=count_if("is_placeholder_img"),
    ).withColumn("sales_coverage_pct", percent("with_sales", "listings"))
