"""Pearson and Spearman correlation within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.ordered import with_running_totals
from ludomart.runtime.scratch import materialize


def compute_correlations(
    df: DataFrame, group_by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute `count` and the `pearson` and `spearman` correlations of two columns per group.

    Correlations are null if either column is constant. Ties get their average rank. Only distinct
    value pairs are ranked, weighted by row count. Group keys and values must not be null.
    """
    pairs_df = materialize(df.groupBy(*group_by, x, y).count(), "value-pairs")
    centred_df = _centred(
        pairs_df.unpivot([*group_by, "count"], [x, y], "_side", "_value"), group_by
    )
    for name in (x, y):
        deviations_df = centred_df.select(
            *group_by, "_side", col("_value").alias(name), col("_centred")
        )
        pairs_df = pairs_df.withColumn("_side", lit(name)).join(
            deviations_df, [*group_by, "_side", name]
        )
        pairs_df = pairs_df.withColumnRenamed("_centred", f"_{name}")

    def weighted_corr(field: str) -> Column:
        dx = col(f"_{x}")[field]
        dy = col(f"_{y}")[field]
        weight = col("count")
        denominator = sqrt(F.sum(weight * dx * dx) * F.sum(weight * dy * dy))
        r = try_divide(F.sum(weight * dx * dy), denominator)
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(both_vary, least(greatest(r, lit(-1.0)), lit(1.0)))

    return aggregate_by(
        pairs_df,
        group_by,
        count=F.sum("count"),
        pearson=weighted_corr("value"),
        spearman=weighted_corr("rank"),
    )


def _centred(values_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Mean-centre each distinct value and its descending rank, per group and input column."""
    partition_by = [*group_by, "_side"]
    counts_df = aggregate_by(values_df, [*partition_by, "_value"], rows=F.sum("count"))
    counts_df = counts_df.withColumn("mass", col("rows") * col("_value"))
    counts_df = with_running_totals(counts_df, partition_by, "_value", ["rows", "mass"])
    centred_value = col("_value") - col("mass_total") / col("rows_total")
    centred_rank = col("rows_above") + (col("rows") - col("rows_total")) / 2
    centred = struct(centred_value.alias("value"), centred_rank.alias("rank"))
    return counts_df.select(*partition_by, "_value", centred.alias("_centred"))
