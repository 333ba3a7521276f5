"""Approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The count error is at most 3.5 / FREQUENT_VALUE_COUNTERS of all rows, which is under 0.1%.
FREQUENT_VALUE_COUNTERS = 6000

# Merge sketches in two stages so that no single task has to merge the output of all the others.
TASKS_PER_MERGE = 1000


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_LOG_REGISTERS)


def profile_approx_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (`filled`) and its `distinct_estimate`."""

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("filled"), build_hll_sketch(name).alias("sketch")
        )

    def merge_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(col(name).filled)).alias("filled"),
            hll_sketch_estimate(hll_union_agg(col(name).sketch)).alias(
                "distinct_estimate"
            ),
        )

    partials_df = _group_by_partition_block(rows).agg(
        *[build_partial_stats(name).alias(name) for name in columns]
    )
    return partials_df.agg(array(*map(merge_stats, columns)).alias("all")).select(
        inline("all")
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values found in at least `min_share` of rows, with a `count_estimate`.

    Values below `min_share` by up to twice the sketch's error may appear as false positives.
    """
    threshold = min_share - 3.5 / FREQUENT_VALUE_COUNTERS
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    counters = lit(FREQUENT_VALUE_COUNTERS)
    max_items = lit(ceil(1 / threshold) + 1)

    def build_sketch(name: str) -> Column:
        return call_function("approx_top_k_accumulate", name, counters).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", name, counters)
        return call_function("approx_top_k_estimate", merged, max_items).alias(name)

    partials_df = _group_by_partition_block(rows).agg(
        count("*").alias("_rows"), *map(build_sketch, columns)
    )
    # Group by a constant: without a grouping key, a task with no input fails on its empty sketch.
    top_k_df = partials_df.groupBy(lit(True)).agg(
        F.sum("_rows").alias("_rows"), *map(estimate_top_k, columns)
    )
    candidates_df = top_k_df.unpivot(
        "_rows", list(columns), "column_name", "top"
    ).select("_rows", "column_name", inline("top").alias("value", "count_estimate"))
    is_frequent = col("count_estimate") >= col("_rows") * threshold
    return candidates_df.filter(col("value").isNotNull() & is_frequent).drop("_rows")


def _group_by_partition_block(rows: DataFrame) -> GroupedData:
    block_id = floor(spark_partition_id() / TASKS_PER_MERGE)
    return rows.withColumn("_block", block_id).groupBy("_block")
