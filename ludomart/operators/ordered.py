"""Running totals, ranks and row numbers over groups of any size.

A window function sorts an entire group in a single task. These operators split the sort order
into range buckets, compute within each bucket, then add an offset from the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
)

from ludomart.functions.exact import exact_total
from ludomart.operators.aggregates import aggregate_by, deterministic_sum
from ludomart.operators.ranking import SortOrder
from ludomart.runtime.scratch import checkpoint_partitions

# Each log-scale bucket spans 0.4% of its value, so 10,600 buckets cover 0 to 10^18.
_BUCKETS_PER_LOG_UNIT = 256


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], value_column: str, measures: Sequence[str]
) -> DataFrame:
    """Add running totals in descending value order, given one row per group and value.

    For each measure, adds `<measure>_above` (the sum over higher values in the group) and
    `<measure>_total` (the sum over the whole group). `value_column` must be numeric and non-null.
    """
    bucket_id = floor(
        signum(value_column) * log1p(F.abs(value_column)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = df.withColumn("_slice", struct(*group_by, bucket_id.alias("_scale")))
    bucket_totals_df = aggregate_by(
        bucketed_df, ["_slice"], **{m: deterministic_sum(df, m) for m in measures}
    )

    group_window = Window.partitionBy(*[col("_slice")[name] for name in group_by])
    preceding_frame = (Window.unboundedPreceding, -1)
    higher_buckets_window = group_window.orderBy(desc("_slice._scale")).rowsBetween(
        *preceding_frame
    )
    higher_values_window = (
        Window.partitionBy("_slice")
        .orderBy(desc(value_column))
        .rowsBetween(*preceding_frame)
    )

    def sum_over(name: str, window: WindowSpec) -> Column:
        return coalesce(deterministic_sum(df, name, window), lit(0))

    offsets_df = bucket_totals_df.select(
        "_slice",
        *[
            sum_over(name, higher_buckets_window).alias(f"{name}_above")
            for name in measures
        ],
        *[sum_over(name, group_window).alias(f"{name}_total") for name in measures],
    )
    local_sums = {
        f"_{name}_within": sum_over(name, higher_values_window) for name in measures
    }

    def build_running_total(name: str) -> Column:
        partial_sums = col(f"{name}_above"), col(f"_{name}_within")
        return (
            exact_total(*partial_sums)
            if dict(df.dtypes)[name] == "double"
            else sum(partial_sums)
        )

    joined_df = bucketed_df.join(offsets_df, "_slice").withColumns(local_sums)
    return joined_df.withColumns(
        {f"{m}_above": build_running_total(m) for m in measures}
    ).drop("_slice", *local_sums)


def rank_by_value(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the descending `rank` within each group and the `group_total` of `value_column`.

    The rank is 1 plus the number of rows with a higher value, so ties share a rank. Tied rows are
    aggregated before sorting. Group keys and values must not be null.
    """
    counts_df = aggregate_by(
        df,
        [*group_by, value_column],
        _rows=count("*"),
        _sum=deterministic_sum(df, value_column),
    )
    ranks_df = with_running_totals(
        counts_df, group_by, value_column, ["_rows", "_sum"]
    ).select(
        *group_by,
        value_column,
        (col("_rows_above") + 1).alias("rank"),
        col("_sum_total").alias("group_total"),
    )
    return df.join(ranks_df, [*group_by, value_column]).select(
        *df.columns, "rank", "group_total"
    )


def with_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and prepend `position`, a consecutive row number starting at 1.

    The output partitions are ordered, so the files written from them are ordered too.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_partition": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    sorted_df = checkpoint_partitions(sorted_df)
    partition_stats_df = aggregate_by(
        sorted_df, ["_partition"], size=count("*"), start=F.min("_serial")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_partition")) - col("size")
    offsets_df = partition_stats_df.select(
        "_partition", (preceding_count - col("start") + 1).alias("_shift")
    )
    # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
    joined_df = sorted_df.join(broadcast(offsets_df), "_partition")
    return joined_df.select(
        (col("_serial") + col("_shift")).alias("position"), *df.columns
    )
