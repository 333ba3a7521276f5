"""Shard documents by contiguous ranges of a Hilbert curve over several metadata dimensions.

A lexicographic sort only helps filters on the leading column. Rows that are close on a Hilbert
curve are close in all dimensions, so every shard has a small bounding box, and a filter on any
dimension can skip most files.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from ludomart.llm.documents import (
    PassthroughColumns,
    column,
    metadata_hash,
    row_key,
    text_or_empty,
)
from ludomart.operators.aggregates import aggregate_by
from ludomart.runtime.scratch import materialize
from ludomart.runtime.session import run_concurrently

_SHARD_COLUMNS = ("curve_index", "shard", "slot")

# Approximate per-row overhead in a sort task, excluding the text.
_ROW_BYTES = 128


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add a `curve_index`, a zero-based `shard` and a zero-based `slot` within that shard.

    Each dimension is bucketed by exact quantiles into `2**bits` cells; nulls go to the first.
    Shard sizes differ by at most one row. If `weight` is given (e.g. size in bytes), shards are
    balanced by weight instead, to within the heaviest row; weights that are null or below 1 count
    as 1. Rows in a cell are ordered by id and content, so a skewed cell can span tasks and shards.
    Duplicate rows each get their own slot. With fewer rows than shards, or no rows, the extra
    shards are empty. Input columns are preserved unless they clash with the three new names.
    """
    if num_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, a dimension, at most 16 bits for each and 63 for all"
        )
    quantile_jobs = [partial(_quantiles, docs, name, 1 << bits) for name in dimensions]
    quantiles = run_concurrently(docs.sparkSession, *quantile_jobs)

    def curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array(list(map(_cells, values, quantiles))), bits)
        )

    passthrough = PassthroughColumns(docs, *_SHARD_COLUMNS)
    sort_key = struct(
        arrow_udf(curve_index, "bigint")(*map(column, dimensions)).alias("curve_index"),
        row_key().alias("key"),
        metadata_hash(docs).alias("details"),
    )
    keyed = docs.select(
        *passthrough.packed(),
        sort_key.alias("place"),
        greatest(lit(weight).cast("bigint"), lit(1)).alias("weight"),
        (octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES).alias("bytes"),
    )
    partitioned = _range_partition_by_bytes(keyed)
    sorted_df = _materialize_sorted(
        partitioned.select(*passthrough.names, "place.curve_index", "weight")
    )

    doubled_midpoint = (2 * col("before") + col("weight")).cast("decimal(20,0)")
    shard = call_function("div", doubled_midpoint * num_shards, 2 * col("total")).cast(
        "int"
    )
    runs = aggregate_by(
        _with_cumulative_weight(sorted_df),
        [col("part").alias("run_part"), shard.alias("shard")],
        first=F.min("serial"),
        rows=count("*"),
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("first")) - col(
        "rows"
    )
    # Safe to broadcast: there is at most one run per partition or shard boundary.
    runs = broadcast(runs.withColumn("first_slot", first_slot))
    offset = col("serial") - col("first")
    joined = sorted_df.join(
        runs, (col("part") == runs.run_part) & offset.between(0, runs.rows - 1)
    )
    sharded = joined.withColumn("slot", runs.first_slot + offset)
    return sharded.select(*passthrough.unpacked(), *_SHARD_COLUMNS)


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write `assign_hilbert_shards` output to a new directory.

    Rows are stored as Parquet partitioned by shard, alongside each shard's min/max statistics.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy(*[] if sharded.isEmpty() else ["shard"]).parquet(
        f"{path}/rows"
    )
    mins = struct(*[F.min(column(name)).alias(name) for name in dimensions])
    maxes = struct(*[F.max(column(name)).alias(name) for name in dimensions])
    stats = aggregate_by(
        sharded, ["shard"], rows=count("*"), lowest=mins, highest=maxes
    )
    stats.write.parquet(f"{path}/boxes")


def find_overlapping_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of shards whose bounding box overlaps the inclusive dimension ranges."""
    predicates = [
        (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        for name, (low, high) in ranges.items()
    ]
    stats = spark.read.parquet(f"{path}/boxes").filter(
        reduce(and_, predicates, lit(True))
    )
    return sorted(row.shard for row in stats.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read rows within the inclusive dimension ranges, pruning shards that do not overlap."""
    df = spark.read.parquet(f"{path}/rows")
    if not ranges:
        return df
    predicates = [
        column(name).between(low, high) for name, (low, high) in ranges.items()
    ]
    return df.filter(
        reduce(
            and_,
            predicates,
            df.shard.isin(find_overlapping_shards(spark, path, ranges)),
        )
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each point's Hilbert index; `cells` has one row of coordinates per dimension.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are a Gray code: each index bit is the parity of the bits up to it.
    index = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantiles(docs: DataFrame, name: str, cells: int) -> np.ndarray:
    """Compute the `cells - 1` exact quantile boundaries of a dimension from its value counts."""
    values = docs.select(column(name).alias("value")).filter(isnotnull("value"))
    boundaries = (
        _weighted_boundaries(values, count("*"), cells).toArrow().sort_by("before")
    )
    return np.repeat(boundaries["value"].to_numpy(), boundaries["cuts"].to_numpy())[:-1]


def _weighted_boundaries(
    values: DataFrame, weight: Column, num_buckets: int
) -> DataFrame:
    """Return each `value` that ends an equal-weight bucket; `cuts` counts the buckets it ends."""
    value_weights = aggregate_by(values, ["value"], weight=weight)
    ranked = _with_cumulative_weight(
        _materialize_sorted(value_weights.orderBy("value"))
    )

    def bucket_id(rank: Column) -> Column:
        return call_function(
            "div", rank.cast("decimal(20,0)") * num_buckets, col("total")
        )

    cuts = (bucket_id(col("before") + col("weight")) - bucket_id(col("before"))).alias(
        "cuts"
    )
    return ranked.select("before", "value", cuts).filter("cuts > 0")


def _range_partition_by_bytes(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows by `place`, balancing total `bytes` across partitions.

    `orderBy` balances row counts, which causes skew because the curve clusters long texts.
    Instead, sort only the keys first, then assign each row to a range by binary search over the
    upper bounds. There is at most one bound per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _weighted_boundaries(
        df.withColumnRenamed("place", "value"), F.sum("bytes"), num_partitions
    )
    sorted_bounds = bounds.agg(sort_array(collect_list("value")).alias("ends"))
    upper_bounds = materialize(sorted_bounds, "range-ends").scalar()
    df = df.withColumn("range", lit(0))
    range_id = col("range")
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        exceeds_bound = get(upper_bounds, candidate_id - 1) < col("place")
        df = df.withColumn(
            "range", when(exceeds_bound, candidate_id).otherwise(range_id)
        )
    return df.repartitionById(num_partitions, range_id).sortWithinPartitions("place")


def _cells(values: pa.Array, quantiles: np.ndarray) -> np.ndarray:
    """Map values to quantile cells. A value that spans several cells maps to the middle one."""
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    cells = np.zeros(len(values), np.int64)
    first, last = (
        np.searchsorted(quantiles, non_null, side) for side in ("left", "right")
    )
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = (first + last) // 2
    return cells


def _materialize_sorted(sorted_df: DataFrame) -> DataFrame:
    """Materialize sorted rows with a partition id (`part`) and a consecutive `serial` within it."""
    position_columns = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_columns), "ordered")


def _with_cumulative_weight(df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sum (`before`) and `total` of `weight`, using partition offsets."""
    partition_weights = aggregate_by(df, ["part"], weight=F.sum("weight"))
    offsets = partition_weights.select(
        "part",
        (F.sum("weight").over(Window.orderBy("part")) - col("weight")).alias("before"),
        F.sum("weight").over(Window.partitionBy()).alias("total"),
    )
    local_sum = F.sum("weight").over(
        Window.partitionBy("part").orderBy("serial")
    ) - col("weight")
    # Safe to broadcast: one row per partition, regardless of data size.
    return df.join(broadcast(offsets), "part").withColumn(
        "before", col("before") + local_sum
    )
