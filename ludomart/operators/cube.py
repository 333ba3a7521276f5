"""Cube aggregations that avoid replicating every input row once per grouping set.

Both operators identify the grouping set in `level`, numbered like `grouping_id`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from ludomart.operators.aggregates import aggregate_by, deterministic_sum
from ludomart.operators.rows import union_all


def cube_sums(
    df: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate additive measures at the finest grain, then roll them up to every grouping set.

    Unlike Spark's cube, this returns a grand total row even if the input is empty.
    """
    cells_df = aggregate_by(df, dimensions, **measures).select(
        _explode_grouping_sets(dimensions), *measures
    )
    grand_total_df = df.sparkSession.range(1).select(
        lit(2 ** len(dimensions) - 1).alias("level")
    )
    sums = {name: deterministic_sum(cells_df, name) for name in measures}
    return aggregate_by(
        union_all([cells_df, grand_total_df]), ["level", *dimensions], **sums
    )


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact `distinct_count` of a column's non-null values for every grouping set.

    Values that occur in the same set of cube cells contribute equally at every level, so they are
    counted per cell set first and only the distinct sets are rolled up. The size of each set is
    bounded by the size of the result.
    """
    cell_set = sort_array(collect_set(struct(*dimensions)))
    values_df = aggregate_by(df, [column], _cells=cell_set)
    cell_sets_df = aggregate_by(values_df, ["_cells"], _values=count(column))
    hashed_df = cell_sets_df.withColumn("_set", unhex(sha2(to_json("_cells"), 256)))
    cells_df = hashed_df.select("_set", "_values", inline("_cells"))
    expanded_df = cells_df.select(
        "_set", "_values", _explode_grouping_sets(dimensions)
    ).distinct()
    return aggregate_by(
        expanded_df, ["level", *dimensions], distinct_count=F.sum("_values")
    )


def _explode_grouping_sets(dimensions: Sequence[str]) -> Column:
    """Explode a cube cell into one row per grouping set, with its `level` and dimension values."""

    def build_grouping_key(level: int, mask: Sequence[bool]) -> Column:
        values = [
            when(lit(included), col(name)).alias(name)
            for name, included in zip(dimensions, mask)
        ]
        return struct(lit(level).alias("level"), *values)

    masks = product([True, False], repeat=len(dimensions))
    return inline(
        array(*[build_grouping_key(level, mask) for level, mask in enumerate(masks)])
    )
