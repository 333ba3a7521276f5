"""Top-N selection, deduplication and deterministic sorting.

Filtering directly on `row_number` lets Spark push the limit down before the shuffle, so each task
shuffles at most `n` rows per group regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, xxhash64

SortOrder = Sequence[Column | str]


def ascending(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort order, the standard tie-break."""
    return [asc_nulls_last(name) for name in columns]


def desc_with_tie_breaks(measure: str, *tie_breaks: str) -> list[Column]:
    """Return a sort order of `measure` descending, then each tie-break column ascending."""
    return [desc(measure), *ascending(*tie_breaks)]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: SortOrder,
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1 in `rank_column`. Ties never exceed `n`."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null keys are treated as equal.

    Sorting by the key's hash first resolves most comparisons without reading the full rows.
    """
    return top_n_per_group(df, [xxhash64(*key), *key], order_by, 1, "_place").drop(
        "_place"
    )


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort deterministically by `order_by`, breaking ties on all columns from left to right."""
    return df.orderBy(*order_by, *ascending(*df.columns))


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of `sort_rows`. Each task keeps `k` rows, avoiding a full sort."""
    return sort_rows(df, order_by).limit(k)
