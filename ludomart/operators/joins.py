"""Lookup enrichment and null-safe semi and anti joins.

A join side that grows with the data is broadcast only if its measured size fits the budget, since
file size is a poor estimate of in-memory size. Otherwise adaptive query execution (AQE) handles
skewed keys, but only if neither side is aggregated within the join's shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    octet_length,
    zeroifnull,
)

from ludomart.operators.ranking import top_k
from ludomart.runtime.scratch import materialize
from ludomart.runtime.session import broadcast_budget

# Hot key limits. Any group outside the 1,000 largest holds less than 0.1% of the rows.
GIANT_ROWS = 100_000
MAX_HOT_KEYS = 1000

# Broadcast overhead on top of the data itself: an index entry per row and a slot per cell.
_ROW_BYTES, _CELL_BYTES = 48, 12


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Eagerly measure a lookup table and add a broadcast hint if it fits the budget.

    AQE only learns the size after it has also shuffled the other side of the join.
    """
    cell_sizes = [
        zeroifnull(octet_length(lookup_df[name].cast("string")))
        for name in lookup_df.columns
    ]
    row_overhead = lit(_ROW_BYTES + _CELL_BYTES * len(cell_sizes)).cast("long")
    (size,) = lookup_df.agg(zeroifnull(F.sum(sum(cell_sizes, row_overhead)))).first()
    return (
        broadcast(lookup_df)
        if size <= broadcast_budget(lookup_df.sparkSession)
        else lookup_df
    )


def enrich_with_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    fallbacks: Mapping[str, Column | None],
) -> DataFrame:
    """Left-join the columns named in `fallbacks` from a lookup with one row per join key `on`.

    Unmatched rows are kept and filled with the fallback values.
    """
    joined_df = rows.join(lookup_df.select(on, *fallbacks), on, "left")
    return _with_fallbacks(joined_df, rows.columns, fallbacks)


def enrich_with_aggregates(
    rows: DataFrame,
    aggregates_df: DataFrame,
    on: str,
    fallbacks: Mapping[str, Column | None],
    size: str,
) -> DataFrame:
    """Join per-group aggregates back to their source rows, like `enrich_with_lookup`.

    `size` names the column with each group's row count. Aggregates for hot keys are broadcast to
    avoid shuffling the rows of those groups.
    """
    aggregates_df = materialize(
        aggregates_df.select(*dict.fromkeys([on, *fallbacks, size])), on
    )
    hot_keys_df = aggregates_df.filter(col(size) > GIANT_ROWS)
    if hot_keys_df.isEmpty():
        return enrich_with_lookup(rows, aggregates_df, on, fallbacks)
    hot_keys_df = broadcast(
        top_k(hot_keys_df, [desc(size)], MAX_HOT_KEYS).select(on, *fallbacks)
    )
    non_skewed_df = enrich_with_lookup(
        rows.join(hot_keys_df, on, "left_anti"), aggregates_df, on, fallbacks
    )
    return _with_fallbacks(
        rows.join(hot_keys_df, on), rows.columns, fallbacks
    ).unionByName(non_skewed_df)


def resolve_aliases(
    rows: DataFrame, column: str, aliases_df: DataFrame, out: str
) -> DataFrame:
    """Add the canonical name from `aliases_df` by exact match, defaulting to the original name."""
    return enrich_with_lookup(rows, aliases_df, column, {out: col(column)})


def add_lineage(
    rows: DataFrame,
    lineage: DataFrame | Mapping[str, str],
    columns: Sequence[str],
    load_time_column: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Add source lineage columns and a load timestamp.

    `lineage` is either a file registry with one row per `file_id` or constants applied to all rows.
    Missing lineage values are null. `load_time` defaults to the query start time.
    """
    if isinstance(lineage, DataFrame):
        registry_df = broadcast_if_small(lineage.select("file_id", *columns))
        rows = enrich_with_lookup(rows, registry_df, "file_id", dict.fromkeys(columns))
    else:
        rows = rows.withColumns(
            {name: lit(lineage.get(name)).cast("string") for name in columns}
        )
    return rows.withColumn(
        load_time_column, current_timestamp() if load_time is None else lit(load_time)
    )


def null_safe_semi_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs in `others`, using a null-safe left semi join."""
    return _filter_by_key(rows, others, key, "left_semi")


def unmatched_rows(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key does not occur in `others`, using a null-safe left anti join."""
    return _filter_by_key(rows, others, key, "left_anti")


def _with_fallbacks(
    joined_df: DataFrame,
    source_columns: Sequence[str],
    fallbacks: Mapping[str, Column | None],
) -> DataFrame:
    lookup_columns = [
        name if fallback is None else coalesce(name, fallback).alias(name)
        for name, fallback in fallbacks.items()
    ]
    return joined_df.select(*source_columns, *lookup_columns)


def _filter_by_key(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = others.select(*[col(name).alias(f"_other_{name}") for name in key])
    join_condition = [col(name).eqNullSafe(col(f"_other_{name}")) for name in key]
    return rows.join(keys_df, join_condition, how)
