"""Grouped aggregations, percentage shares and concentration metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from ludomart.functions.exact import exact_sum, percent
from ludomart.operators.ranking import desc_with_tie_breaks, top_n_per_group
from ludomart.operators.rows import union_all


def aggregate_by(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )


def deterministic_sum(
    rows: DataFrame, column: str, window: WindowSpec | None = None
) -> Column:
    """Sum a column of `rows` per group or over `window`, independently of row order."""
    if dict(rows.dtypes)[column] == "double":
        return exact_sum(column, window)
    return F.sum(column) if window is None else F.sum(column).over(window)


def sort_by_aggregate(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], by: Column
) -> DataFrame:
    """Apply `aggregate_by` and sort by an aggregate that is not included in the result."""
    return (
        aggregate_by(rows, keys, **measures, _by=by).orderBy("_by", *keys).drop("_by")
    )


def with_window_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, digits: int | None = None
) -> DataFrame:
    """Add `share_pct`, each value's percentage of its group total. Use only for small groups.

    The window moves each group into a single partition; see `with_group_share` for larger groups.
    """
    total = exact_sum(value_col, Window.partitionBy(*keys))
    return rows.withColumn("share_pct", percent(value_col, total, digits))


def with_group_share(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    digits: int | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add `share_pct`, each value's percentage of its group total. Rows with null keys are dropped.

    If `among` is given, totals are computed from it instead, for example to compare market
    leaders with the whole market.
    """
    totals = aggregate_by(
        rows if among is None else among, keys, _total=exact_sum(value_col)
    )
    share = percent(value_col, "_total", digits).alias("share_pct")
    return rows.join(totals, list(keys)).select(*rows.columns, share)


def compute_concentration(
    totals: DataFrame, keys: Sequence[str], entity_col: str, value_col: str, n: int
) -> DataFrame:
    """Compute concentration metrics for each group, given one row per group and entity.

    Returns the number of `entities`, their `total`, the `top_total` of the `n` largest, the
    `leader`, and `hhi`, the Herfindahl-Hirschman index (sum of squared percentage shares).
    """
    top_entities = top_n_per_group(
        totals, keys, desc_with_tie_breaks(value_col, entity_col), n
    ).select(
        *keys,
        col(value_col).alias("_top"),
        when(col("position") == 1, col(entity_col)).alias("leader"),
    )
    value = col(value_col).cast("double")
    group_stats = aggregate_by(
        totals,
        keys,
        entities=count("*"),
        total=exact_sum(value_col),
        _squares=F.sum(value * value),
    )
    total = F.max("total")
    return aggregate_by(
        union_all([group_stats, top_entities]),
        keys,
        entities=F.max("entities"),
        total=total,
        top_total=exact_sum("_top"),
        leader=F.max("leader"),
        hhi=try_divide(F.max("_squares"), F.pow(total, 2)) * 10_000,
    )
