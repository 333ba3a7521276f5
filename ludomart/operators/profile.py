"""Table-level row counts, profiling and comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    to_json,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from ludomart.functions.exact import exact_sum, percent
from ludomart.operators.ranking import top_k
from ludomart.operators.rows import union_all
from ludomart.runtime.scratch import materialize

# Tables are compared in hash buckets, so only buckets that differ need a row-level comparison.
_NUM_BUCKETS = 2**12

# Each profiled value is stored in a typed field, since an ID is over twice as large as a string.
_CELL_SCHEMA = {
    "position": "int",
    "number": "double",
    "whole": "bigint",
    "text": "string",
}
_CELL_FIELD_BY_TYPE = {
    "int": "number",
    "double": "number",
    "bigint": "whole",
    "timestamp": "whole",
}


def row_count(df: DataFrame, out: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(out))


def count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in one pass, returning a single row."""
    return df.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def profile_cardinality(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row with `total_rows` and an exact non-null distinct count per `name: column`."""
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in columns.items()
    ]
    return df.agg(count("*").alias("total_rows"), *distinct_counts)


def null_profile(df: DataFrame) -> DataFrame:
    """Compute each column's `null_count` and `null_pct` in one pass, highest null rate first."""
    return _compute_null_rates(df, {name: isnull(name) for name in df.columns}, lit(1))


def profile_joined_nulls(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Compute the `null_profile` of `df` left-joined to a lookup, without a row-level join.

    Rows are pre-aggregated by join key and null pattern, and only those counts are joined.
    """
    null_pattern = concat(
        *[when(isnull(name), "-").otherwise("x") for name in df.columns]
    )
    counts_df = df.groupBy(on, null_pattern.alias("_pattern")).agg(
        count("*").alias("_rows")
    )
    source_nulls = {
        name: substring("_pattern", n, 1) == "-" for n, name in enumerate(df.columns, 1)
    }
    lookup_nulls = {name: isnull(name) for name in lookup_df.columns}
    return _compute_null_rates(
        counts_df.join(lookup_df, on, "left"), source_nulls | lookup_nulls, col("_rows")
    )


def _compute_null_rates(
    df: DataFrame, null_checks: Mapping[str, Column], weight: Column
) -> DataFrame:
    counts = [
        zeroifnull(F.sum(when(is_null, weight))).alias(c)
        for c, is_null in null_checks.items()
    ]
    null_counts_df = df.agg(F.sum(weight).alias("_rows"), *counts)
    profile_df = null_counts_df.unpivot(
        "_rows", list(null_checks), "column_name", "null_count"
    ).select(
        "column_name", "null_count", percent("null_count", "_rows", 1).alias("null_pct")
    )
    return top_k(profile_df, [desc("null_pct")], len(null_checks))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's position, type, null count, exact distinct count and min/max.

    Min and max cover int, double and string columns. A single aggregation counts the values of
    all columns. An empty table still yields one row per column.
    """
    names, dtypes = zip(*df.dtypes)

    def build_cell_struct(position: int, name: str, dtype: str) -> Column:
        value = unix_micros(name) if dtype == "timestamp" else col(name)
        fields = {
            "position": lit(position),
            _CELL_FIELD_BY_TYPE.get(dtype, "text"): value,
        }
        return struct(
            *[
                fields.get(f, lit(None)).cast(field_type).alias(f)
                for f, field_type in _CELL_SCHEMA.items()
            ]
        )

    cells = array(
        *[
            build_cell_struct(ordinal, *column)
            for ordinal, column in enumerate(df.dtypes, 1)
        ]
    )
    value_counts_df = df.select(inline(cells)).groupBy(*_CELL_SCHEMA).count()
    positions_df = df.sparkSession.range(1, len(names) + 1, 1, 1).select(
        col("id").cast("int")
    )
    position = col("position")
    is_not_null = isnotnull("number") | isnotnull("whole") | isnotnull("text")
    dtype = element_at(lit(list(dtypes)), position)
    number = col("number").cast("double")
    text = when(dtype == "string", col("text"))
    grouped = union_all([value_counts_df, positions_df.toDF("position")]).groupBy(
        element_at(lit(list(names)), position).alias("column_name"),
        position,
        dtype.alias("data_type"),
    )
    return grouped.agg(
        zeroifnull(F.sum(when(~is_not_null, col("count")))).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
    )


def reconcile_row_counts(
    before_df: DataFrame, after_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with `rows_before`, `rows_after`, `rows_removed` and a count per condition.

    Conditions are evaluated against `after_df`.
    """
    counts_df = union_all(
        [
            row_count(before_df, "rows_before"),
            count_by_condition(after_df, {"rows_after": lit(True), **conditions}),
        ]
    )
    rows_before = F.max("rows_before")
    rows_after = F.max("rows_after")
    return counts_df.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        *[F.max(name).alias(name) for name in conditions],
    )


def table_census(
    tables: Mapping[str, DataFrame], sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the `table_name` and `row_count` of each table.

    `sums` optionally maps table names to a column whose sum is reported as `control_total`.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        measures = [lit(name).alias("table_name"), count("*").alias("row_count")]
        if sums and name in sums:
            measures.append(exact_sum(sums[name]).alias("control_total"))
        return df.agg(*measures)

    return union_all(summarize_table(name, df) for name, df in tables.items())


def compare_contents(
    first_df: DataFrame, second_df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Compare two tables as multisets of rows and return a single summary row.

    The summary has `first_rows`, `second_rows`, `only_first`, `only_second` and `identical`.
    Rows are hashed into buckets. Buckets with matching row counts and sums of 128-bit row
    fingerprints are skipped; rows in the remaining buckets are shuffled and compared exactly.
    """
    first_df = first_df.drop(*ignore)
    second_df = second_df.drop(*ignore)
    combined_df = first_df.withColumn("_is_first", lit(True)).unionByName(
        second_df.withColumn("_is_first", lit(False))
    )
    hash_inputs = [
        expr
        for name, dtype in combined_df.drop("_is_first").dtypes
        for expr in _get_hash_inputs(name, dtype)
    ]
    bucketed_df = combined_df.withColumn(
        "_slice", pmod(F.hash(*hash_inputs), lit(_NUM_BUCKETS))
    )
    fingerprints = {
        f"_print_{salt}": xxhash64(lit(salt), *hash_inputs) for salt in (1, 2)
    }
    # Split each hash into 32-bit halves so that the sums do not overflow.
    hash_halves = [
        half
        for name in fingerprints
        for half in (shiftright(name, 32), col(name) % 2**32)
    ]
    sign = when(col("_is_first"), 1).otherwise(-1)
    buckets_df = (
        bucketed_df.withColumns(fingerprints)
        .groupBy("_slice")
        .agg(
            count_if("_is_first").alias("first_rows"),
            count_if(~col("_is_first")).alias("second_rows"),
            greatest(*[F.sum(sign * term) != 0 for term in (1, *hash_halves)]).alias(
                "differs"
            ),
        )
    )
    buckets_df = materialize(buckets_df, "slices")
    candidates_df = bucketed_df.join(
        broadcast(buckets_df.filter("differs")), "_slice", "left_semi"
    )
    # Grouping wide rows by a single struct cuts the run time by a third.
    count_diffs_df = candidates_df.groupBy(struct(*first_df.columns)).agg(
        F.sum(sign).alias("surplus")
    )
    count_diff, zero = col("surplus"), lit(0)
    metrics = {
        "first_rows": "first_rows",
        "second_rows": "second_rows",
        "only_first": greatest(count_diff, zero),
        "only_second": greatest(-count_diff, zero),
    }
    partial_counts_df = union_all([buckets_df, count_diffs_df.select(count_diff)])
    summary_df = partial_counts_df.agg(
        *[coalesce(F.sum(term), zero).alias(n) for n, term in metrics.items()]
    )
    return summary_df.withColumn(
        "identical", col("only_first") + col("only_second") == 0
    )


def _get_hash_inputs(name: str, dtype: str) -> list[Column]:
    """Return null-aware hash inputs. Spark's hashes skip nulls, even inside arrays and structs."""
    nested_json = to_json(name) if dtype.startswith(("array", "struct")) else lit(None)
    return [isnull(name), col(name), nested_json]
