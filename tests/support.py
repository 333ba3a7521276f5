"""Test helpers for comparing rows, inspecting query plans and running SQL in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from ludomart.jobs.sql import statement


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for table_path in Path(input_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(sql).to_arrow_table()


def run_named_query(input_dir: str | Path, name: str) -> pa.Table:
    """Look up a SQL query by name and run it in DuckDB."""
    return run_sql(input_dir, statement(name))


def to_row_tuples(
    table: DataFrame | pa.Table, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    selected = table.select(columns) if columns else table
    return list(zip(*[column.to_pylist() for column in selected.columns], strict=True))


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: Iterable
) -> list:
    """Evaluate a column expression on each input string and return the results in order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(values), pa.string())}))
    return df.select(expression(df.text)).toArrow().column(0).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the shuffle bytes written while an action runs. Requires a local session."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    ordered=False,
) -> None:
    """Assert that rows match, including duplicate counts, with a small tolerance for floats."""
    inputs = [
        to_row_tuples(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key) for rows in inputs
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, round(v, 7)) for i, v in enumerate(row) if isinstance(v, float)
    ]
