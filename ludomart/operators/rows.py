"""Helpers for filtering rows, creating empty DataFrames and building unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ludomart.functions.parsing import in_range


def filter_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(
        reduce(and_, [col(name).isNotNull() for name in columns], lit(True))
    )


def filter_range(
    df: DataFrame, column: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Keep rows whose value is in an inclusive range. Pass None to leave a side unbounded."""
    return df.filter(in_range(col(column), low, high))


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a batch or streaming DataFrame."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.sparkSession.range(0).select(*null_columns).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
