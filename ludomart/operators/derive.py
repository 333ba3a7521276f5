"""Row-level derived columns: flags, labels and surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, dayofmonth, lit, when, year

from ludomart.functions.keys import KeyFunction, hash_key


def presence_flags(rows: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Add a not-null flag for each `flag: column` entry."""
    return rows.withColumns(
        {flag: col(name).isNotNull() for flag, name in flags.items()}
    )


def extract_year(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Add the year of a date column."""
    return rows.withColumn(out, year(column))


def approximate_date_flag(
    rows: DataFrame, column: str, month_days: Sequence[tuple[int, int]], out: str
) -> DataFrame:
    """Flag placeholder (month, day) dates used when only the year is known. Never null."""
    month_day = F.month(column) * 100 + dayofmonth(column)
    is_placeholder = month_day.isin([month * 100 + day for month, day in month_days])
    return rows.withColumn(out, coalesce(is_placeholder, lit(False)))


def generic_category_flag(
    rows: DataFrame, column: str, values: Sequence[str], out: str
) -> DataFrame:
    """Flag catch-all categories by exact match. Nulls propagate."""
    return rows.withColumn(out, col(column).isin(*values))


def placeholder_suffix_flag(
    rows: DataFrame, column: str, suffix: str, out: str
) -> DataFrame:
    """Flag paths that end with a placeholder suffix. Nulls propagate."""
    return rows.withColumn(out, col(column).endswith(suffix))


def coverage_flag(
    rows: DataFrame, column: str, low: int, high: int, out: str
) -> DataFrame:
    """Flag values within an inclusive range. Nulls propagate."""
    return rows.withColumn(out, col(column).between(low, high))


def decade_label(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Add the decade as a string: the first three digits of the year followed by a zero."""
    return rows.withColumn(
        out, concat(col(column).cast("string").substr(1, 3), lit("0"))
    )


def period_bucket(
    rows: DataFrame, column: str, periods: Mapping[str, tuple[int, int]], out: str
) -> DataFrame:
    """Add the label of the first inclusive range containing the value, or null if none matches."""
    value = col(column)
    label_exprs = [
        when(value.between(*bounds), label) for label, bounds in periods.items()
    ]
    return rows.withColumn(out, coalesce(*label_exprs))


def value_band(
    rows: DataFrame,
    column: str,
    edges: Sequence[float],
    labels: Sequence[str],
    out: str,
) -> DataFrame:
    """Bin values into labelled bands, each inclusive of its lower edge. Nulls propagate."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            "bands need ascending edges, and one label more than there are edges"
        )
    value = col(column)
    label_exprs = [
        when(value < edge, label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return rows.withColumn(
        out, coalesce(*label_exprs, when(value.isNotNull(), labels[-1]))
    )


def surrogate_key(
    rows: DataFrame, columns: Sequence[str], out: str, key: KeyFunction = hash_key
) -> DataFrame:
    """Add a deterministic surrogate key derived from the natural key in `columns`."""
    return rows.withColumn(out, key(*columns))
