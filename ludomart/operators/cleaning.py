"""Rule-based cleaning of string columns. Invalid values become null; rows are never dropped.

Each rule defines both the transformation and its outcome label, which keeps audits consistent
with the cleaning logic.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from ludomart.functions.parsing import DAY_FIRST, in_range, parse_date, parse_number
from ludomart.functions.text import equals_any_ignore_case, tidy

# Outcomes in which a non-null source value is discarded as invalid.
REJECTION_REASONS = ("malformed", "out_of_range")


class CleaningRule(ABC):
    """Base class for rules that clean a single raw column."""

    @abstractmethod
    def parse(self, raw: Column) -> Column:
        """Parse the raw string without applying any range check."""

    @abstractmethod
    def outcome(self, raw: Column) -> Column:
        """Return the cleaning outcome label, which is `missing` for null input."""


@dataclass(frozen=True)
class TextRule(CleaningRule):
    """Normalize whitespace and replace sentinel values (case-insensitive) with null."""

    sentinels: tuple[str, ...] = ()

    def parse(self, raw: Column) -> Column:
        return (
            when(~equals_any_ignore_case(raw, self.sentinels), tidy(raw))
            if self.sentinels
            else tidy(raw)
        )

    def outcome(self, raw: Column) -> Column:
        value = self.parse(raw)
        return (
            when(raw.isNull(), "missing")
            .when(value == raw, "kept")
            .when(value.isNull(), "unknown")
            .otherwise("respaced")
        )


@dataclass(frozen=True)
class NumberRule(CleaningRule):
    """Parse a plain numeric string and validate it against an inclusive range."""

    low: float | None = None
    high: float | None = None

    def parse(self, raw: Column) -> Column:
        return parse_number(raw)

    def outcome(self, raw: Column) -> Column:
        value = self.parse(raw)
        return (
            when(raw.isNull(), "missing")
            .when(in_range(value, self.low, self.high), "kept")
            .when(value.isNull(), "malformed")
            .otherwise("out_of_range")
        )


@dataclass(frozen=True)
class DateRule(CleaningRule):
    """Parse a date in a fixed format. With `strict`, a malformed date fails the job."""

    layout: str = DAY_FIRST
    strict: bool = False

    def parse(self, raw: Column) -> Column:
        parsed_date = parse_date(raw, self.layout)
        if not self.strict:
            return parsed_date
        error_message = concat(lit(f"not a {self.layout} date: "), raw)
        return coalesce(parsed_date, when(raw.isNotNull(), raise_error(error_message)))

    def outcome(self, raw: Column) -> Column:
        is_malformed = parse_date(raw, self.layout).isNull()
        return (
            when(raw.isNull(), "missing")
            .when(is_malformed, "malformed")
            .otherwise("kept")
        )


def apply_cleaning_rules(df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Apply each rule to its column, leaving other columns unchanged.

    Range checks run in a separate projection so that each number is parsed only once.
    """
    parse_exprs, range_exprs = _build_projections(
        df.sparkSession.sparkContext, tuple(rules.items())
    )
    return df.withColumns(parse_exprs).withColumns(range_exprs)


def has_rejected_value(rules: Mapping[str, CleaningRule]) -> Column:
    """Return a predicate that is true if any value in a raw row is rejected by its rule."""
    outcomes = [rule.outcome(col(name)) for name, rule in rules.items()]
    return reduce(or_, [outcome.isin(*REJECTION_REASONS) for outcome in outcomes])


def get_rejected_cells(
    df: DataFrame, rules: Mapping[str, CleaningRule], id_columns: Sequence[str]
) -> DataFrame:
    """Return the `id_columns`, `column_name`, `raw_value` and `reason` for each rejected cell."""

    def build_cell_struct(name: str, rule: CleaningRule) -> Column:
        return struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            rule.outcome(col(name)).alias("reason"),
        )

    cells_df = df.select(
        *id_columns,
        inline(array(*[build_cell_struct(*entry) for entry in rules.items()])),
    )
    return cells_df.filter(col("reason").isin(*REJECTION_REASONS))


def audit_rules(df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Count `cells` and `distinct_values` per `column_name` and `outcome`.

    Values are counted first so that each rule is evaluated once per distinct value.
    """
    cells_df = df.unpivot([], list(rules), "column_name", "value")
    value_counts_df = cells_df.groupBy("column_name", "value").count()
    columns_by_rule = defaultdict(list)
    for name, rule in rules.items():
        columns_by_rule[rule].append(name)
    outcomes = [
        when(col("column_name").isin(names), rule.outcome(col("value")))
        for rule, names in columns_by_rule.items()
    ]
    return value_counts_df.groupBy(
        "column_name", coalesce(*outcomes).alias("outcome")
    ).agg(F.sum("count").alias("cells"), count("value").alias("distinct_values"))


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces and collapse internal whitespace."""
    return apply_cleaning_rules(df, dict.fromkeys(columns, TextRule()))


def nullify_sentinels(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str]
) -> DataFrame:
    """Normalize text as in `normalize_text` and replace missing-value sentinels with null."""
    return apply_cleaning_rules(df, dict.fromkeys(columns, TextRule(tuple(sentinels))))


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse plain numeric strings as doubles. All other strings become null."""
    return apply_cleaning_rules(df, dict.fromkeys(columns, NumberRule()))


def parse_dates(
    df: DataFrame, columns: Sequence[str], layout: str = DAY_FIRST, strict: bool = False
) -> DataFrame:
    """Parse dates in the `layout` format. Malformed values become null, or raise if `strict`."""
    return apply_cleaning_rules(df, dict.fromkeys(columns, DateRule(layout, strict)))


def nullify_out_of_range(
    df: DataFrame, columns: Sequence[str], low: float | None, high: float | None
) -> DataFrame:
    """Replace numbers outside an inclusive range with null rather than clamping them."""
    return df.withColumns({name: _within(name, low, high) for name in columns})


def nullify_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative numbers with null. Zero is preserved."""
    return nullify_out_of_range(df, columns, 0, None)


@cache
def _build_projections(
    context: SparkContext, rules: tuple[tuple[str, CleaningRule], ...]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build parse and range-check expressions, cached per context to save hundreds of JVM calls."""
    parse_exprs = {name: rule.parse(col(name)) for name, rule in rules}
    number_rules = [
        (name, rule) for name, rule in rules if isinstance(rule, NumberRule)
    ]
    return parse_exprs, {
        name: _within(name, rule.low, rule.high) for name, rule in number_rules
    }


def _within(name: str, low: float | None, high: float | None) -> Column:
    value = col(name)
    return when(in_range(value, low, high), value)
