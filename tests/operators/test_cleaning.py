from datetime import date

import pytest
from pyspark.errors import PySparkException

from ludomart.operators import cleaning
from ludomart.operators.cleaning import DateRule, NumberRule, TextRule
from tests.support import assert_rows_equal, to_row_tuples

RULES = {"firm": TextRule(("unknown",)), "score": NumberRule(0, 10), "day": DateRule()}


@pytest.fixture
def raw(spark):
    # Synthetic records with deliberate data quality issues.
    rows = [
        (1, "Acme", "10", " 01-02-2003"),
        (2, " Acme  Ltd", "10.1", None),
        (3, "UNKNOWN", "ten", "31-02-2003"),
        (4, None, None, None),
    ]
    return spark.createDataFrame(rows, "id int, firm string, score string, day string")


def column(spark, data_type, *values):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def values(df):
    return [value for (value,) in to_row_tuples(df)]


def test_invalid_values_are_nullified_without_dropping_rows(raw):
    assert to_row_tuples(cleaning.apply_cleaning_rules(raw, RULES)) == [
        (1, "Acme", 10, date(2003, 2, 1)),
        (2, "Acme Ltd", None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_only_numbers_and_dates_count_as_rejected(raw):
    assert values(raw.select(cleaning.has_rejected_value(RULES))) == [
        False,
        True,
        True,
        False,
    ]
    assert to_row_tuples(cleaning.get_rejected_cells(raw, RULES, ["id"])) == [
        (2, "score", "10.1", "out_of_range"),
        (3, "score", "ten", "malformed"),
        (3, "day", "31-02-2003", "malformed"),
    ]


def test_audit_counts_cells_and_distinct_values(raw):
    audit = cleaning.audit_rules(raw.union(raw), RULES).filter("column_name = 'firm'")
    expected = [
        ("kept", 2, 1),
        ("respaced", 2, 1),
        ("unknown", 2, 1),
        ("missing", 2, 0),
    ]
    assert_rows_equal(audit.drop("column_name"), expected)


def test_standalone_text_cleaning_functions(spark):
    names = column(spark, "string", " unknown ", "Unknown  Worlds")
    assert values(cleaning.normalize_text(names, ["x"])) == [
        "unknown",
        "Unknown Worlds",
    ]
    assert values(cleaning.nullify_sentinels(names, ["x"], ["UNKNOWN"])) == [
        None,
        "Unknown Worlds",
    ]


def test_standalone_numeric_cleaning_functions(spark):
    numbers = cleaning.parse_numbers(
        column(spark, "string", "-0.1", "0", "10", "10.1", "x"), ["x"]
    )
    assert values(numbers) == [-0.1, 0, 10, 10.1, None]
    assert values(cleaning.nullify_negatives(numbers, ["x"])) == [
        None,
        0,
        10,
        10.1,
        None,
    ]
    assert values(cleaning.nullify_out_of_range(numbers, ["x"], 0, 10)) == [
        None,
        0,
        10,
        None,
        None,
    ]


def test_strict_date_parsing_raises_on_malformed_value_but_allows_null(spark):
    valid_df = column(spark, "string", "01-02-2003", None)
    malformed_df = column(spark, "string", "TBA")
    assert values(cleaning.parse_dates(valid_df, ["x"], strict=True)) == [
        date(2003, 2, 1),
        None,
    ]
    assert values(cleaning.parse_dates(malformed_df, ["x"])) == [None]
    with pytest.raises(PySparkException, match="not a dd-MM-yyyy date: TBA"):
        cleaning.parse_dates(malformed_df, ["x"], strict=True).collect()
