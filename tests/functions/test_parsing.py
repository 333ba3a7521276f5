import math
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from ludomart.functions.parsing import parse_date, parse_number
from tests.support import evaluate_expression

# The malformed numbers and dates in this file are synthetic test data.


def test_plain_numbers_are_parsed(spark):
    assert evaluate_expression(spark, parse_number, ["7", "-0.5", "00.40"]) == [
        7,
        -0.5,
        0.4,
    ]


def test_unsupported_number_formats_return_null(spark):
    texts = [
        " 8",
        "8 ",
        "8\n",
        "+1",
        ".5",
        "5.",
        "1e2",
        "1,5",
        "NaN",
        "Infinity",
        "８",
        "-",
        "",
    ]
    assert set(evaluate_expression(spark, parse_number, texts)) == {None}


def test_negative_zero_is_normalized_to_positive_zero(spark):
    assert math.copysign(1, *evaluate_expression(spark, parse_number, ["-0.0"])) == 1


def test_dates_use_proleptic_gregorian_calendar(spark):
    cases = {
        " 29-02-2020 ": date(2020, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        "01-01-0001": date(1, 1, 1),
        "29-02-1900": None,
        "31-04-2020": None,
        "01-01-0000": None,
    }
    assert evaluate_expression(spark, parse_date, cases) == list(cases.values())


def test_mismatched_date_formats_return_null(spark):
    texts = [
        "1-2-2020",
        "01-02-20",
        "2020-02-01",
        "01/02/2020",
        "01-02-2020 00:00",
        "\t01-02-2020",
    ]
    assert set(evaluate_expression(spark, parse_date, texts)) == {None}


def test_date_format_is_configurable_and_validated(spark):
    parse = partial(parse_date, layout="yyyy.MM.dd")
    assert evaluate_expression(spark, parse, ["2020.02.01", "2020x02x01"]) == [
        date(2020, 2, 1),
        None,
    ]
    with pytest.raises(ValueError, match="once each"):
        parse_date(lit(""), "MM-yyyy")
