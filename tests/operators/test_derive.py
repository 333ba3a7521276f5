from datetime import date

import pytest

from ludomart.operators import derive
from tests.support import to_row_tuples

CASES = [
    (derive.extract_year, (), "date", {date(1997, 12, 31): 1997, None: None}),
    (
        derive.approximate_date_flag,
        ([(1, 1), (12, 31)],),
        "date",
        {
            date(2000, 1, 1): True,
            date(2000, 12, 31): True,
            date(2000, 1, 31): False,
            None: False,
        },
    ),
    (
        derive.generic_category_flag,
        (["Misc"],),
        "string",
        {"Misc": True, "misc": False, None: None},
    ),
    (
        derive.placeholder_suffix_flag,
        ("default.jpg",),
        "string",
        {"nodefault.jpg": True, "default.JPG": False, None: None},
    ),
    (
        derive.coverage_flag,
        (1980, 2024),
        "int",
        {1979: False, 1980: True, 2024: True, 2025: False},
    ),
    (
        derive.decade_label,
        (),
        "int",
        {1997: "1990", 2020: "2020", 199: "1990", None: None},
    ),
    (
        derive.period_bucket,
        ({"early": (2000, 2009), "late": (2010, 2019)},),
        "int",
        {1999: None, 2009: "early", 2010: "late", None: None},
    ),
    (
        derive.value_band,
        ([6, 9], ["low", "middle", "high"]),
        "double",
        {5.99: "low", 6.0: "middle", 8.99: "middle", 9.0: "high", None: None},
    ),
]


@pytest.mark.parametrize(("operator", "arguments", "kind", "expected"), CASES)
def test_derived_column(spark, operator, arguments, kind, expected):
    df = spark.createDataFrame([(value,) for value in expected], f"x {kind}")
    assert dict(to_row_tuples(operator(df, "x", *arguments, "out"))) == expected


def test_presence_flags_treat_zero_as_present(spark):
    df = spark.createDataFrame([(0.0,), (None,)], "x double")
    assert to_row_tuples(derive.presence_flags(df, {"has_x": "x"})) == [
        (0.0, True),
        (None, False),
    ]


def test_value_band_rejects_unsorted_edges_or_wrong_label_count(spark):
    for edges, labels in (([2, 1], "abc"), ([1, 2], "ab")):
        with pytest.raises(ValueError, match="ascending edges"):
            derive.value_band(spark.range(1), "id", edges, labels, "band")
