from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from ludomart.functions.exact import exact_sum, exact_total, percent, ratio
from tests.support import to_row_tuples


def test_sums_are_exact_and_round_half_up(spark):
    sales_df = spark.createDataFrame(
        [(0.05,)] * 3 + [(0.7,), (0.1,), (None,)], "sales double"
    )
    total = exact_sum("sales")
    assert to_row_tuples(sales_df.agg(total, F.round(total, 1))) == [(0.95, 1.0)]


@pytest.mark.parametrize(
    ("terms", "total"),
    [
        ((0.1, 0.2), 0.3),
        ((1.02500000001, -1.0), 0.02500000001),
        ((1e-30, 1e-30), 2e-30),
        ((1e15, 0.5), 1e15 + 0.5),
        ((1e300, 1e300), 2e300),
    ],
)
def test_sums_are_exact_at_extreme_magnitudes(spark, terms, total):
    sales_df = spark.range(1).select(explode(lit(list(terms))).alias("sales"))
    totals_df = sales_df.agg(exact_sum("sales"), exact_total(*map(lit, terms)))
    assert to_row_tuples(totals_df) == [(total, total)]


def test_rounded_percentages_match_decimal_arithmetic(spark):
    pairs = list(
        product(
            [0, 0.001, 0.1, 1.005, 0.499999999, 123456789.25], [0.16, 8, 1000, 7e11]
        )
    )
    pairs += [
        (numerator / 1000, denominator / 10)
        for numerator in range(1, 400)
        for denominator in (4, 20, 56)
    ]
    df = spark.createDataFrame(
        [tuple(map(float, pair)) for pair in pairs], "a double, b double"
    )
    exact_percentages = [100 * Decimal(str(a)) / Decimal(str(b)) for a, b in pairs]
    expected = [
        (float(pct.quantize(Decimal("0.1"), ROUND_HALF_UP)),)
        for pct in exact_percentages
    ]
    assert to_row_tuples(df.select(percent("a", "b", 1))) == expected


def test_zero_denominator_returns_null(spark):
    zero_df = spark.range(1)
    assert to_row_tuples(zero_df.select(ratio("id", "id"), percent("id", "id", 1))) == [
        (None, None)
    ]
