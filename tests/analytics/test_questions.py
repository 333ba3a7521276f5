import pytest

from ludomart.analytics import charts, publishers, questions
from tests.support import to_row_tuples


def flat(spark, sales_by_name):
    rows = [
        (2005, "2000", name, name, float(sales))
        for name, sales in sales_by_name.items()
    ]
    schema = "year_id int, decade string, platform string, publisher string, total_sales double"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def six(spark):
    return flat(spark, {"a": 60, "b": 50, "c": 40, "d": 30, "e": 20, "f": 10})


def collect_shares(df):
    return [share for (share,) in to_row_tuples(df, ["share_pct"])]


def test_platform_shares_are_relative_to_top_five(six):
    assert collect_shares(questions.top_platforms_by_decade(six)) == [
        30,
        25,
        20,
        15,
        10,
    ]


def test_publisher_shares_are_relative_to_total_market(six):
    assert collect_shares(questions.publisher_market_share(six)) == [
        28.6,
        23.8,
        19.0,
        14.3,
        9.5,
    ]
    assert to_row_tuples(publishers.concentration_ratio(six)) == [
        ("2000s", 6, 210, 200, 95.2)
    ]


def test_ranks_platforms_by_rounded_sales_and_publishers_by_exact_sales(spark):
    near_tie_df = flat(spark, {"a": 1.01, "b": 1.04})
    assert to_row_tuples(
        questions.top_platforms_by_decade(near_tie_df, n=1), ["platform"]
    ) == [("a",)]
    assert to_row_tuples(
        questions.publisher_market_share(near_tie_df, n=1), ["publisher"]
    ) == [("b",)]


def test_market_share_accepts_custom_periods(six):
    result_df = questions.publisher_market_share(
        six, {"then": (1990, 1999), "now": (2005, 2005)}, n=1
    )
    assert to_row_tuples(result_df) == [("now", "a", 60, 28.6)]


def test_hit_dependence_80_percent_threshold_is_inclusive(spark):
    rows = [("even", 0.1)] * 10 + [("hit", 0.8), ("hit", 0.2), ("idle", 0.0)]
    silver_df = spark.createDataFrame(rows, "publisher string, total_sales double")
    result_df = publishers.hit_dependence(silver_df).orderBy("publisher")
    assert to_row_tuples(result_df, ["median_sales", "listings_for_80pct"]) == [
        (0.1, 8),
        (0.5, 1),
        (0, 0),
    ]


def test_share_labels_round_sales_half_to_even(spark):
    rows = [
        ("2000s", "a", 2.5, 1.0),
        ("2000s", "b", 1345.5, 12.0),
        ("2010s", "c", 0.0, None),
    ]
    schema = "period string, publisher string, sales double, share_pct double"
    panels_df = charts.share_panels(spark.createDataFrame(rows, schema))
    labels = dict(to_row_tuples(panels_df, ["publisher", "label"]))
    assert labels == {"a": "1.0% (2 mi)", "b": "12.0% (1346 mi)", "c": None}
