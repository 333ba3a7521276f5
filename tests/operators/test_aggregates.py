import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ludomart.operators import aggregates
from tests.support import assert_rows_equal, to_row_tuples


@pytest.fixture
def market(spark):
    firms = [("busy", name, 60 - 10 * rank) for rank, name in enumerate("abcdef")]
    schema = "market string, firm string, sales int"
    return spark.createDataFrame([*firms, ("idle", "z", 0)], schema)


def test_window_share_is_relative_to_input_rows(market):
    shares = aggregates.with_window_share(
        market.filter("firm != 'f'"), ["market"], "sales", 1
    )
    expected = {"a": 30, "b": 25, "c": 20, "d": 15, "e": 10, "z": None}
    assert dict(to_row_tuples(shares, ["firm", "share_pct"])) == expected


def test_group_share_is_relative_to_market_total(market):
    top_firms = market.filter("sales >= 50")
    shares = aggregates.with_group_share(
        top_firms, ["market"], "sales", 1, among=market
    )
    assert dict(to_row_tuples(shares, ["firm", "share_pct"])) == {"a": 28.6, "b": 23.8}


def test_concentration(market):
    hhi = sum((100 * sales / 210) ** 2 for sales in range(10, 70, 10))
    assert_rows_equal(
        aggregates.compute_concentration(market, ["market"], "firm", "sales", 5),
        [("busy", 6, 210, 200, "a", hhi), ("idle", 1, 0, 0, "z", None)],
    )


def test_sorts_groups_by_aggregate_not_in_output(market):
    counts = aggregates.sort_by_aggregate(
        market, ["market"], {"n": count("*")}, F.min("sales")
    )
    assert to_row_tuples(counts) == [("idle", 1), ("busy", 6)]
