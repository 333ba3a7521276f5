import pytest

from ludomart.analytics import series
from ludomart.jobs import market, names
from tests.support import assert_rows_equal, to_row_tuples, run_named_query

NAME_SCHEMA = "title string, publisher string, developer string"

# Titles by expected series. Each series is given a distinct publisher.
SERIES = {
    "sky pirates": [
        "Sky Pirates",
        "SKY PIRATES 2!",
        "Sky Pirates XIV",
        "Sky Pirates: The Reckoning 3",
        "Sky Pirates - Part 2",
        "Sky Pirates 3 Budget Edition",
        "★ Sky\xa0Pirátes HD",
        "Sky Pirates Racing",
        "Sky Pirates Racing Manager 2004",
    ],
    "sky": ["Sky", "Sky II"],
    "sky fox": ["Sky Fox", ":: Sky Fox ::"],
    "sky piratesque tales": ["Sky Piratesque Tales"],
    "1942": ["1942"],
    "comet": ["Comet 14", "Comet Wars"],
    "deep mix": ["Deep Mix", "Deep Mix" + " 2" * 5000],
}


def test_groups_sequels_editions_and_spin_offs_into_series(spark):
    expected = [(title, name) for name, titles in SERIES.items() for title in titles]
    untitled_rows = [(title, "Otter") for title in ("?!", None, "Untitled Project")]
    rows = [(title, publisher, None) for title, publisher in expected + untitled_rows]
    assert_rows_equal(
        series.with_series(spark.createDataFrame(rows, NAME_SCHEMA)), expected
    )


def test_spin_off_matching_requires_shared_company_and_excludes_title_continuations(
    spark,
):
    expected_series = {
        ("The Legend", "Otter", None): "the legend",
        ("The Legend of Wren", "Otter", None): "the legend of wren",
        ("The Legend Kart", "Otter", "Lark"): "the legend",
        ("The Legend Kart Rally", None, "Lark"): "the legend",
        ("The Legend Lives", None, None): "the legend lives",
    }
    result_df = series.with_series(
        spark.createDataFrame(list(expected_series), NAME_SCHEMA)
    )
    assert_rows_equal(
        result_df, [(row[0], name) for row, name in expected_series.items()]
    )


def test_ranks_series_across_platforms_and_decades(spark):
    rows = [
        ("Sky Pirates", "A", 1999, "1990", 2.0),
        ("Sky Pirates 2", "B", 2003, "2000", 1.5),
        ("Sky Pirates 2", None, None, None, 1.0),
        ("Deep Mix", "A", 2003, "2000", None),
        ("Deep Mix", None, 2099, "2090", None),
    ]
    schema = "title string, platform_code string, year_id int, decade string, total_sales double"
    flat_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'x' publisher", "'y' developer"
    )
    assert to_row_tuples(series.rank_series(flat_df)) == [
        (1, "sky pirates", 2, 2, 2, 3, 1999, 2003, 4.5, "Sky Pirates 2", "A", "1990"),
        (2, "deep mix", 1, 1, 1, 2, 2003, 2003, 0.0, None, None, None),
    ]


def test_series_ranking_sums_sales_of_member_titles(spark, any_catalogue):
    members_pdf = names.title_series_members(spark, any_catalogue).toPandas()
    silver_pdf = run_named_query(any_catalogue, "silver_build").to_pandas()
    sales = (
        silver_pdf.merge(members_pdf, on="title")
        .groupby("series")
        .total_sales.sum()
        .round(6)
    )
    ranking = market.title_series_grouping(spark, any_catalogue).toArrow()
    assert dict(to_row_tuples(ranking, ["series", "sales"])) == pytest.approx(
        sales.to_dict()
    )
    expected_ranks = sales.rank(method="min", ascending=False)
    assert dict(to_row_tuples(ranking, ["series", "rank"])) == expected_ranks.to_dict()


def test_series_ranking_is_independent_of_skew_threshold(spark, monkeypatch):
    listings = [
        ("Moss", "A", "Kestrel", None, 1999, "1990", 1.5),
        ("Moss 2", "B", "Kestrel", None, 2001, "2000", 2.0),
        ("Moss Racing", "A", "Kestrel", None, None, None, 1.0),
        ("Fern", None, None, None, 2005, "2000", None),
    ]
    name_fields = (
        "title string, platform_code string, publisher string, developer string"
    )
    schema = f"{name_fields}, year_id int, decade string, total_sales double"
    expected = [
        (1, "moss", 3, 2, 2, 3, 1999, 2001, 4.5, "Moss 2", "A", "2000"),
        (2, "fern", 1, 0, 1, 1, 2005, 2005, 0.0, None, None, None),
    ]
    for skew_threshold in (2, 10):
        monkeypatch.setattr(series, "GIANT_ROWS", skew_threshold)
        assert (
            series.rank_series(spark.createDataFrame(listings, schema)).collect()
            == expected
        )
