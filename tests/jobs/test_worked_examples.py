"""Check job output on a few synthetic listings against hand-calculated results."""

from datetime import date, timedelta

import pytest

from ludomart.jobs import all_jobs, charts, market, models, quality
from ludomart.runtime.session import temporary_settings
from tests import catalogues
from tests.support import assert_rows_equal, to_row_tuples

NAME_COLUMNS = ("title", "console", "genre", "publisher", "developer")
COLUMNS = (
    *NAME_COLUMNS,
    "critic_score",
    "total_sales",
    "na_sales",
    "jp_sales",
    "release_date",
)
LISTINGS = [
    (
        "Ace",
        "A1",
        "Flight",
        "Kestrel Games",
        "Wren",
        "9",
        "1.005",
        "0.5",
        "0.25",
        "05-03-2009",
    ),
    (
        "Ace",
        "A1",
        "Flight",
        "Kestrel Games",
        "Wren",
        None,
        "7",
        None,
        None,
        "05-03-2009",
    ),
    (
        "Ace",
        "B",
        "Flight",
        "Kestrel Games",
        "Lark",
        "9.25",
        "3",
        "3",
        None,
        "15-03-2010",
    ),
    ("Bop", "A2", "Misc", "Otter", "Wren", "5.99", "1", "0.45", "0.6", "01-11-2010"),
    ("Cog", "a1", "Misc", "Unknown", None, "6", None, "0.1", None, None),
]

# (day offset, title, total sales) per update. Other fields are copied from the "Bop" record.
UPDATES = [(0, "Bop", "2"), (0, "Dot", "0.1"), (2, "Bop", "0.2")]

# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "regional_sales_by_decade": (
        "decade na_sales jp_sales pal_sales total_sales",
        [("2000", 0.5, 0.3, None, 1.0), ("2010", 3.5, 0.6, None, 4.0)],
    ),
    "top_genre_publisher": (
        "genre publisher games sales",
        [("Flight", "Kestrel Games", 1, 3.0), ("Misc", "Otter", 1, 1.0)],
    ),
    "sales_by_score_band": (
        "score_band games avg_sales",
        [("0-5", 1, 1.0), ("9-10", 2, 2.003)],
    ),
    "top_acclaimed_titles": (
        "platform year critic_score sales",
        [("Beta", 2010, 9.3, 3.0), ("Alpha", 2009, 9.0, 1.01)],
    ),
    "report_decade_panels": (
        "panel position platform",
        [(1, 1, "Alpha"), (2, 1, "Alpha"), (2, 2, "Beta")],
    ),
    "report_pair_labels": (
        "position label",
        [(1, "Misc × Otter"), (2, "Flight × Kestrel Games")],
    ),
    "report_band_labels": ("position label", [(1, "n=1"), (2, "n=2")]),
    "report_title_labels": ("position label", [(1, "Ace (9.0)"), (2, "Ace (9.3)")]),
    "platform_share_of_decade": (
        "decade platform share_pct cumulative_pct",
        [
            ("2000", "Alpha", 1e2, 1e2),
            ("2010", "Beta", 75.0, 75.0),
            ("2010", "Alpha", 25.0, 1e2),
        ],
    ),
    "publisher_group_shift": (
        "publisher_group change_points rank_2000s rank_2010s",
        [("Kestrel", -25.0, 1, 1), ("Otter", 25.0, None, 2)],
    ),
    "top_titles_per_publisher": (
        "publisher title listings sales",
        [("Kestrel Games", "Ace", 2, 4.005), ("Otter", "Bop", 1, 1.0)],
    ),
    "title_sales_rollup": (
        "title sales avg_score best_platform",
        [
            ("Ace", 4.005, 9.125, "Beta"),
            ("Bop", 1.0, 5.99, "Alpha"),
            ("Cog", None, 6.0, None),
        ],
    ),
    "port_performance": (
        "platform ports avg_delay_days sales_vs_launch",
        [("Alpha", 0, None, None), ("Beta", 1, 375.0, 3 / 1.005)],
    ),
    "release_seasonality": (
        "decade month sales_index",
        [("2000", 3, 1.0), ("2010", 3, 1.5), ("2010", 11, 0.5)],
    ),
    "unmapped_platforms": (
        "platform_code listings sales suggested_code",
        [("a1", 1, None, "A1")],
    ),
    "regional_total_mismatch": (
        "title gap problem",
        [
            ("Ace", 0.255, "total_higher"),
            ("Bop", -0.05, "total_lower"),
            ("Cog", None, "no_total"),
        ],
    ),
    "regional_genre_mix": (
        "decade region genre share_pct",
        [
            ("2000", "NA", "Flight", 1e2),
            ("2000", "JP", "Flight", 1e2),
            ("2010", "JP", "Misc", 1e2),
        ]
        + [("2010", "NA", "Flight", 300 / 3.45), ("2010", "NA", "Misc", 45 / 3.45)],
    ),
    "report_stacked_regions": (
        "decade position base",
        [("2000", 1, 0.0), ("2000", 2, 0.5), ("2000", 3, 0.8), ("2000", 4, 0.8)]
        + [("2010", 1, 0.0), ("2010", 2, 3.5), ("2010", 3, 4.1), ("2010", 4, 4.1)],
    ),
    "coverage_by_year": (
        "year_id listings titles with_sales sales_coverage_pct",
        [(2009, 1, 1, 1, 1e2), (2010, 2, 2, 2, 1e2), (None, 1, 1, 0, 0.0)],
    ),
    "duplicate_conflicts": (
        "title copies files versions conflicting_columns max_sales kept_sales",
        [("Ace", 2, 1, 2, "critic_score,total_sales,na_sales,jp_sales", 7.0, 1.005)],
    ),
    "developer_conflicts": (
        "title developers chosen_developer commonest_developer overridden_rows",
        [("Ace", 2, "Lark", "Lark", 1)],
    ),
    "silver_change_feed": (
        "title change_type changed_columns old_sales new_sales",
        [
            ("Bop", "update", "total_sales", 1.0, 2.0),
            ("Dot", "insert", None, None, 0.1),
        ],
    ),
    "reported_sales_by_day": (
        "day listings restatements reported_sales",
        [(date(2025, 4, 1), 2, 0, 2.1), (date(2025, 4, 3), 2, 1, 0.3)],
    ),
    "source_file_scorecard": (
        "is_listed raw_rows surviving_rows surviving_sales",
        [(False, 5, 4, 5.005)],
    ),
}


def write(folder, records, updates=()):
    return catalogues.write(
        folder,
        game_listings=[{"file_id": 1} | record for record in records],
        listing_updates=updates,
        platform_map=catalogues.PLATFORMS,
        publisher_aliases=catalogues.ALIASES,
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    records = [dict(zip(COLUMNS, values)) for values in LISTINGS]
    updates = []
    for update_id, (day_offset, title, sales) in enumerate(UPDATES):
        timestamps = dict.fromkeys(
            ["changed_at", "received_at"], catalogues.BASE_TIME + timedelta(day_offset)
        )
        changes = {"update_id": update_id, "title": title, "total_sales": sales}
        updates.append(records[3] | timestamps | changes)
    return write(tmp_path_factory.mktemp("example"), records, updates)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_result(spark, example, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(
        to_row_tuples(all_jobs()[name](spark, example), columns.split()), expected_rows
    )


def test_null_chart_orders_top_columns_by_ascending_null_rate(spark, example):
    bars = sorted(to_row_tuples(charts.report_null_columns(spark, example)))
    assert [(name, label) for _, name, _, label in bars[:4]] == [
        ("developer", "25.0%"),
        ("publisher", "25.0%"),
        ("jp_sales", "50.0%"),
        ("checksum_sha256", "100.0%"),
    ]


def test_cube_subtotals_count_distinct_titles(spark, example):
    totals_df = market.sales_cube(spark, example).filter("level >= 6")
    expected = [("Flight", 2, 1, 4.005), ("Misc", 2, 2, 1.0), (None, 4, 3, 5.005)]
    assert_rows_equal(
        totals_df.select("genre", "listings", "titles", "sales"), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_high_precision_and_large_values_are_not_truncated(spark, tmp_path, ansi):
    records = [
        {"title": "Fine", "critic_score": "9", "total_sales": "1.00499999999"},
        {"title": "Gap", "total_sales": "1.02500000001", "na_sales": "1"},
        {"title": "Tiny", "total_sales": "0", "jp_sales": "0.00000000001"},
        {"title": "Huge", "critic_score": "1", "total_sales": "1000000000000000000"},
        {"title": "Plain", "critic_score": "1", "total_sales": "2"},
    ]
    folder = write(tmp_path, records)

    def collect_sorted(job, *columns):
        return sorted(to_row_tuples(job(spark, folder), columns))

    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_sorted(market.top_acclaimed_titles, "sales") == [(1.0,)]
        assert collect_sorted(quality.regional_total_mismatch, "gap") == [
            (0.02500000001,)
        ]
        assert collect_sorted(models.regional_mix_segments, "title") == [
            ("Gap",),
            ("Tiny",),
        ]
        assert collect_sorted(market.sales_by_score_band, "games", "avg_sales") == [
            (1, 1.005),
            (2, 5e17),
        ]
        assert set(collect_sorted(market.sales_cube, "sales")) == {(1e18,)}
