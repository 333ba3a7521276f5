from datetime import date, timedelta
from itertools import combinations

from ludomart.analytics import platforms
from tests.support import assert_rows_equal


def test_overlap_counts_title_once_per_platform_pair_across_blocks(spark):
    names = [f"P{i:03}" for i in range(2 * platforms.PLATFORMS_PER_BLOCK + 5)]
    rows = [
        ("T", name, date(2000, 6, 1) - timedelta(i), False)
        for i, name in enumerate(names)
    ]
    schema = "title string, platform string, release_date date, is_approx_date boolean"
    expected = [(a, b, 1, 1.0, 0, 1, 0) for a, b in combinations(names, 2)]
    assert_rows_equal(platforms.overlap(spark.createDataFrame(rows, schema)), expected)


def test_lifecycle_fills_missing_years(spark):
    rows = [("P", 2000, True, 2.0), ("P", 2002, True, 2.0), ("P", 2030, False, 9.0)]
    schema = "platform string, year_id int, in_coverage boolean, total_sales double"
    assert_rows_equal(
        platforms.lifecycle(spark.createDataFrame(rows, schema)),
        [
            ("P", 2000, 1, 2.0, 2.0, 100.0, None, True),
            ("P", 2001, 0, 0.0, 2.0, None, -100.0, False),
            ("P", 2002, 1, 2.0, 4.0, 100.0, None, False),
        ],
    )
