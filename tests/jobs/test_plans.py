"""Tests for the query plan properties that jobs need to scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest

from ludomart.jobs import charts, layers, market, quality, updates
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        market.top_platforms_by_decade,
        market.publisher_market_share,
        market.concentration_ratio,
        market.genre_concentration,
        market.publisher_group_shift,
        market.publisher_hit_dependence,
        market.top_titles_per_publisher,
        market.platform_overlap,
        market.sales_cube,
        charts.report_null_columns,
        updates.reported_sales_by_day,
    ],
)
def test_scans_listings_once_without_python_udfs_or_cross_joins(spark, small, job):
    plan = get_executed_plan(job(spark, small))
    assert len(re.findall(r"FileScan parquet \[[^\]]*console#", plan)) == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small):
    scan = get_executed_plan(market.sales_by_score_band(spark, small)).split(
        "FileScan"
    )[1]
    columns = re.findall(r"(\w+)#", scan.split("]")[0])
    assert columns == ["title", "console", "critic_score", "total_sales"]
    assert "PushedFilters: [IsNotNull(total_sales), IsNotNull(critic_score)]" in scan


def test_silver_uses_one_shuffle(spark, small):
    assert (
        get_executed_plan(quality.regional_total_mismatch(spark, small)).count(
            "Exchange hash"
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_title_index_files_are_globally_sorted(spark, small):
    paths = sorted(layers.title_index_sorted(spark, small).inputFiles())
    positions = [
        value for path in paths for value in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(paths) > 1
    assert positions == list(range(1, len(positions) + 1))
