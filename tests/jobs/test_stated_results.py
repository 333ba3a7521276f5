"""Check that jobs with a reference SQL query return the same results as that query."""

from importlib.resources import files

import pytest

from ludomart.jobs import all_jobs, sql
from ludomart.runtime.session import temporary_settings
from tests.support import assert_rows_equal, to_row_tuples, run_named_query

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if (files(sql) / f"{name}.sql").is_file()
}

# Columns whose values the reference SQL cannot reproduce.
ID_COLUMNS = {
    "title_platform_id",
    "title_id",
    "platform_id",
    "genre_id",
    "publisher_id",
}
STORAGE_METADATA_COLUMNS = {"storage_format", "file_count", "size_bytes"}

SORTED_JOBS = {
    "top_platforms_by_decade",
    "regional_sales_by_decade",
    "top_genre_publisher",
    "publisher_market_share",
    "sales_by_score_band",
    "top_acclaimed_titles",
    "null_profile",
    "table_census",
}


def assert_matches_reference_sql(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    expected = run_named_query(folder, name)
    ignored_columns = (
        STORAGE_METADATA_COLUMNS
        if name == "table_detail"
        else {*ID_COLUMNS, "ingested_at"}
    )
    assert set(result_df.columns) - ignored_columns == set(expected.column_names)
    assert_rows_equal(
        to_row_tuples(result_df, expected.column_names),
        to_row_tuples(expected),
        ordered=name in SORTED_JOBS,
    )


@pytest.mark.parametrize(
    "name",
    [
        "conform_listings",
        "incremental_ingest",
        "reported_sales_by_day",
        "stream_quality_windows",
    ],
)
def test_result_does_not_depend_on_time_zone_or_ansi_mode(spark, awkward, name):
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, settings):
        assert_matches_reference_sql(spark, awkward, name)
