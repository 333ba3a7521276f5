"""Shuffle volume tests for jobs that write tables, with size-based broadcast joins disabled."""

import pytest
from pyspark.sql.functions import array_join, collect_list, concat, lit, struct, to_csv

from ludomart.jobs import all_jobs
from ludomart.runtime.session import temporary_settings
from ludomart.schema import LINEAGE_COLUMNS, RAW_COLUMNS
from ludomart.sources import warehouse
from tests.support import measure_shuffle_write_bytes

LISTINGS, PER_FILE = 20_000, 100

# Maximum shuffle write bytes per raw listing for each job.
BUDGETS = {
    "rerun_check": 380,
    "source_retraction": 150,
    "catalog_publish": 170,
    "gold_refresh": 540,
    "lookup_restatement": 150,
    "full_refresh": 380,
    "medallion_resume": 210,
    "silver_build": 60,
    "gold_build": 600,
    "silver_upsert": 80,
    "bronze_replay": 300,
    "medallion_incremental": 1300,
    "title_series_grouping": 430,
    "data_dictionary": 220,
    "fact_self_check": 330,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic catalogue with 5% duplicate listings and one file without a licence."""
    column_exprs = dict.fromkeys(RAW_COLUMNS, "string(NULL)") | {
        "img": "sha2(string(id), 512)",
        "title": "md5(string(id % 19000))",
        "console": "concat('P', id % 5)",
        "genre": "concat('Genre ', id % 7)",
        "publisher": "concat('Firm ', id % 90)",
        "developer": "concat('Studio ', id % 300)",
        "total_sales": "string(id % 13)",
        "release_date": "concat('02-03-', 1990 + id % 30)",
    }
    raw_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    listings_df = spark.range(LISTINGS, numPartitions=2).selectExpr(
        f"id div {PER_FILE} file_id", *raw_exprs
    )
    lines = array_join(collect_list(to_csv(struct(*RAW_COLUMNS))), "\n")
    content = concat(lit(",".join(RAW_COLUMNS) + "\n"), lines).alias("content")
    day_expr = "make_timestamp(2025, 4, 1 + id % 29, 0, 0, 0)"
    timestamp_exprs = [f"{day_expr} changed_at", f"{day_expr} received_at"]
    tables = {
        "game_listings": listings_df,
        "export_files": listings_df.groupBy("file_id").agg(content),
        "listing_updates": spark.range(21_000, 21_400).selectExpr(
            "id update_id", *timestamp_exprs, *raw_exprs
        ),
        "source_files": spark.range(LISTINGS // PER_FILE).selectExpr(
            "id file_id",
            *[
                f"if(id = 3, NULL, md5(concat(id, '{name}'))) {name}"
                for name in LINEAGE_COLUMNS
            ],
            "make_timestamp(if(id % 20 = 0, 2030, 2020), 1, 1, 0, 0, 0) collected_at",
        ),
        "platform_map": spark.sql(
            "SELECT 'P1' platform_code, 'One' platform, 'P' platform_family"
        ),
        "publisher_aliases": spark.range(2).selectExpr(
            "concat('Firm ', id) publisher", "concat('Firm ', id + 1) publisher_group"
        ),
    }
    root = tmp_path_factory.mktemp("traffic")
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", BUDGETS)
def test_job_stays_within_shuffle_budget(spark, folder, monkeypatch, name):
    def run_job() -> None:
        all_jobs()[name](spark, folder).write.format("noop").mode("append").save()

    monkeypatch.setattr(warehouse, "SMALL_TABLE_BYTES", 0, raising=False)
    threshold_keys = [
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    ]
    with temporary_settings(spark, dict.fromkeys(threshold_keys, "-1")):
        bytes_per_listing = measure_shuffle_write_bytes(spark, run_job) // LISTINGS
    assert 0 < bytes_per_listing <= BUDGETS[name]
