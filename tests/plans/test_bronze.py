from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from ludomart.plans import bronze, intake
from ludomart.runtime.session import temporary_settings
from ludomart.schema import BRONZE_SALES, RAW_COLUMNS
from tests.support import assert_rows_equal, measure_shuffle_write_bytes


@pytest.fixture
def titles(spark) -> dict[int, str]:
    return {n: f"Game {n}" for n in range(20 * spark.sparkContext.defaultParallelism)}


@pytest.fixture
def inbox(tmp_path_factory, titles) -> str:
    """Create a landing directory with one synthetic CSV file per title."""
    landing_dir = tmp_path_factory.mktemp("inbox")
    for file_id, title in titles.items():
        (landing_dir / f"{file_id}.csv").write_text(
            f"{','.join(RAW_COLUMNS)}\n,{title},PC\n"
        )
    return str(landing_dir)


def test_build_compacts_small_files(spark, warehouse, inbox, titles):
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        bronze.build(warehouse, inbox, {})
    bronze_df = warehouse.read(BRONZE_SALES)
    assert_rows_equal(bronze_df.select("file_id", "title"), titles.items())
    assert len(bronze_df.inputFiles()) <= len(titles) / 10
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


@pytest.mark.usefixtures("as_if_large")
def test_incremental_load_compacts_files_without_shuffling_records(
    spark, warehouse, inbox, titles
):
    rng = Random(0)
    for file in Path(inbox).iterdir():
        file.write_text(
            file.read_text().replace("\n,", f"\n{rng.randbytes(10_000).hex()},")
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        shuffle_bytes = measure_shuffle_write_bytes(
            spark, lambda: intake.load_new_files(warehouse, inbox, {})
        )
    bronze_df = warehouse.read(BRONZE_SALES)
    assert_rows_equal(bronze_df.select("file_id", "title"), titles.items())
    assert shuffle_bytes < 5000 * len(titles)
    assert len(bronze_df.inputFiles()) <= len(titles) / 10


@pytest.mark.usefixtures("as_if_large")
def test_exports_are_split_by_timestamp_without_shuffle(spark, catalogue):
    early_df, late_df = catalogue.exports_split_at(datetime(2025, 4, 1))
    combined_df = early_df.union(late_df).drop("is_early")
    assert measure_shuffle_write_bytes(spark, combined_df.toArrow) == 0
    assert_rows_equal(combined_df, catalogue.export_files)
