"""Bronze layer: every source record as raw strings, with lineage and an ingestion timestamp."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from ludomart.operators.joins import add_lineage
from ludomart.operators.rows import filter_range
from ludomart.runtime.session import packed_scans
from ludomart.schema import (
    BRONZE_SALES,
    BRONZE_UPDATES,
    LINEAGE_COLUMNS,
    LOAD_TIME_COLUMN,
    RAW_COLUMNS,
)
from ludomart.sources.landing import csv_scan
from ludomart.sources.warehouse import TableVersion, Warehouse

# A landing folder of CSV files, a single CSV file, or a DataFrame of raw records.
Extract = str | DataFrame

# A file registry with one row per `file_id`, or constants that apply to every file.
Lineage = DataFrame | Mapping[str, str]


def to_bronze_rows(raw_df: DataFrame, lineage: Lineage) -> DataFrame:
    """Select `file_id` and the raw columns, then add lineage and the ingestion timestamp."""
    raw_df = raw_df.select("file_id", *RAW_COLUMNS)
    return add_lineage(raw_df, lineage, LINEAGE_COLUMNS, LOAD_TIME_COLUMN)


def build(warehouse: Warehouse, extract: Extract, lineage: Lineage) -> None:
    """Overwrite the bronze table with an extract's records, without cleaning or filtering."""
    raw_df = csv_scan(warehouse.spark, extract) if isinstance(extract, str) else extract
    with packed_scans(warehouse.spark):
        staged = warehouse.stage(BRONZE_SALES, to_bronze_rows(raw_df, lineage))
    warehouse.publish(staged, **notes())


def stage_updates(warehouse: Warehouse, updates: DataFrame) -> TableVersion:
    """Stage an append to the bronze updates table, skipping exact duplicates and existing ids."""
    new_df = updates.distinct()
    if (existing_df := warehouse.find(BRONZE_UPDATES)) is not None:
        # Filter to the incoming id range so the scan can skip older data using file statistics.
        id_range = updates.agg(F.min("update_id"), F.max("update_id")).first()
        new_df = new_df.join(
            filter_range(existing_df, "update_id", *id_range), "update_id", "left_anti"
        )
    timestamped_df = new_df.withColumn(LOAD_TIME_COLUMN, current_timestamp())
    return warehouse.appended(warehouse.stage(BRONZE_UPDATES, timestamped_df))


def append_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Append raw updates to bronze so that later silver builds include them."""
    warehouse.publish(stage_updates(warehouse, updates))


def notes(logged: bool = False) -> dict[str, str | bool]:
    """Return the metadata to publish with a bronze change; set `logged` if it's in the load log."""
    return {"built_to": "bronze", "bronze_is_logged": logged}
