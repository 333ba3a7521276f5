"""End-to-end pipeline runs, and checks for failure recovery and idempotency."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from ludomart.jobs.ingest import FIRST_LOAD_UNTIL
from ludomart.operators.profile import compare_contents, table_census
from ludomart.operators.rows import union_all
from ludomart.plans import bronze, gold, medallion, merge
from ludomart.runtime.scratch import new_scratch_path
from ludomart.schema import (
    BRONZE_SALES,
    FACT_SALES,
    FLAT_VIEW,
    LOAD_TIME_COLUMN,
    SILVER_SALES,
)
from ludomart.sources import landing
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import TableVersion, Warehouse, unqualified_name

_SALES_COLUMN_BY_TABLE = dict.fromkeys(
    (SILVER_SALES, FACT_SALES, gold.VIEW), "total_sales"
)
_TABLE_LAYERS = ("bronze", "silver", "gold")


def medallion_run(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run from the CSV files to the six reports, and return row counts and totals per output."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    _run_pipeline(
        warehouse,
        catalogue,
        landing.write_landing_files(catalogue.export_files),
        medallion.LAYERS,
    )
    outputs = {
        **_read_tables_and_view(warehouse),
        **warehouse.read_all(medallion.ANSWERS),
    }
    return _summarize_outputs(outputs).select(
        col("table_name").alias("output_name"), "layer", "row_count", "total_sales"
    )


def medallion_incremental(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Build the star schema from an initial load, then merge the later files incrementally.

    Returns the flat view, which matches a full rebuild from all loaded files.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location, bucket_by=merge.BUCKET_COLUMNS)
    landing_path = new_scratch_path(spark, "landing")
    for batch_df in catalogue.exports_split_at(first_load_until):
        landing.write_landing_files(batch_df, landing_path)
        merge.merge_new_files(
            warehouse, landing_path, catalogue.source_files, catalogue.lookups
        )
        _run_pipeline(
            warehouse,
            catalogue,
            landing_path,
            medallion.find_stale_layers(warehouse, up_to="gold"),
        )
    return gold.publish_view(warehouse)


def medallion_resume(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Simulate a failure in the gold layer, resume the run, and report which layers were reused.

    The resumed run relies only on persisted state. It must leave bronze and silver unchanged.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    with suppress(_SimulatedFailure):
        _run_pipeline(
            _FailOnFactWarehouse(spark, warehouse.root),
            catalogue,
            catalogue.game_listings,
        )
    old_versions = warehouse.versions()

    stale_layers = medallion.find_stale_layers(warehouse, up_to="gold")
    _run_pipeline(warehouse, catalogue, catalogue.game_listings, stale_layers)
    new_versions = warehouse.versions()
    reused_tables = [
        unqualified_name(table)
        for table in old_versions
        if new_versions[table] == old_versions[table]
    ]
    return _summarize_outputs(
        warehouse.read_all([BRONZE_SALES, SILVER_SALES, FACT_SALES])
    ).select(
        "layer",
        "table_name",
        col("table_name").isin(reused_tables).alias("reused"),
        "row_count",
        "total_sales",
    )


def full_refresh(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build from the raw listings, run a full refresh from the CSV files, and compare row counts.

    No data from the first extract may remain in any table or in the view.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    extracts = {
        "rows_before": catalogue.game_listings,
        "rows_after": landing.write_landing_files(catalogue.export_files),
    }
    count_dfs = []
    for count_column, extract in extracts.items():
        _run_pipeline(warehouse, catalogue, extract)
        count_dfs.append(
            _summarize_outputs(_read_tables_and_view(warehouse)).withColumnRenamed(
                "row_count", count_column
            )
        )
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*[F.max(c).alias(c) for c in extracts])
    )


def rerun_check(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run all layers twice and compare every table's rows, including keys but ignoring load time.

    Reports that reference the surrogate keys stay valid only if the pipeline is idempotent.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    _run_pipeline(warehouse, catalogue, catalogue.game_listings)
    first_run_tables = warehouse.read_all(medallion.TABLES)
    _run_pipeline(warehouse, catalogue, catalogue.game_listings)
    return union_all(
        compare_contents(
            first_run_tables[table], rerun_df, ignore=[LOAD_TIME_COLUMN]
        ).select(lit(unqualified_name(table)).alias("table_name"), "*")
        for table, rerun_df in warehouse.read_all(medallion.TABLES).items()
    )


class _SimulatedFailure(Exception):
    """Raised to abort the first run of the failure recovery check."""


class _FailOnFactWarehouse(Warehouse):
    """A warehouse that writes tables up to the dimensions, then fails on the fact table."""

    def stage(self, table: str, df: DataFrame) -> TableVersion:
        if table == FACT_SALES:
            raise _SimulatedFailure
        return super().stage(table, df)


def _run_pipeline(
    warehouse: Warehouse,
    catalogue: Catalogue,
    extract: bronze.Extract,
    layers: tuple[str, ...] = _TABLE_LAYERS,
) -> None:
    medallion.run(warehouse, extract, catalogue.source_files, catalogue.lookups, layers)


def _read_tables_and_view(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        **warehouse.read_all(medallion.TABLES),
        gold.VIEW: warehouse.spark.table(FLAT_VIEW),
    }


def _summarize_outputs(outputs: dict[str, DataFrame]) -> DataFrame:
    return table_census(outputs, _SALES_COLUMN_BY_TABLE).select(
        substring_index("table_name", ".", 1).alias("layer"),
        substring_index("table_name", ".", -1).alias("table_name"),
        "row_count",
        col("control_total").alias("total_sales"),
    )
