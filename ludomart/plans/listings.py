"""Readers for silver and flat-view rows, from a warehouse or directly from a catalogue.

Warehouse rows are read from stored tables. Catalogue rows are derived on the fly in a single
shuffle, after pruning the rows and columns that cannot affect the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ludomart.operators.joins import add_lineage
from ludomart.operators.rows import filter_present
from ludomart.plans import gold, silver
from ludomart.schema import (
    BRONZE_SALES,
    DERIVED_COLUMNS,
    FACT_SALES,
    LINEAGE_COLUMNS,
    LOAD_TIME_COLUMN,
    SILVER_SALES,
)
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse

# Deduplication always prefers records with these metrics, so the rest can be filtered at the scan.
SALES = silver.METRIC_COLUMNS[:1]
SALES_AND_SCORE = silver.METRIC_COLUMNS

KeyFilter = Callable[[DataFrame], DataFrame]


def read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw records with their `file_id` from a warehouse's bronze table or a catalogue."""
    if (bronze_df := Warehouse(spark, folder).find(BRONZE_SALES)) is not None:
        return bronze_df.drop(*LINEAGE_COLUMNS, LOAD_TIME_COLUMN)
    return Catalogue(spark, folder).game_listings


def silver_rows(
    spark: SparkSession,
    folder: str,
    *columns: str,
    having: Sequence[str] = (),
    among: KeyFilter | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Select `columns` and `having` from the silver rows where no `having` column is null.

    `among` must filter on title and platform code only, so it can run before the shuffle.
    When most columns are needed, `in_place` shuffles less; see `silver.best_records_in_place`.
    """
    df = Warehouse(spark, folder).find(SILVER_SALES)
    if df is None:
        df = _derive_silver_rows(
            Catalogue(spark, folder), columns, having, among, in_place
        )
    elif among:
        df = among(df)
    return filter_present(df, having).select(*columns, *having)


def read_full_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read silver rows with all columns. Lineage is joined last to keep it out of the shuffle."""
    if (silver_df := Warehouse(spark, folder).find(SILVER_SALES)) is not None:
        return silver_df
    catalogue = Catalogue(spark, folder)
    df = silver.to_silver_rows(
        catalogue.game_listings, catalogue.lookups, in_place=True
    )
    return add_lineage(df, catalogue.source_files, LINEAGE_COLUMNS, LOAD_TIME_COLUMN)


def read_flat_rows(
    spark: SparkSession, folder: str, *columns: str, having: Sequence[str] = ()
) -> DataFrame:
    """Read flat-view rows like `silver_rows`. Surrogate keys and `developer` are not supported."""
    warehouse = Warehouse(spark, folder)
    if warehouse.versions():
        df = gold.flat_view(warehouse, [*columns, *having])
    else:
        silver_columns = [
            "release_year" if name in gold.CALENDAR.columns else name
            for name in columns
        ]
        df = gold.with_calendar(
            _derive_silver_rows(Catalogue(spark, folder), silver_columns, having)
        )
        if "platform_family" in columns:
            # Mirror the flat view, where a null platform code matches no dimension row.
            family = when(col("platform_code").isNotNull(), col("platform_family"))
            df = df.withColumn("platform_family", family)
    return filter_present(df, having).drop("developer").select(*columns, *having)


def build_star_warehouse(
    spark: SparkSession, folder: str, location: str | None
) -> Warehouse:
    """Build a warehouse at `location` with the folder's silver rows and their star schema."""
    warehouse = Warehouse(spark, location)
    warehouse.overwrite(
        SILVER_SALES, read_full_silver_rows(spark, folder), built_to="silver"
    )
    gold.build(warehouse)
    return warehouse


def get_or_build_star_warehouse(
    spark: SparkSession, folder: str, location: str | None
) -> Warehouse:
    """Return the warehouse at `folder` if it has a star schema, or call `build_star_warehouse`."""
    warehouse = Warehouse(spark, folder)
    return (
        warehouse
        if FACT_SALES in warehouse.versions()
        else build_star_warehouse(spark, folder, location)
    )


def _derive_silver_rows(
    catalogue: Catalogue,
    columns: Sequence[str],
    having: Sequence[str],
    among: KeyFilter | None = None,
    in_place: bool = False,
) -> DataFrame:
    raw_df = catalogue.game_listings
    if tuple(having) in (SALES, SALES_AND_SCORE):
        raw_df = filter_present(raw_df, having)
    cleaned_df = (
        among(silver.clean_records(raw_df)) if among else silver.clean_records(raw_df)
    )
    requested_columns = {*columns, *having}
    source_columns = {DERIVED_COLUMNS.get(name, name) for name in requested_columns}
    deduplicate = silver.best_records_in_place if in_place else silver.best_records
    df = silver.with_flags(deduplicate(cleaned_df, source_columns))
    if requested_columns & {"platform", "platform_family"}:
        df = silver.with_platform(df, catalogue.platform_map)
    if "publisher_group" in requested_columns:
        df = silver.with_publisher_group(df, catalogue.publisher_aliases)
    return df
