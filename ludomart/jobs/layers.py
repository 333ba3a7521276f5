"""Jobs that build the silver table and the star schema from a catalogue's raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from ludomart.analytics import legacy_ids
from ludomart.operators import profile
from ludomart.operators.ordered import with_row_numbers
from ludomart.operators.star import Dimension, build_dimension
from ludomart.plans import bronze, gold, silver
from ludomart.plans.listings import (
    build_star_warehouse,
    read_flat_rows,
    read_full_silver_rows,
    read_raw_records,
    silver_rows,
    get_or_build_star_warehouse,
)
from ludomart.schema import BRONZE_SALES, FACT_SALES, LISTING_COLUMNS, SILVER_SALES
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse, unqualified_name

TITLE_INDEX = "gold.title_index"


def conform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cleaning rules to every raw listing, without deduplicating."""
    return silver.clean_records(read_raw_records(spark, folder))


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five arbitrary silver listings as a preview."""
    if (silver_df := Warehouse(spark, folder).find(SILVER_SALES)) is not None:
        return silver_df.select(*LISTING_COLUMNS).limit(5)
    return silver.preview_listings(
        conform_listings(spark, folder).select(*LISTING_COLUMNS), 5
    )


def silver_build(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the raw listings into bronze, then build silver from bronze."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    bronze.build(warehouse, catalogue.game_listings, catalogue.source_files)
    silver.build(warehouse, catalogue.lookups)
    return warehouse.read(SILVER_SALES)


def gold_build(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write silver and the star schema, and publish the denormalised `sales_flat` view."""
    return gold.publish_view(build_star_warehouse(spark, folder, location))


def dim_title(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the title dimension, keeping the minimum developer name for each title.

    Sources list different developers on different platforms; the minimum is deterministic.
    """
    return _write_dimension(
        gold.TITLE, silver_rows(spark, folder, "title", "developer"), location
    )


def dim_platform(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the platform dimension: each code in use, with its canonical name and family."""
    codes_df = conform_listings(spark, folder).select("platform_code").distinct()
    platforms_df = silver.with_platform(codes_df, Catalogue(spark, folder).platform_map)
    return _write_dimension(gold.PLATFORM, platforms_df, location)


def dim_genre(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the genre dimension, flagging the generic genre."""
    return _write_dimension(
        gold.GENRE, silver_rows(spark, folder, "genre", "is_generic_genre"), location
    )


def dim_publisher(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the publisher dimension: each known publisher, with its group."""
    silver_df = silver_rows(spark, folder, "publisher", "publisher_group")
    return _write_dimension(gold.PUBLISHER, silver_df, location)


def dim_calendar(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the calendar dimension: each release year in use, with its decade and coverage flag."""
    return _write_dimension(
        gold.CALENDAR, read_flat_rows(spark, folder, *gold.CALENDAR.columns), location
    )


def fact_build(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write one fact row per listing, with its dimension keys, measures, flags and lineage."""
    warehouse = Warehouse(spark, location)
    fact_df = gold.fact(
        read_full_silver_rows(spark, folder), gold.get_stored_key_function(warehouse)
    )
    return warehouse.overwrite(FACT_SALES, fact_df)


def fact_self_check(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Check the star schema (built if needed) for bad row counts, duplicate keys and orphans."""
    return gold.check_star_integrity(
        get_or_build_star_warehouse(spark, folder, location)
    )


def table_census(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Count the rows in each of the six star schema tables, building them if needed."""
    warehouse = get_or_build_star_warehouse(spark, folder, location)
    tables = {unqualified_name(table): warehouse.read(table) for table in gold.TABLES}
    return profile.table_census(tables).orderBy("table_name")


def table_detail(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the bronze and fact tables, and report each one's format, files, size and row count."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    tables = {
        BRONZE_SALES: bronze.to_bronze_rows(
            catalogue.game_listings, catalogue.source_files
        ),
        FACT_SALES: gold.fact(read_full_silver_rows(spark, folder)),
    }
    warehouse.publish(*warehouse.stage_all(tables).values(), **bronze.notes())
    return warehouse.detail(BRONZE_SALES).union(warehouse.detail(FACT_SALES))


def title_index_sorted(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Assign row numbers to all titles in sort order, and write them as globally sorted files."""
    titles_df = build_dimension(
        silver_rows(spark, folder, "title", "developer"), gold.TITLE
    )
    index_df = with_row_numbers(titles_df.drop("title_id"), [asc_nulls_first("title")])
    return Warehouse(spark, location).overwrite(TITLE_INDEX, index_df)


def surrogate_key_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Map each listing to its legacy 31-bit keys, for joining older tables to the star schema."""
    return legacy_ids.build_crosswalk(conform_listings(spark, folder))


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles whose legacy keys collide, and the extra rows and sales a view would show.

    A join on a colliding key fans out, matching each of these titles' fact rows more than once.
    """
    return legacy_ids.find_collisions(
        silver_rows(spark, folder, "title", "total_sales")
    )


def _write_dimension(
    dimension: Dimension, df: DataFrame, location: str | None
) -> DataFrame:
    warehouse = Warehouse(df.sparkSession, location)
    dimension_df = build_dimension(
        df, dimension, gold.get_stored_key_function(warehouse)
    )
    return warehouse.overwrite(dimension.table, dimension_df)
