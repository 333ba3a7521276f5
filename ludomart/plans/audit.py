"""Read-only data quality checks and profiling for warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, isnull, lit, struct, to_json, when

from ludomart.operators import profile
from ludomart.operators.rows import union_all
from ludomart.plans import gold
from ludomart.schema import BRONZE_SALES, FACT_SALES, SILVER_SALES
from ludomart.sources.warehouse import Warehouse, unqualified_name

# Meaning and source of each column in the star schema.
COLUMN_DESCRIPTIONS = {
    "title_platform_id": "Id of the listing: a hash of its title and platform code.",
    "title_id": "Id of the title: a hash of its cleaned text.",
    "title": "Name of the game, from the source's title with its white space tidied.",
    "developer": "Studio: the smallest of the known developers of the title's listings.",
    "platform_id": "Id of the platform code: a hash of it.",
    "platform_code": "Platform as the source's console column writes it.",
    "platform": "Canonical name from the platform map, or else the code itself.",
    "platform_family": "Family from the platform map, or else the catch-all family.",
    "genre_id": "Id of the genre: a hash of it.",
    "genre": "Genre that the source gives in the listing's best record.",
    "is_generic_genre": "Whether the genre is the source's catch-all one.",
    "publisher_id": "Id of the publisher: a hash of its name.",
    "publisher": "Publisher as the source spells it; unknown ones are left out.",
    "publisher_group": "Group from the alias list, or else the publisher itself.",
    "year_id": "Year of the source's release date.",
    "decade": "First year of the release year's decade, as text.",
    "in_coverage": "Whether sources report the sales of this release year with some regularity.",
    "total_sales": "Lifetime worldwide sales in millions of copies, from the best record.",
    "na_sales": "Sales in North America in millions of copies, from the best record.",
    "jp_sales": "Sales in Japan in millions of copies, from the best record.",
    "pal_sales": "Sales in the PAL area in millions of copies, from the best record.",
    "other_sales": "Sales in all other regions in millions of copies, from the best record.",
    "critic_score": "Critics' score from 0 to 10, from the best record.",
    "has_sales": "Whether the best record has valid total sales.",
    "has_score": "Whether the best record has a valid critic score.",
    "is_approx_date": "Whether the release date is a day that sources use for a bare year.",
    "is_placeholder_img": "Whether the source's cover is its placeholder picture.",
    "ingested_at": "When the record was loaded into bronze.",
    "checksum_sha256": "Digest that the register of files notes for the record's file.",
}


def profile_raw_cardinality(raw_df: DataFrame) -> DataFrame:
    """Count raw records and their distinct titles, consoles, genres and publishers, in one row."""
    columns = {
        f"distinct_{name}s": name for name in ("title", "console", "genre", "publisher")
    }
    return profile.profile_cardinality(raw_df, columns)


def reconcile_raw_to_silver(raw_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return one row reconciling raw and silver row counts, with the main data quality counts."""
    conditions = {
        "with_sales": col("has_sales"),
        "with_score": col("has_score"),
        "approx_dates": col("is_approx_date"),
        "null_publishers": isnull("publisher"),
    }
    counts_df = profile.reconcile_row_counts(raw_df, silver_df, conditions)
    return counts_df.toDF(
        "bronze_rows", "silver_rows", "duplicates_removed", *conditions
    )


def audit(warehouse: Warehouse) -> DataFrame:
    """Return each audit `measure` and its `actual` value; checks add `expected` and `passed`."""
    tables = warehouse.read_all([BRONZE_SALES, SILVER_SALES, *gold.TABLES])
    bronze_df = tables.pop(BRONZE_SALES)
    silver_df = tables.pop(SILVER_SALES)
    profiles = [
        profile_raw_cardinality(bronze_df),
        reconcile_raw_to_silver(bronze_df, silver_df),
    ]
    row_counts_df = profile.table_census(
        {unqualified_name(table): df for table, df in tables.items()}
    )
    return union_all(
        [
            *[df.unpivot([], df.columns, "measure", "actual") for df in profiles],
            row_counts_df.toDF("measure", "actual"),
            gold.check_star_integrity(warehouse).withColumnRenamed(
                "check_name", "measure"
            ),
        ]
    )


def preview_tables(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Return up to `n` rows from every stored table, each serialized as JSON."""
    row_json = to_json(struct("*")).alias("row")
    return union_all(
        df.limit(n).select(lit(unqualified_name(table)).alias("table_name"), row_json)
        for table, df in warehouse.read_all(warehouse.versions()).items()
    )


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return the type, role, description, completeness and range of every stored gold column."""

    def describe_table(table: str, df: DataFrame) -> DataFrame:
        column_name = col("column_name")
        role = (
            when(col("position") == 1, "primary_key")
            .when(column_name.endswith("_id") & lit(table == FACT_SALES), "foreign_key")
            .when(col("data_type") == "double", "measure")
            .otherwise("attribute")
        )
        descriptions = lit([COLUMN_DESCRIPTIONS[column] for column in df.columns])
        profile_df = profile.profile_columns(df)
        return profile_df.select(
            lit(unqualified_name(table)).alias("table_name"),
            *profile_df.columns[:3],
            role.alias("role"),
            element_at(descriptions, col("position")).alias("description"),
            *profile_df.columns[3:],
        )

    return union_all(
        describe_table(*entry) for entry in warehouse.read_all(gold.TABLES).items()
    )
