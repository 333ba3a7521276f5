"""Column and table names shared across layers."""

REGIONS = {
    "NA": "na_sales",
    "JP": "jp_sales",
    "PAL": "pal_sales",
    "Outro": "other_sales",
}
REGIONAL_SALES = tuple(REGIONS.values())
SALES_COLUMNS = ("total_sales", *REGIONAL_SALES)
DATE_COLUMNS = ("release_date", "last_update")

# The columns of a raw source record, in file order.
RAW_NAME_COLUMNS = ("img", "title", "console", "genre", "publisher", "developer")
RAW_COLUMNS = (*RAW_NAME_COLUMNS, "critic_score", *SALES_COLUMNS, *DATE_COLUMNS)

LINEAGE_COLUMNS = (
    "source_file",
    "source_name",
    "source_url",
    "license",
    "collection_method",
    "source_format",
    "checksum_sha256",
)
LOAD_TIME_COLUMN = "ingested_at"

# A listing is one title on one platform.
LISTING_KEY = ("title", "platform_code")
LISTING_COLUMNS = tuple(
    "platform_code" if name == "console" else name for name in RAW_COLUMNS
)
LISTING_DETAILS = tuple(name for name in LISTING_COLUMNS if name not in LISTING_KEY)

# Maps each column derived in silver to its source column.
DERIVED_COLUMNS = {
    "platform": "platform_code",
    "platform_family": "platform_code",
    "publisher_group": "publisher",
    "release_year": "release_date",
    "has_sales": "total_sales",
    "has_score": "critic_score",
    "is_approx_date": "release_date",
    "is_generic_genre": "genre",
    "is_placeholder_img": "img",
}

# The range of release years with reasonably consistent sales coverage in the sources.
COVERAGE_YEARS = (1980, 2024)

# Stored tables, as "layer.table".
BRONZE_SALES = "bronze.bronze_sales"
BRONZE_UPDATES = "bronze.bronze_updates"
PLATFORM_LOOKUP = "silver.platform_lookup"
SILVER_SALES = "silver.silver_sales"
FACT_SALES = "gold.fact_sales"
FLAT_VIEW = "sales_flat"


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in columns)
