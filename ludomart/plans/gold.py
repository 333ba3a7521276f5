"""Gold layer: a star schema of five dimensions and one fact table, plus a denormalized view."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from ludomart.functions.keys import KeyFunction, digest_key, hash_key
from ludomart.operators import derive, sieve
from ludomart.operators.profile import table_census
from ludomart.operators.rows import union_all
from ludomart.operators.star import (
    Dimension,
    build_dimension,
    build_fact,
    orphan_facts,
    flatten_star,
)
from ludomart.schema import (
    COVERAGE_YEARS,
    FACT_SALES,
    FLAT_VIEW,
    LISTING_KEY,
    LOAD_TIME_COLUMN,
    SALES_COLUMNS,
    SILVER_SALES,
)
from ludomart.sources import sql_names
from ludomart.sources.warehouse import Warehouse

TITLE = Dimension(
    "gold.dim_title", "title_id", "title", ("developer",), few_members=False
)
PLATFORM = Dimension(
    "gold.dim_platform", "platform_id", "platform_code", ("platform", "platform_family")
)
GENRE = Dimension("gold.dim_genre", "genre_id", "genre", ("is_generic_genre",))
PUBLISHER = Dimension(
    "gold.dim_publisher",
    "publisher_id",
    "publisher",
    ("publisher_group",),
    has_null_member=False,
)
CALENDAR = Dimension(
    "gold.dim_calendar",
    "year_id",
    "year_id",
    ("decade", "in_coverage"),
    has_null_member=False,
)
DIMENSIONS = (TITLE, PLATFORM, GENRE, PUBLISHER, CALENDAR)
# A shuffle join also moves all previously joined columns, so the two dimensions that may be too
# large to broadcast come first. Publisher leads because its names repeat and compress better.
JOIN_ORDER = (PUBLISHER, TITLE, PLATFORM, GENRE, CALENDAR)
TABLES = (*[dimension.table for dimension in DIMENSIONS], FACT_SALES)
VIEW = f"gold.{FLAT_VIEW}"

GRAIN_ID = "title_platform_id"
MEASURES = (
    *SALES_COLUMNS,
    "critic_score",
    "has_sales",
    "has_score",
    "is_approx_date",
    "is_placeholder_img",
)
CHECKSUM_COLUMN = "checksum_sha256"
FACT_LINEAGE_COLUMNS = (LOAD_TIME_COLUMN, CHECKSUM_COLUMN)

# The checksum dominates the size of a fact row. Encode it as binary for the view's joins, which
# halves its size, whenever the conversion round-trips losslessly.
_IS_HEX_SQL = f"lower(hex(unhex({CHECKSUM_COLUMN}))) = {CHECKSUM_COLUMN}"
_PACK_CHECKSUM_SQL = f"if({_IS_HEX_SQL}, unhex({CHECKSUM_COLUMN}), NULL) _bytes, if({_IS_HEX_SQL}, NULL, {CHECKSUM_COLUMN}) _text"
_UNPACK_CHECKSUM_SQL = f"coalesce(lower(hex(_bytes)), _text) AS {CHECKSUM_COLUMN}"


class BrokenStarError(RuntimeError):
    """Raised before publishing if the fact table does not have one row per silver row."""


def with_calendar(silver: DataFrame) -> DataFrame:
    """Add `year_id`, `decade` and `in_coverage`."""
    return (
        silver.withColumn("year_id", col("release_year"))
        .transform(derive.decade_label, "year_id", "decade")
        .transform(derive.coverage_flag, "year_id", *COVERAGE_YEARS, "in_coverage")
    )


def fact(silver: DataFrame, key: KeyFunction = hash_key) -> DataFrame:
    """Build one fact per silver row, including the lineage columns if present."""
    measures = [
        *MEASURES,
        *[name for name in FACT_LINEAGE_COLUMNS if name in silver.columns],
    ]
    return build_fact(
        with_calendar(silver), GRAIN_ID, LISTING_KEY, DIMENSIONS, measures, key
    )


def star(silver: DataFrame, key: KeyFunction = hash_key) -> dict[str, DataFrame]:
    """Return the six gold tables, keyed by name. Each can be computed independently."""
    with_calendar_df = with_calendar(silver)
    dimensions = {
        dim.table: build_dimension(with_calendar_df, dim, key) for dim in DIMENSIONS
    }
    return {**dimensions, FACT_SALES: fact(silver, key)}


def build(warehouse: Warehouse, wide_ids: bool = False) -> None:
    """Rebuild all six gold tables from the stored silver table and publish them atomically.

    `wide_ids` uses 128-bit string ids instead of 64-bit integers, for a billion listings or more.
    Once enabled, the setting persists across rebuilds.
    """
    wide_ids = wide_ids or warehouse.note("wide_ids", False)
    silver = warehouse.read(SILVER_SALES)
    staged = warehouse.stage_all(star(silver, digest_key if wide_ids else hash_key))
    require_same_grain(silver, warehouse.load(staged[FACT_SALES]))
    warehouse.publish(*staged.values(), built_to="gold", wide_ids=wide_ids)


def get_stored_key_function(warehouse: Warehouse) -> KeyFunction:
    """Return the function that generated the stored star schema's surrogate keys."""
    return digest_key if warehouse.note("wide_ids") else hash_key


def require_same_grain(silver: DataFrame, facts: DataFrame) -> None:
    """Raise `BrokenStarError` if the fact and silver row counts differ."""
    counts = dict(table_census({"silver": silver, "fact": facts}).collect())
    if counts["fact"] != counts["silver"]:
        raise BrokenStarError(
            f"{counts['fact']} facts for {counts['silver']} silver rows"
        )


def flat_view(
    warehouse: Warehouse,
    columns: Sequence[str] | None = None,
    among: Callable[[DataFrame], DataFrame] | None = None,
    as_read: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Denormalize the stored star schema, joining only the dimensions needed for `columns`.

    `among` filters facts before any join, so only those facts and their titles are shuffled.
    Pass previously read tables in `as_read` to query that snapshot.
    """
    facts, dim_dfs = _read_star(warehouse, as_read)
    if among:
        facts = among(facts)
        dim_dfs[TITLE] = sieve.candidates(dim_dfs[TITLE], facts, [TITLE.id_column])
    columns = _get_flat_columns(facts.columns) if columns is None else columns
    dim_columns = set(columns) - set(facts.columns)
    required_dims = {
        dim: dim_dfs[dim] for dim in JOIN_ORDER if dim_columns & set(dim.columns)
    }
    return flatten_star(facts, required_dims).select(*columns)


def publish_view(warehouse: Warehouse) -> DataFrame:
    """Create the flat view in Spark's catalog with the session alias `sales_flat`, and return it.

    The view references tables by name, so it reflects later merges automatically.
    """
    spark = warehouse.spark
    sql_name = warehouse.sql_name
    warehouse.register(TABLES)
    view_columns = _get_flat_columns(warehouse.versions()[FACT_SALES].column_types)
    fact_sql = sql_name(FACT_SALES)
    if CHECKSUM_COLUMN in view_columns:
        fact_sql = f"(SELECT *, {_PACK_CHECKSUM_SQL} FROM {fact_sql})"
    columns = ", ".join(
        _UNPACK_CHECKSUM_SQL if column == CHECKSUM_COLUMN else column
        for column in view_columns
    )
    joins = " ".join(
        f"LEFT JOIN {sql_name(dim.table)} USING ({dim.id_column})" for dim in JOIN_ORDER
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(VIEW)} WITH SCHEMA TYPE EVOLUTION"
        f" AS SELECT {columns} FROM {fact_sql} {joins}"
    )
    sql_names.alias(spark, FLAT_VIEW, sql_name(VIEW))
    return spark.table(FLAT_VIEW)


def check_star_integrity(warehouse: Warehouse) -> DataFrame:
    """Return expected and actual counts for the stored star schema's integrity checks.

    The checks cover lost or duplicated rows, key uniqueness and referential integrity.
    """
    silver = warehouse.read(SILVER_SALES)
    facts, dim_dfs = _read_star(warehouse)
    row_count = F.count("*")

    def compute_counts(df: DataFrame, *check_names: str, **counts: Column) -> DataFrame:
        totals_df = df.agg(*[count.alias(name) for name, count in counts.items()])
        return totals_df.withColumn("check_name", explode(lit(list(check_names))))

    count_dfs = [
        compute_counts(
            silver, "fact_rows", "view_rows", "grain_ids", expected=row_count
        ),
        compute_counts(facts, "fact_rows", actual=row_count),
        compute_counts(flat_view(warehouse), "view_rows", actual=row_count),
        compute_counts(facts, "grain_ids", actual=count_distinct(GRAIN_ID)),
        compute_counts(
            orphan_facts(facts, dim_dfs),
            "orphan_facts",
            expected=lit(0),
            actual=row_count,
        ),
        *[
            compute_counts(
                dim_df,
                f"{dim.id_column}s",
                expected=row_count,
                actual=count_distinct(dim.id_column),
            )
            for dim, dim_df in dim_dfs.items()
            if dim.is_hashed
        ],
    ]
    expected = F.max("expected")
    actual = F.max("actual")
    return (
        union_all(count_dfs)
        .groupBy("check_name")
        .agg(expected.alias("expected"), actual.alias("actual"))
        .withColumn("passed", col("actual") == col("expected"))
    )


def _get_flat_columns(fact_columns: Sequence[str]) -> list[str]:
    dim_columns = [name for dimension in DIMENSIONS for name in dimension.columns]
    names = dict.fromkeys([GRAIN_ID, *dim_columns, *fact_columns])
    return [name for name in names if name != "is_generic_genre"]


def _read_star(
    warehouse: Warehouse, as_read: Mapping[str, DataFrame] | None = None
) -> tuple[DataFrame, dict[Dimension, DataFrame]]:
    tables = as_read or warehouse.read_all(TABLES)
    return tables[FACT_SALES], {
        dimension: tables[dimension.table] for dimension in DIMENSIONS
    }
