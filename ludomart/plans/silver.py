"""Silver layer: one cleaned record per listing, with canonical names and quality flags."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    isnull,
    lit,
    xxhash64,
)

from ludomart.functions.keys import hash_key
from ludomart.operators import derive, sieve
from ludomart.operators.cleaning import (
    DateRule,
    NumberRule,
    CleaningRule,
    TextRule,
    apply_cleaning_rules,
)
from ludomart.operators.joins import resolve_aliases, enrich_with_lookup
from ludomart.operators.ranking import deduplicate_by_key
from ludomart.operators.rows import union_all
from ludomart.schema import (
    BRONZE_SALES,
    BRONZE_UPDATES,
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    LINEAGE_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
    PLATFORM_LOOKUP,
    REGIONAL_SALES,
    SALES_COLUMNS,
    SILVER_SALES,
)
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import Warehouse

TYPED_RULES: dict[str, CleaningRule] = {
    "critic_score": NumberRule(low=0, high=10),
    **dict.fromkeys(SALES_COLUMNS, NumberRule(low=0)),
    **dict.fromkeys(DATE_COLUMNS, DateRule()),
}
RULES: dict[str, CleaningRule] = {
    **dict.fromkeys(("img", "title", "console", "genre"), TextRule()),
    **dict.fromkeys(("publisher", "developer"), TextRule(sentinels=("unknown",))),
    **TYPED_RULES,
}

# Deduplication prefers non-null metrics, then sorts by the descending and ascending columns.
# Any remaining tie goes to the record with the lowest file or update ID.
METRIC_COLUMNS = ("total_sales", "critic_score")
DEDUP_DESC_COLUMNS = (*METRIC_COLUMNS, "last_update")
DEDUP_ASC_COLUMNS = (
    "img",
    "genre",
    "publisher",
    "developer",
    *REGIONAL_SALES,
    "release_date",
)
SOURCE_ID_COLUMNS = ("file_id", "update_id")

DEFAULT_PLATFORM_FAMILY = "Outro"
GENERIC_GENRES = ("Misc",)
PLACEHOLDER_IMAGE = "default.jpg"
# The (month, day) placeholders that sources use when only the year is known.
PLACEHOLDER_DAYS = ((1, 1), (12, 31))
LOOKUP_RULE = "curated list, matched on the exact platform code"


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the text, numeric and date columns of raw records. Other columns pass through."""
    rules = {name: RULES[name] for name in records.columns if name in RULES}
    return apply_cleaning_rules(records, rules).withColumnRenamed(
        "console", "platform_code"
    )


def get_dedup_order(columns: Collection[str]) -> list[Column]:
    """Return the sort order for duplicates, best first, truncated to what determines `columns`.

    Duplicates that still tie are equal in all of `columns`, so the remaining tiebreakers need
    not be read, cleaned or shuffled.
    """
    sort_columns = [
        *DEDUP_DESC_COLUMNS,
        *DEDUP_ASC_COLUMNS,
        *[name for name in SOURCE_ID_COLUMNS if name in columns],
    ]
    while sort_columns and sort_columns[-1] not in columns:
        sort_columns.pop()
    value_order = [
        desc(name) if name in DEDUP_DESC_COLUMNS else asc_nulls_last(name)
        for name in sort_columns
    ]
    return [*[isnull(name) for name in METRIC_COLUMNS], *value_order]


def best_records(
    conformed: DataFrame, settling: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate to the top-ranked record per listing, regardless of input order.

    If `settling` is given, only those columns and the key are guaranteed to match that record.
    """
    order = get_dedup_order(conformed.columns if settling is None else settling)
    return deduplicate_by_key(conformed, LISTING_KEY, order)


def best_records_in_place(
    conformed: DataFrame, settling: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate wide rows like `best_records`, shuffling only the potential duplicates.

    This costs two extra scans, or three with lineage. In return, records from the same file stay
    together, so their lineage columns compress very well on write.
    """
    duplicate_candidates, unique_records = sieve.split_duplicate_candidates(
        conformed, LISTING_KEY
    )
    has_lineage = {"file_id", *LINEAGE_COLUMNS} <= set(conformed.columns)
    deduplicate = _deduplicate_and_rejoin_lineage if has_lineage else best_records
    return unique_records.union(deduplicate(duplicate_candidates, settling))


def preview_listings(conformed: DataFrame, n: int) -> DataFrame:
    """Return the top-ranked record for each of `n` arbitrary listings.

    If the leading records cover `n` distinct listings, only those listings' records are shuffled.
    """
    key_hash = xxhash64(*LISTING_KEY)
    sampled_hashes = conformed.select(key_hash).limit(100 * n).distinct().take(n)
    if len(sampled_hashes) == n:
        conformed = conformed.filter(key_hash.isin([row[0] for row in sampled_hashes]))
    return best_records(conformed).limit(n)


def with_platform(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add `platform` and `platform_family`. For unmapped codes, `platform` defaults to the code."""
    fallbacks = {
        "platform": col("platform_code"),
        "platform_family": lit(DEFAULT_PLATFORM_FAMILY),
    }
    return enrich_with_lookup(
        listings, broadcast(platforms), "platform_code", fallbacks
    )


def with_publisher_group(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `publisher_group` from the alias lookup. Aliases are not resolved transitively."""
    return resolve_aliases(listings, "publisher", broadcast(aliases), "publisher_group")


def with_flags(listings: DataFrame) -> DataFrame:
    """Add `release_year` and the five quality flags."""
    return (
        listings.transform(derive.extract_year, "release_date", "release_year")
        .transform(
            derive.presence_flags,
            {"has_sales": "total_sales", "has_score": "critic_score"},
        )
        .transform(
            derive.approximate_date_flag,
            "release_date",
            PLACEHOLDER_DAYS,
            "is_approx_date",
        )
        .transform(
            derive.generic_category_flag, "genre", GENERIC_GENRES, "is_generic_genre"
        )
        .transform(
            derive.placeholder_suffix_flag,
            "img",
            PLACEHOLDER_IMAGE,
            "is_placeholder_img",
        )
    )


def enrich_listings(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich deduplicated records into silver rows: listing columns, derived columns, the rest."""
    extra_columns = [name for name in listings.columns if name not in LISTING_COLUMNS]
    enriched = with_publisher_group(
        with_platform(listings, lookups.platforms), lookups.aliases
    )
    return with_flags(enriched).select(
        *LISTING_COLUMNS, *DERIVED_COLUMNS, *extra_columns
    )


def to_silver_rows(
    records: DataFrame, lookups: Lookups, in_place: bool = False
) -> DataFrame:
    """Convert raw records to silver rows in one shuffle, or `in_place` if they will be stored."""
    deduplicate = best_records_in_place if in_place else best_records
    return enrich_listings(deduplicate(clean_records(records)), lookups)


def union_bronze_updates(
    warehouse: Warehouse, records: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Union records with the bronze updates, optionally only those received `before` a cutoff."""
    updates = warehouse.find(BRONZE_UPDATES)
    if updates is None:
        return records
    received = (
        updates if before is None else updates.filter(col("received_at") < before)
    )
    return union_all([records, received]).select(records.columns)


def build(warehouse: Warehouse, lookups: Lookups) -> None:
    """Overwrite the platform lookup and rebuild the silver table from the stored bronze tables."""
    platforms_with_rule = lookups.platforms.withColumn("rule", lit(LOOKUP_RULE))
    staged_lookup = warehouse.stage(PLATFORM_LOOKUP, platforms_with_rule)
    records = union_bronze_updates(warehouse, warehouse.read(BRONZE_SALES))
    rows = to_silver_rows(
        records, Lookups(warehouse.load(staged_lookup), lookups.aliases), in_place=True
    )
    warehouse.publish(
        staged_lookup, warehouse.stage(SILVER_SALES, rows), built_to="silver"
    )


def _deduplicate_and_rejoin_lineage(
    stamped: DataFrame, settling: Collection[str] | None
) -> DataFrame:
    """Run `best_records` without lineage, which dominates row size and does not affect ranking.

    Lineage is rejoined on file ID and lineage hash, as a file may be loaded with several lineages.
    """
    hashed = stamped.withColumn("_stamp", hash_key(*LINEAGE_COLUMNS))
    deduplicated = best_records(hashed.drop(*LINEAGE_COLUMNS), settling)
    file_lineage = stamped.select(
        col("file_id").alias("_file"), *LINEAGE_COLUMNS
    ).distinct()
    same_file = col("file_id").eqNullSafe(col("_file"))
    same_lineage = col("_stamp") == hash_key(*LINEAGE_COLUMNS)
    return deduplicated.join(file_lineage, same_file & same_lineage, "left").select(
        *stamped.columns
    )
