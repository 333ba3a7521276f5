"""Reports on conflicting records for a listing or title, and how the warehouse resolved them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    struct,
    when,
    xxhash64,
)

from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import null_safe_semi_join
from ludomart.operators.rows import filter_present
from ludomart.runtime.scratch import materialize
from ludomart.schema import LISTING_DETAILS, LISTING_KEY


def duplicate_conflicts(conformed: DataFrame) -> DataFrame:
    """Report duplicate listings, their conflicting columns, and the sales kept by deduplication.

    Most listings are unique, so a key-only first pass excludes them from the full comparison.
    """
    keyed = conformed.withColumns(
        {"_hash": xxhash64(*LISTING_KEY), "_listing": struct(*LISTING_KEY)}
    )
    keys = ["_hash", "_listing"]
    counts = aggregate_by(
        keyed, keys, copies=count("*"), files=count_distinct("file_id")
    )
    duplicate_keys = materialize(counts.filter(col("copies") > 1), "repeated-listings")
    duplicate_rows = null_safe_semi_join(keyed, duplicate_keys, ["_hash"])

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    # Among duplicates with sales, deduplication prefers rows with a score, then higher sales.
    scored_sales = when(col("critic_score").isNotNull(), col("total_sales"))
    conflicts = aggregate_by(
        duplicate_rows.select(*keys, *LISTING_DETAILS).distinct(),
        keys,
        versions=count("*"),
        conflicting_columns=_join_matching_names(
            {name: has_conflict(name) for name in LISTING_DETAILS}
        ),
        max_sales=F.max("total_sales"),
        kept_sales=coalesce(F.max(scored_sales), F.max("total_sales")),
    )
    return duplicate_keys.join(conflicts, keys).select("_listing.*", "*").drop(*keys)


def developer_conflicts(silver: DataFrame) -> DataFrame:
    """Report titles with multiple developers and how many listings the title dimension overrides."""
    counts = (
        filter_present(silver, ["title", "developer"])
        .groupBy("title", "developer")
        .count()
    )
    chosen = F.min(struct("developer", "count"))
    return aggregate_by(
        counts,
        ["title"],
        developers=count("*"),
        chosen_developer=chosen["developer"],
        commonest_developer=F.min(struct(-col("count"), "developer"))["developer"],
        overridden_rows=F.sum("count") - chosen["count"],
    ).filter(col("developers") > 1)


def build_change_feed(upserts: DataFrame) -> DataFrame:
    """Build a change feed from accepted upserts, each with its previous record in `replaced`."""
    old = col("replaced")
    change_flags = {name: ~col(name).eqNullSafe(old[name]) for name in LISTING_DETAILS}
    return upserts.select(
        *LISTING_KEY,
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        when(old.isNotNull(), _join_matching_names(change_flags)).alias(
            "changed_columns"
        ),
        old["total_sales"].alias("old_sales"),
        col("total_sales").alias("new_sales"),
    )


def _join_matching_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
