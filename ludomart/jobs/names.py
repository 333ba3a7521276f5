"""Entity resolution jobs for publisher names and titles."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import aliases, series, titles
from ludomart.plans import silver
from ludomart.plans.listings import read_raw_records, silver_rows
from ludomart.sources.catalogue import Catalogue


def publisher_alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find alias candidates: publisher names that differ only by case or by a single typo.

    Pairs that the alias table already maps to the same group are excluded.
    """
    return aliases.find_alias_candidates(
        silver_rows(spark, folder, "publisher", "publisher_group")
    )


def publisher_alias_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve alias and ownership chains to each publisher's root group, and flag cycles.

    Silver resolves only one level of the alias table, which splits multi-level groups.
    """
    silver_df = silver_rows(spark, folder, "publisher", "total_sales")
    return aliases.resolve_alias_roots(
        silver_df, Catalogue(spark, folder).publisher_aliases
    )


def title_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster a game's spelling variants and reissues by normalised title or shared cover image.

    Deduplication matches titles exactly, so it does not merge these variants.
    """
    return titles.variant_clusters(
        silver.clean_records(read_raw_records(spark, folder))
    )


def title_series_members(spark: SparkSession, folder: str) -> DataFrame:
    """Map each title to its series, for reviewing the grouping or joining it to other tables."""
    silver_df = silver_rows(spark, folder, "title", "publisher", "developer")
    return series.with_series(silver_df).distinct()
