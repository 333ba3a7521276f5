"""Warehouse maintenance jobs: catalog registration, data dictionary, corrections and replay."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    substring_index,
    unix_micros,
    when,
)

from ludomart.analytics import aliases, quality
from ludomart.functions.exact import exact_sum
from ludomart.operators import sieve
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.profile import table_census
from ludomart.operators.rows import filter_present, union_all
from ludomart.plans import audit, bronze, corrections, gold, medallion, merge
from ludomart.plans.listings import get_or_build_star_warehouse
from ludomart.runtime.scratch import materialize, new_scratch_path
from ludomart.runtime.session import run_concurrently
from ludomart.schema import BRONZE_SALES, FACT_SALES, LISTING_KEY, SILVER_SALES
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.replay import split_into_batches

DATA_DICTIONARY = "gold.data_dictionary"
REPLAY_TIMESTAMP = datetime(2025, 4, 15, tzinfo=UTC)


def catalog_publish(
    spark: SparkSession, folder: str, location: str | None = None, name: str = "games"
) -> DataFrame:
    """Register all layers in the Spark catalog, and report row counts before and after a merge.

    Counts run in a new session that uses only catalog names such as `games_gold.sales_flat`.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = _build_warehouse(catalogue, Warehouse(spark, location, name=name))
    sales_column_by_table = dict.fromkeys(
        (SILVER_SALES, FACT_SALES, gold.VIEW), "total_sales"
    )

    def summarize_in_new_session(stage: str) -> DataFrame:
        new_session = spark.newSession()
        path = new_scratch_path(spark, stage)
        table_names = (*medallion.TABLES, gold.VIEW)
        tables = {
            table: new_session.sql(f"SELECT * FROM {name}_{table}")
            for table in table_names
        }
        table_census(tables, sales_column_by_table).write.parquet(path)
        return spark.read.parquet(path).select(
            lit(stage).alias("stage"),
            substring_index("table_name", ".", -1).alias("table_name"),
            substring_index("table_name", ".", 1).alias("layer"),
            "row_count",
            col("control_total").alias("total_sales"),
        )

    pre_merge_df = summarize_in_new_session("built")
    merge.merge_into_gold(warehouse, catalogue.listing_updates, catalogue.lookups)
    return pre_merge_df.union(summarize_in_new_session("merged"))


def data_dictionary(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the description, role, type, completeness and range of every star schema column."""
    dictionary_df = audit.data_dictionary(
        get_or_build_star_warehouse(spark, folder, location)
    )
    return Warehouse(spark, location).overwrite(DATA_DICTIONARY, dictionary_df)


def source_retraction(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Retract source files that lack a licence or checksum, and return the changed listings."""
    catalogue = Catalogue(spark, folder)
    warehouse = _build_warehouse(catalogue, Warehouse(spark, location))
    valid_files_df = filter_present(
        catalogue.source_files, ["license", "checksum_sha256"]
    )
    loaded_files_df = warehouse.read(BRONZE_SALES).select("file_id").distinct()
    invalid_files_df = materialize(
        loaded_files_df.join(valid_files_df, "file_id", "left_anti"), "withdrawn-files"
    )
    # A listing can change only if a silver record with the same title is retracted.
    retracted_df = sieve.bloom_semi_join(
        warehouse.read(SILVER_SALES), invalid_files_df, ["file_id"]
    )
    affected_titles_df = materialize(retracted_df.select("title"), "affected-titles")

    def snapshot_affected_listings() -> DataFrame:
        grain_id = gold.get_stored_key_function(warehouse)(*LISTING_KEY).alias(
            gold.GRAIN_ID
        )
        lineage_df = warehouse.read(SILVER_SALES).select(*LISTING_KEY, "file_id")
        lineage_df = materialize(
            sieve.bloom_semi_join(lineage_df, affected_titles_df, ["title"]), "origins"
        )
        lineage_df = lineage_df.select("*", grain_id)
        filter_affected = partial(
            sieve.candidates, others=lineage_df, key=[gold.GRAIN_ID]
        )
        flat_df = gold.flat_view(
            warehouse, [gold.GRAIN_ID, "total_sales", "developer"], filter_affected
        )
        return lineage_df.join(flat_df, gold.GRAIN_ID).withColumnRenamed(
            "total_sales", "sales"
        )

    before_df = snapshot_affected_listings()
    corrections.withdraw_files(warehouse, invalid_files_df, catalogue.lookups)

    action = (
        when(isnull("new"), "deleted")
        .when(expr("old.file_id IS DISTINCT FROM new.file_id"), "replaced")
        .when(expr("old.developer IS DISTINCT FROM new.developer"), "developer_changed")
    )
    changes_df = corrections.join_old_and_new(
        before_df, snapshot_affected_listings()
    ).withColumn("action", action)
    return _flatten_old_and_new(
        filter_present(changes_df, ["action"]), "file_id", "sales", "developer"
    )


def lookup_restatement(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Map mistyped platform codes, resolve all alias chains, and return the changed listings.

    The stored silver table and dimensions are corrected without reloading any records.
    """
    catalogue = Catalogue(spark, folder)
    lookup_columns = ("platform", "platform_family", "publisher_group")
    warehouse = _build_warehouse(catalogue, Warehouse(spark, location))
    old_tables = warehouse.read_all(gold.TABLES)
    corrected_lookups = _corrected_lookups(
        warehouse.read(SILVER_SALES), catalogue.lookups
    )
    corrections.restate_lookups(warehouse, corrected_lookups)

    candidate_ids_df = corrections.find_restated_fact_candidates(
        old_tables, warehouse.read_all(gold.TABLES)
    )
    filter_restated = partial(
        sieve.candidates,
        others=materialize(candidate_ids_df, "restated"),
        key=[gold.GRAIN_ID],
    )
    read_view = partial(
        gold.flat_view,
        warehouse,
        [*LISTING_KEY, *lookup_columns, "total_sales"],
        filter_restated,
    )
    joined_df = corrections.join_old_and_new(read_view(as_read=old_tables), read_view())
    changes_df = _flatten_old_and_new(
        joined_df.filter("old != new"), *lookup_columns, "total_sales"
    )
    return changes_df.drop("old_total_sales").withColumnRenamed(
        "new_total_sales", "total_sales"
    )


def bronze_replay(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: datetime = REPLAY_TIMESTAMP,
) -> DataFrame:
    """Append the feed to bronze, then compare point-in-time and latest star schema rebuilds."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    bronze.build(warehouse, catalogue.game_listings, {})
    for batch_df in split_into_batches(
        catalogue.listing_updates, unix_micros("received_at"), 3
    ):
        bronze.append_updates(warehouse, batch_df)

    def rebuild_and_aggregate(state: str, cutoff: datetime | None) -> DataFrame:
        replay_warehouse = Warehouse(spark, f"{warehouse.root}/replays/{state}")
        medallion.rebuild_from_bronze(
            warehouse, replay_warehouse, catalogue.lookups, cutoff
        )
        return aggregate_by(
            gold.flat_view(
                replay_warehouse,
                ["decade", "platform", "publisher_group", "total_sales"],
            ),
            [lit(state).alias("state"), "decade", "platform"],
            listings=count("*"),
            publishers=count_distinct("publisher_group"),
            sales=exact_sum("total_sales"),
        )

    tasks = [
        partial(rebuild_and_aggregate, "past", as_of),
        partial(rebuild_and_aggregate, "latest", None),
    ]
    return union_all(run_concurrently(spark, *tasks))


def _build_warehouse(catalogue: Catalogue, warehouse: Warehouse) -> Warehouse:
    raw_df = catalogue.game_listings
    source_files_df = catalogue.source_files
    medallion.run(
        warehouse, raw_df, source_files_df, catalogue.lookups, medallion.LAYERS[:-1]
    )
    return warehouse


def _flatten_old_and_new(df: DataFrame, *fields: str) -> DataFrame:
    columns = {
        f"{side}_{field}": col(side)[field]
        for field in fields
        for side in ("old", "new")
    }
    return df.withColumns(columns).drop("old", "new")


def _corrected_lookups(silver_df: DataFrame, lookups: Lookups) -> Lookups:
    platforms_df = lookups.platforms
    unmapped_df = quality.unmapped_codes(
        quality.on_unmapped_platforms(silver_df, platforms_df), platforms_df
    )
    suggested_df = platforms_df.withColumnRenamed("platform_code", "suggested_code")
    new_mappings_df = unmapped_df.join(
        broadcast(suggested_df), "suggested_code"
    ).select(platforms_df.columns)
    roots_df = aliases.resolve_alias_roots(
        silver_df.select("publisher", "total_sales"), lookups.aliases
    )
    aliases_df = roots_df.filter("root_group != publisher").select(
        "publisher", "root_group"
    )
    return Lookups(
        materialize(platforms_df.union(new_mappings_df), "platforms"),
        materialize(aliases_df.toDF(*lookups.aliases.columns), "aliases"),
    )
