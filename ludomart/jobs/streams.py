"""Jobs that backfill the streaming tables from a catalogue.

The input is replayed in batches. The query stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ludomart.runtime.scratch import new_scratch_path
from ludomart.schema import BRONZE_SALES, SILVER_SALES
from ludomart.sources import feed, landing
from ludomart.sources.catalogue import Catalogue
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.feed_quality import HOURLY_QUALITY, monitor_feed
from ludomart.streaming.layers import append_to_bronze, upsert_into_silver
from ludomart.streaming.leaders import DECADE_LEADERS, track_decade_leaders
from ludomart.streaming.replay import replay_in_batches


def stream_bronze_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Watch a landing folder and append each arriving CSV file to bronze exactly once."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    # The checkpoint tracks files by path, so the landing path must be stable across runs.
    landing_path = f"{warehouse.root}/landing"
    source_files_df = catalogue.source_files
    replay_in_batches(
        catalogue.export_files,
        col("file_id"),
        arrive=lambda files_df: landing.write_landing_files(files_df, landing_path),
        start=lambda: append_to_bronze(
            landing.read_csv_stream(spark, landing_path), warehouse, source_files_df
        ),
    )
    return warehouse.read(BRONZE_SALES)


def stream_silver_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the update feed into silver, keeping each listing's top-ranked cleaned record."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    lookups = catalogue.lookups
    _replay_feed(
        catalogue, lambda updates_df: upsert_into_silver(updates_df, warehouse, lookups)
    )
    return warehouse.read(SILVER_SALES)


def stream_decade_leaders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Incrementally maintain each decade's top five platforms from the update feed.

    When a higher-ranked record arrives for a listing, the previous record's values are retracted.
    """
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    platforms_df = catalogue.platform_map
    _replay_feed(
        catalogue,
        lambda updates_df: track_decade_leaders(updates_df, warehouse, platforms_df),
    )
    return warehouse.read(DECADE_LEADERS)


def stream_quality_windows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Count the feed's total, incomplete, invalid and late updates per hourly window."""
    catalogue = Catalogue(spark, folder)
    warehouse = Warehouse(spark, location)
    platforms_df = catalogue.platform_map
    _replay_feed(
        catalogue, lambda updates_df: monitor_feed(updates_df, warehouse, platforms_df)
    )
    return warehouse.read(HOURLY_QUALITY)


def _replay_feed(
    catalogue: Catalogue, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    feed_path = new_scratch_path(catalogue.spark, "feed")
    replay_in_batches(
        catalogue.listing_updates,
        unix_micros("received_at"),
        arrive=lambda updates_df: feed.publish_updates(updates_df, feed_path),
        start=lambda: start_query(feed.read_update_stream(catalogue.spark, feed_path)),
    )
