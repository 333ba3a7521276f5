"""The update feed: a folder that continually receives new and corrected records as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.sources.catalogue import UPDATE_SCHEMA
from ludomart.sources.landing import NO_FILE_AGE_LIMIT_OPTIONS


def publish_updates(updates: DataFrame, folder: str) -> None:
    """Append updates to the feed."""
    updates.write.mode("append").parquet(folder)


def read_update_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the feed, passing `options` such as `maxBytesPerTrigger` to Spark's file source."""
    return (
        spark.readStream.schema(UPDATE_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS, **options)
        .parquet(folder)
    )
