"""Replay stored input through a stream in batches, to backfill its tables or test restarts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ludomart.runtime.session import temporary_settings


def split_into_batches(
    df: DataFrame, order_by: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` consecutive ranges of the non-null numeric `order_by`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (bounds,) = (
        df.agg(percentile_approx(order_by, quantiles, 100)).first()
        if quantiles
        else (None,)
    )
    batches = []
    for upper_bound in bounds or []:
        batches.append(df.filter(order_by <= upper_bound))
        df = df.filter(order_by > upper_bound)
    return [*batches, df]


def replay_in_batches(
    df: DataFrame,
    order_by: Column,
    arrive: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Pass each batch to `arrive`, then `start` the stream and wait for it to terminate."""
    spark = df.sparkSession
    # Limit file listing parallelism: by default, Spark launches one task per file in a batch.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    with temporary_settings(spark, settings):
        for batch_df in split_into_batches(df, order_by, num_batches):
            arrive(batch_df)
            start().awaitTermination()
