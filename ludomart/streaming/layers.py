"""Streaming ingestion from the landing folder into bronze, and from the update feed into silver."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.operators.rows import empty_like
from ludomart.plans import bronze, merge
from ludomart.runtime.session import run_concurrently
from ludomart.schema import BRONZE_SALES
from ludomart.sources.lookups import Lookups
from ludomart.sources.warehouse import TableVersion, Warehouse
from ludomart.streaming import batches


def append_to_bronze(
    raw_df: DataFrame,
    warehouse: Warehouse,
    lineage: bronze.Lineage,
    every: str | None = None,
) -> StreamingQuery:
    """Add lineage metadata to a stream of raw records and append them to bronze exactly once."""

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        bronze_df = bronze.to_bronze_rows(batch_df, lineage)
        return [warehouse.appended(warehouse.stage(BRONZE_SALES, bronze_df))]

    if BRONZE_SALES not in warehouse.versions():
        # Publish an empty table so that readers can query it before the first file arrives.
        warehouse.publish(*stage_batch(empty_like(raw_df)))
    return batches.start(
        raw_df, warehouse, "bronze", stage_batch, every, **bronze.notes()
    )


def upsert_into_silver(
    updates: DataFrame, warehouse: Warehouse, lookups: Lookups, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of updates into silver.

    The target table is the only state. There is no watermark, so late updates are never dropped.
    If bronze exists, the updates are also stored there so that silver can be rebuilt from it.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        tasks = [partial(merge.stage_silver, warehouse, batch_df, lookups)]
        if BRONZE_SALES in warehouse.versions():
            tasks.append(partial(bronze.stage_updates, warehouse, batch_df))
        return run_concurrently(warehouse.spark, *tasks)

    return batches.start(
        updates, warehouse, "silver", stage_batch, every, built_to="silver"
    )
