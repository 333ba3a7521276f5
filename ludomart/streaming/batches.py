"""Exactly-once micro-batch writes to the warehouse."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.sources.warehouse import TableVersion, Warehouse

# Stages a new version of every table affected by a micro-batch.
BatchStep = Callable[[DataFrame], Iterable[TableVersion]]


def make_idempotent_batch_writer(
    warehouse: Warehouse, name: str, stage_batch: BatchStep, **notes: Any
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that atomically publishes staged tables and the batch ID.

    Spark replays the last batch after a failure; the stored ID shows if it was already committed.
    """
    batch_id_key = f"last_batch_of_{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.note(batch_id_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of the {name} stream is older than its tables"
            )
        if batch_id > last_committed_id:
            warehouse.publish(
                *stage_batch(batch_df), **{batch_id_key: batch_id}, **notes
            )

    return write_batch


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: BatchStep,
    every: str | None,
    **notes: Any,
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint in the warehouse.

    With a trigger interval in `every`, such as "1 minute", the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(warehouse, name, stage_batch, **notes)
        )
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
