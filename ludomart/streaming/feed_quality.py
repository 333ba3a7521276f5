"""Volume and quality of the update feed, hour by hour.

Updates count in the hour of their change however late they come, and a message may be repeated
at any time, so no watermark can close an hour or expire an id. Rather than grow without end in
the executors' state store, the ids are kept in a stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.cleaning import has_rejected_value
from ludomart.operators.joins import enrich_with_lookup
from ludomart.operators.rows import filter_range
from ludomart.plans import silver
from ludomart.sources.warehouse import TableVersion, Warehouse
from ludomart.streaming import batches

SEEN_UPDATES = "live.seen_updates"
HOURLY_QUALITY = "live.hourly_quality"

LATE_AFTER_SECONDS = 3600

_QUALITY_FLAGS = ("with_sales", "with_score", "with_rejects", "unmapped", "late")


def monitor_feed(
    updates: DataFrame,
    warehouse: Warehouse,
    platforms: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the counts per UTC hour in `live.hourly_quality`. Each `update_id` counts once."""

    def step(batch: DataFrame) -> list[TableVersion]:
        unseen = _compute_quality_flags(batch, platforms).distinct()
        if (seen := warehouse.find(SEEN_UPDATES)) is not None:
            # File statistics then spare reading the ids from long ago.
            id_range = batch.agg(F.min("update_id"), F.max("update_id")).first()
            unseen = unseen.join(
                filter_range(seen, "update_id", *id_range), "update_id", "anti"
            )
        addition = warehouse.stage(SEEN_UPDATES, unseen)
        hours = _update_hourly_counts(
            warehouse.find(HOURLY_QUALITY), warehouse.load(addition)
        )
        return [warehouse.appended(addition), warehouse.stage(HOURLY_QUALITY, hours)]

    return batches.start(updates, warehouse, "feed_quality", step, every)


def _compute_quality_flags(updates: DataFrame, platforms: DataFrame) -> DataFrame:
    cleaned = silver.clean_records(
        updates.withColumn("with_rejects", has_rejected_value(silver.TYPED_RULES))
    )
    delay = unix_micros("received_at") - unix_micros("changed_at")
    mapped = enrich_with_lookup(
        cleaned, broadcast(platforms), "platform_code", {"platform": None}
    )
    return mapped.select(
        "update_id",
        window("changed_at", "1 hour").start.alias("window_start"),
        isnotnull("total_sales").alias("with_sales"),
        isnotnull("critic_score").alias("with_score"),
        "with_rejects",
        isnull("platform").alias("unmapped"),
        (delay > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
    )


def _update_hourly_counts(earlier: DataFrame | None, flagged: DataFrame) -> DataFrame:
    counts = {
        "updates": lit(1),
        **{flag: col(flag).cast("int") for flag in _QUALITY_FLAGS},
    }
    parts = flagged.withColumns(counts).drop("update_id")
    parts = parts if earlier is None else earlier.unionByName(parts)
    return aggregate_by(
        parts, ["window_start"], **{name: F.sum(name) for name in counts}
    )
