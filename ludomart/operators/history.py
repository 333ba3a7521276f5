"""Slowly changing dimension (SCD) Type 2 history built from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

# Each key's changes are partitioned into time buckets of this length to spread hot keys across
# tasks. The per-key windows only process one summary row per bucket.
TIME_BUCKET_SECONDS = 60

# Sorting by the hash first avoids most full-key comparisons.
_KEY_COLUMNS = ["_hash", "_key"]
_TIME_BUCKET_COLUMNS = [*_KEY_COLUMNS, "_slice"]


def build_scd2_history(
    changes_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    time_column: str,
    sequence_column: str,
) -> DataFrame:
    """Return one row per key and validity period in which `tracked_columns` are unchanged.

    Adds `version` (starting at 1 per key), `valid_from`, `valid_to` and `is_current`. For changes
    with the same timestamp, the one with the highest `sequence_column` is kept. Comparisons of
    both keys and values are null-safe.
    """
    keyed_df = changes_df.select(
        xxhash64(*key).alias("_hash"),
        struct(*key).alias("_key"),
        # Keep this non-nullable, or the join adds a filter to one side and the log is scanned twice.
        zeroifnull(floor(unix_seconds(time_column) / TIME_BUCKET_SECONDS)).alias(
            "_slice"
        ),
        col(time_column).alias("valid_from"),
        struct(*tracked_columns).alias("_state"),
        sequence_column,
    )
    deduped_df = keyed_df.groupBy(*_TIME_BUCKET_COLUMNS, "valid_from").agg(
        max_by("_state", sequence_column).alias("_state")
    )

    # Whether a bucket's first change starts a new version depends on the previous bucket.
    bucket_window = Window.partitionBy(*_TIME_BUCKET_COLUMNS).orderBy("valid_from")
    candidates_df = deduped_df.withColumn(
        "_before", lag("_state").over(bucket_window)
    ).filter(~col("_state").eqNullSafe(col("_before")))
    versions_df = candidates_df.join(
        _get_bucket_context(candidates_df), _TIME_BUCKET_COLUMNS
    ).filter(col("_before").isNotNull() | col("_first_opens"))
    valid_to = coalesce(lead("valid_from").over(bucket_window), "_next_opening")
    return versions_df.select(
        "_key.*",
        (col("_versions_before") + row_number().over(bucket_window))
        .cast("int")
        .alias("version"),
        "_state.*",
        "valid_from",
        valid_to.alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())


def _get_bucket_context(candidates_df: DataFrame) -> DataFrame:
    """Compute the values each time bucket needs from other buckets of the same key.

    These are whether its first change starts a version, the number of versions in earlier
    buckets, and the start time of the first version in later buckets.
    """
    has_previous = col("_before").isNotNull()
    buckets_df = candidates_df.groupBy(*_TIME_BUCKET_COLUMNS).agg(
        min_by("_state", "valid_from").alias("first_state"),
        max_by("_state", "valid_from").alias("last_state"),
        F.min("valid_from").alias("first_change"),
        F.min(when(has_previous, col("valid_from"))).alias("first_inner_change"),
        count_if(has_previous).alias("inner_changes"),
    )
    asc_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("_slice")
    desc_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(desc("_slice"))
    preceding_frame = (Window.unboundedPreceding, -1)

    is_unchanged = col("first_state").eqNullSafe(lag("last_state").over(asc_window))
    starts_version = col("_first_opens")
    version_count = col("inner_changes") + starts_version.cast("int")
    first_valid_from = when(starts_version, col("first_change")).otherwise(
        col("first_inner_change")
    )
    return buckets_df.withColumn("_first_opens", ~is_unchanged).select(
        *_TIME_BUCKET_COLUMNS,
        "_first_opens",
        (F.sum(version_count).over(asc_window) - version_count).alias(
            "_versions_before"
        ),
        F.min(first_valid_from)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("_next_opening"),
    )
