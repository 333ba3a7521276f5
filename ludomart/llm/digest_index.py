"""Exact deduplication against a persistent index of text digests.

The index is a Spark table bucketed and sorted by digest. Each new batch is reduced to one row per
digest, a sort-merge anti-join drops digests already in the index, and the rest are appended.
The index is never shuffled, and texts from earlier batches are never reread.

Texts are compared with ASCII whitespace removed, so null, empty and blank texts are all
duplicates of each other.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from ludomart.llm.documents import select_rows_by_key, row_key, text_or_empty
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_aggregates
from ludomart.runtime.hadoop import Folder
from ludomart.runtime.scratch import materialize, new_scratch_path

_LAYOUT_PREFIX = "buckets-"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    return unhex(sha2(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """An index of ingested text digests, with the `keep_id` and `batch` that introduced each.

    Any session can reopen the index from its `location`; without one it lasts only as long as the
    application. The number of `buckets` is fixed at creation and defaults to the shuffle partition
    count; allow one bucket per ten million texts. Ids must be integers, and batches must be
    ingested one at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        location = location or new_scratch_path(spark, "digest-index")
        layout_dir = Folder(spark.sparkContext, location).last_name(
            f"{_LAYOUT_PREFIX}*"
        )
        existing_buckets = layout_dir and int(layout_dir.removeprefix(_LAYOUT_PREFIX))
        if existing_buckets and buckets not in (None, existing_buckets):
            raise ValueError(f"the index at {location} has {existing_buckets} buckets")
        self.spark = spark
        self.buckets = (
            existing_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        folder = Folder(
            spark.sparkContext, f"{location}/{_LAYOUT_PREFIX}{self.buckets}"
        )
        folder.create()
        self.table = f"digest_index_{sha256(folder.uri().encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, batch string)"
            f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION {folder.sql_literal()}"
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose `digest` is not indexed. Only `df` is shuffled to match the buckets."""
        return df.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def admit(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add a batch's new digests to the index, and flag each row as kept or duplicate.

        Returns `doc_id`, `keep_id` (the retained row's id), `group_size` (the number of equal
        texts in this batch), `kept` and `text_sha256`. Texts from earlier batches take precedence.
        Within a batch the longest text is kept, with ties broken by smallest id, nulls last;
        exactly one of any identical rows is kept. Other columns are ignored, and an empty batch is
        a no-op. Ingesting a named `batch` is idempotent, so it can be retried after a failure.
        """
        return self._verdicts(docs, batch).select(
            "key.doc_id",
            "keep_id",
            "group_size",
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_duplicates(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Ingest a batch as `admit` does, and return the retained documents with all columns."""
        return select_rows_by_key(docs, self._verdicts(docs, batch).filter("kept"))

    def _verdicts(self, docs: DataFrame, batch: str | None) -> DataFrame:
        batch_id = lit(batch or uuid4().hex)
        digests = docs.select(
            text_digest().alias("digest"),
            (-length(text_or_empty())).alias("shortness"),
            row_key().alias("key"),
            monotonically_increasing_id().alias("row"),
        )
        digest_rows = materialize(digests, "digests")
        best_row = F.min(struct("shortness", "key", "row"))
        groups = aggregate_by(
            digest_rows, ["digest"], best=best_row, group_size=count("*")
        )
        groups = materialize(groups, "digest-groups")

        new_entries = self.unseen(groups.select("digest", "best.key.doc_id", batch_id))
        new_entries.write.insertInto(self.table)

        kept_row = when(col("batch") == batch_id, col("best.row"))
        indexed_groups = groups.repartition(self.buckets, "digest").join(
            self.entries(), "digest"
        )
        indexed_groups = indexed_groups.withColumn("kept_row", kept_row)
        defaults = dict.fromkeys(["keep_id", "group_size", "kept_row"])
        enriched = enrich_with_aggregates(
            digest_rows, indexed_groups, "digest", defaults, size="group_size"
        )
        return enriched.withColumn("kept", col("row").eqNullSafe(col("kept_row")))
