"""Helpers for building document keys and passing extra columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from ludomart.operators.ranking import top_n_per_group


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the id string modulo `num_folds` is `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a composite key from the document id and text hash. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


class PassthroughColumns:
    """Columns passed through an operator under temporary aliases to avoid name collisions.

    Includes every column of `rows` except those in `replaced`, ignoring the column's case.
    """

    def __init__(self, rows: DataFrame, *replaced: str):
        self._originals = [
            name for name in rows.columns if name.lower() not in replaced
        ]
        self.names = [f"carried_{index}" for index in range(len(self._originals))]

    def packed(self) -> list[Column]:
        """Return the columns aliased to their temporary `names`."""
        return [
            column(original).alias(alias)
            for original, alias in zip(self._originals, self.names)
        ]

    def unpacked(self) -> list[Column]:
        """Return the aliased columns with their original names restored."""
        return [
            col(alias).alias(original)
            for original, alias in zip(self._originals, self.names)
        ]


def metadata_hash(docs: DataFrame) -> Column:
    """Hash all columns except `text`, for use as a deterministic tiebreaker.

    Select it after any aliases of those columns, or the optimizer duplicates the expression for
    each subset of the aliases.
    """
    return xxhash64(struct(*PassthroughColumns(docs, "text").packed()).cast("string"))


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full document for each `row_key` in the `key` column of `keys_df`.

    The documents are shuffled once, by that key, so large duplicate groups do not cause skew.
    """
    passthrough = PassthroughColumns(docs)
    # The window and the join share a shuffle only if their key types match exactly.
    key = row_key().cast(keys_df.schema["key"].dataType)
    keyed = docs.select(
        *passthrough.packed(), key.alias("key"), metadata_hash(docs).alias("tie")
    )
    deduplicated = top_n_per_group(keyed, ["key"], ["tie"], 1)
    return deduplicated.join(keys_df.select("key").distinct(), "key").select(
        *passthrough.unpacked()
    )
