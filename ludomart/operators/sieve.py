"""Bloom filter pruning to avoid shuffling rows that cannot match.

The filter is built by aggregating key hashes and applied with a broadcast join. Its size is capped
regardless of the number of keys. It has no false negatives, but the false positive rate rises as
it fills, so candidate rows must be verified with an exact join or window.
Inputs are evaluated more than once and must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ludomart.operators.joins import null_safe_semi_join, unmatched_rows
from ludomart.runtime.session import broadcast_budget

# Memory allowance per 64-bit word while the broadcast is being built.
_BYTES_PER_WORD = 128
# Each key sets three bits in one word. The hash's high bits select the bit positions, and the hash
# modulo the word count selects the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_sieve_hash, {n}) & 63))" for n in (46, 52, 58)
)


def split(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key matches in `others` and definite non-matches."""
    cast_keys = [col(name).try_cast(rows.schema[name].dataType) for name in key]
    return _split_by_bloom_filter(rows, key, others.select(xxhash64(*cast_keys)))


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is definitely unique."""
    duplicate_hashes_df = rows.groupBy(xxhash64(*key)).count().filter("count > 1")
    return _split_by_bloom_filter(rows, key, duplicate_hashes_df.drop("count"))


def candidates(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs in `others`, plus false positives, without shuffling `rows`."""
    return split(rows, others, key)[0]


def bloom_semi_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply `null_safe_semi_join` to a large table, shuffling only the candidate rows."""
    return null_safe_semi_join(candidates(rows, others, key), others, key)


def unmatched(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the `unmatched_rows` anti join to a large table, shuffling only the candidate rows."""
    candidates_df, unmatched_df = split(rows, others, key)
    return unmatched_df.union(unmatched_rows(candidates_df, others, key))


def _split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    num_words = max(1, broadcast_budget(rows.sparkSession) // _BYTES_PER_WORD)
    word_index = pmod("_sieve_hash", lit(num_words))
    bit_mask = expr(_BIT_MASK_SQL)
    hashes_by_word = hashes.toDF("_sieve_hash").groupBy(word_index.alias("_sieve_word"))
    bloom_filter_df = broadcast(
        hashes_by_word.agg(bit_or(bit_mask).alias("_sieve_bits"))
    )
    hashed_df = rows.withColumn("_sieve_hash", xxhash64(*key))
    joined_df = hashed_df.join(
        bloom_filter_df, word_index == col("_sieve_word"), "left"
    )
    is_candidate = coalesce("_sieve_bits", lit(0)).bitwiseAND(bit_mask) == bit_mask
    temp_columns = ("_sieve_hash", "_sieve_word", "_sieve_bits")
    return joined_df.filter(is_candidate).drop(*temp_columns), joined_df.filter(
        ~is_candidate
    ).drop(*temp_columns)
