"""Executor-side tokenization and corpus-wide word counts."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, octet_length, when

from ludomart.llm.runs import (
    offsets_from_sizes,
    flatten_lists,
    flatten_bytes,
    release_memory,
    slice_by_size,
)
from ludomart.operators.aggregates import aggregate_by

# Bytes of text a task processes at a time. A single longer text is processed whole.
TEXT_CHUNK_BYTES = 3 << 20

# Longer words are never broadcast, which also caps the byte size of the frequent word list.
MAX_FREQUENT_WORD_BYTES = 64

# Rarer words are cheaper to shuffle than to broadcast.
MIN_FREQUENT_WORD_COUNT = 8

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LEVELS_PER_DOUBLING = 16


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return flatten_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def distinct(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `words`, returning the distinct values and each word's index into them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in a large `vocabulary` of distinct words, or -1 if absent.

    The hash table is built from `words`, which has far fewer distinct values than the vocabulary.
    """
    words, inverse_indices = distinct(words)
    match_indices = pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()
    vocab_indices = np.full(len(words) + 1, -1, np.int32)
    vocab_indices[match_indices] = np.arange(len(vocabulary))
    return vocab_indices[inverse_indices]


def padded_characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and per-word offsets."""
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    utf32_bytes = flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(padded).to_numpy()
    return np.frombuffer(utf32_bytes, "<u4").astype(np.uint64), offsets_from_sizes(
        lengths
    )


def extend_hashes(hashes: np.ndarray | int, characters: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one more character. An empty sequence hashes to 0."""
    mixed = (hashes + characters + 1) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice a task's record batches into chunks of about `chunk_bytes` of `text`."""
    return (
        batch[span]
        for batch in batches
        for span in _text_slices(batch["text"], chunk_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, about `chunk_bytes` at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span]) for span in _text_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)("text")


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each distinct `word` that `tokenize` extracts from the texts, with its `count`.

    Counts are aggregated map-side, so each word is shuffled once per task regardless of frequency.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, counts = tokenize(chunk["text"]).value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    partial_counts = (
        docs.select("text")
        .toDF("text")
        .mapInArrow(count_partition, "word string, count bigint")
    )
    return aggregate_by(partial_counts, ["word"], count=F.sum("count"))


def split_by_frequency(
    counts: DataFrame, limit: int
) -> tuple[pa.RecordBatch, DataFrame]:
    """Split word counts into at most `limit` rows to broadcast, most frequent first, and the rest.

    The cutoff comes from a histogram of at most 1,024 buckets, which avoids a global sort and keeps
    tied words on the same side of the split. Long or rare words are never broadcast.
    """
    is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    is_eligible = is_short & (col("count") >= MIN_FREQUENT_WORD_COUNT)
    bucket = when(is_eligible, floor(log2("count") * _LEVELS_PER_DOUBLING)).otherwise(0)
    cumulative_words, cutoff_bucket = 0, 0
    for bucket_id, num_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            cutoff_bucket = bucket_id
            break
    table = counts.filter(bucket > cutoff_bucket).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    frequent = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    return frequent, counts.filter(bucket <= cutoff_bucket)


def _text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    yield from slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )
    release_memory()
