"""Near-duplicate text detection with SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance nearly match in at least one segment. Each
fingerprint is therefore indexed by every segment and probes a small Hamming ball around each one;
candidates are then verified on the full distance (Norouzi, Punjani and Fleet, 2012). No match is
missed. Fingerprints are deduplicated first, so exact copies add no search cost.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower, lpad, struct

from ludomart.llm import buckets
from ludomart.llm.buckets import Tile, matching_pairs
from ludomart.llm.documents import select_rows_by_key, row_key
from ludomart.llm.runs import (
    to_list_array,
    offsets_from_sizes,
    run_indices,
    reduce_runs,
)
from ludomart.llm.words import apply_text_udf, split_words
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.contraction import label_components
from ludomart.operators.joins import enrich_with_aggregates
from ludomart.operators.rows import union_all
from ludomart.runtime.scratch import materialize

HASH_SEED = 42

_CHUNK_BYTES = 1 << 20
_SHINGLES_PER_STEP = 1 << 16


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`: the bits set in over half its XXH64 shingle hashes.

    Shingles are all word n-grams, including repeats, ASCII-lowercased and joined by spaces. A text
    shorter than `shingle_words` is a single shingle. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    return apply_text_udf(
        lambda texts: _fingerprints(texts, shingle_words), "bigint", _CHUNK_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint` and `component_id` for each document.

    Groups are connected components of fingerprints within Hamming distance `max_distance`.
    `component_id` is the smallest id in the group, and is null only if all its ids are null.
    Empty and null texts form one group. Duplicate rows each produce an output row, other columns
    are ignored, and empty input gives empty output.

    `num_segments` and `tile_size` only affect performance. Segments should be about
    log2(document count) bits long, so two segments suit billions of documents.
    """
    return _assign_groups(
        docs, shingle_words, max_distance, num_segments, tile_size
    ).select(
        "key.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("group_first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate group.

    See `find_near_duplicate_groups`. Ties are broken deterministically. All columns are preserved.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, num_segments, tile_size)
    return select_rows_by_key(docs, grouped.filter(col("key") == col("group_first")))


def spanning_links(
    nodes: DataFrame, max_distance: int, num_segments: int, tile_size: int
) -> DataFrame:
    """Return (`node`, `centre`) edges with the same connected components as all matching pairs."""
    if not 1 <= num_segments <= 64 or max_distance < 0:
        raise ValueError("need 1 to 64 segments and a distance that is not negative")

    def compare(batch: pa.RecordBatch, tiles: list[Tile]) -> Iterator[pa.RecordBatch]:
        fingerprints = batch["node"].to_numpy()
        bits = fingerprints.view(np.uint64)

        def is_within_distance(stored: slice, probing: slice) -> np.ndarray:
            return np.bitwise_count(bits[stored, None] ^ bits[probing]) <= max_distance

        for pair in matching_pairs(tiles, is_within_distance):
            node_ids, endpoints = np.unique_inverse(fingerprints[np.array(pair)])
            centres = node_ids[label_components(*endpoints, len(node_ids))]
            yield pa.record_batch({"node": node_ids, "centre": centres}).filter(
                node_ids != centres
            )

    probes = union_all(
        _probes(nodes, *segment)
        for segment in _segment_search_radii(max_distance, num_segments)
    )
    tiled = buckets.assign_tiles(probes, tile_size)
    return buckets.compare_tiles(tiled, compare, "node bigint, centre bigint")


def _assign_groups(docs: DataFrame, shingle_words: int, *search_args: int) -> DataFrame:
    hashed = docs.select(
        row_key().alias("key"), fingerprint(shingle_words).alias("node")
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = aggregate_by(hashed, ["node"], first=F.min("key"), copies=count("*"))
    nodes = materialize(nodes, "distinct-fingerprints")
    groups = buckets.with_component_min(nodes, spanning_links(nodes, *search_args))
    return enrich_with_aggregates(
        hashed, groups, "node", {"group_first": None}, size="copies"
    )


def _segment_search_radii(
    max_distance: int, num_segments: int
) -> Iterator[tuple[range, int]]:
    """Yield the bit range and Hamming radius of each segment to search.

    A pair outside the radius in every segment differs in more than `max_distance` bits.
    """
    radius, remainder = divmod(max_distance, num_segments)
    boundaries = [64 * i // num_segments for i in range(num_segments + 1)]
    for i, (start, stop) in enumerate(pairwise(boundaries)):
        if radius or i <= remainder:
            yield range(start, stop), radius if i <= remainder else radius - 1


def _probes(nodes: DataFrame, segment: range, radius: int) -> DataFrame:
    """Generate bucket probes within `radius` bits of each node's segment value.

    Only the larger value of a pair probes for the smaller, which halves the number of probes.
    """
    flip_masks = [
        _mask(bits)
        for size in range(radius + 1)
        for bits in combinations(segment, size)
    ]
    segment_bits = col("node").bitwiseAND(lit(_mask(segment)))
    probe_bits = segment_bits.bitwiseXOR(col("flip"))
    exploded = nodes.withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
    return exploded.filter(probe_bits <= segment_bits).select(
        "node",
        struct(probe_bits.alias("bits"), lit(segment.start).alias("segment")).alias(
            "bucket"
        ),
        (probe_bits == segment_bits).alias("is_stored"),
        lit(buckets.NO_CLIQUE).alias("clique"),
    )


def _mask(bits: range | tuple[int, ...]) -> int:
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_offsets = offsets_from_sizes(shingle_counts)
    text_indices = run_indices(shingle_offsets)
    starts = (
        np.arange(len(text_indices)) + (word_offsets - shingle_offsets)[text_indices]
    )
    widths = np.minimum(word_counts, shingle_words)[text_indices]

    bit_counts = np.zeros((64, len(texts)), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        hashes = _shingle_hashes(words, starts[batch], widths[batch])
        batch_offsets = np.clip(shingle_offsets - batch_start, 0, len(hashes))
        for bit, counts in enumerate(bit_counts):
            counts += reduce_runs(np.add, hashes >> bit & 1, batch_offsets)
    majority = np.packbits(
        2 * bit_counts.T > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(np.ascontiguousarray(majority).view("<i8").ravel())


def _shingle_hashes(
    words: pa.Array, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    offsets = offsets_from_sizes(widths)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], widths)
    shingles = pc.binary_join(
        to_list_array(words.cast(pa.binary()).take(indices), offsets), b" "
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(shingles)).view(np.int64)
