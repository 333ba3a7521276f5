import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from ludomart.llm import buckets, simhash
from tests.llm.corpora import (
    documents,
    generate_text,
    min_id_per_component,
    split_words,
)
from tests.support import assert_rows_equal, to_row_tuples


def reference_simhash(text, width=3):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + width]).encode() for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_row_groups_match_brute_force(odd_docs, odd_rows):
    ids = [row[0] for row in odd_rows]
    fingerprints = [reference_simhash(row[1]) for row in odd_rows]
    components = min_id_per_component(ids, find_pairs_within_distance(fingerprints, 2))
    expected = zip(
        ids, [f"{fingerprint:016x}" for fingerprint in fingerprints], components
    )
    assert_rows_equal(simhash.find_near_duplicate_groups(odd_docs), expected)

    deduped = simhash.drop_near_duplicates(odd_docs).toArrow()
    groups = set(
        min_id_per_component(
            list(range(len(ids))), find_pairs_within_distance(fingerprints, 2)
        )
    )
    assert deduped.column_names == odd_docs.columns
    assert_rows_equal(
        to_row_tuples(deduped, ["doc_id"]), [(components[row],) for row in groups]
    )


def test_a_small_edit_of_a_long_text_is_a_near_duplicate(spark):
    rng = random.Random(0)
    text = generate_text(rng, 3000)
    docs = documents(
        spark, [(1, f"{text} and more"), (2, text), (3, generate_text(rng, 3000))]
    )
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=5, max_distance=3
    ).toArrow()
    assert_rows_equal(
        to_row_tuples(groups, ["doc_id", "component_id"]), [(1, 1), (2, 1), (3, 3)]
    )
    assert f"{reference_simhash(text, 5):016x}" in groups["fingerprint"].to_pylist()


@pytest.mark.parametrize(
    ("distance", "segments"), [(2, 2), (3, 2), (2, 4), (4, 3), (1, 1)]
)
def test_skewed_buckets_preserve_connected_components(spark, distance, segments):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for bits in (range(64), range(32, 64)):
            flips = [rng.sample(bits, rng.randint(0, distance + 4)) for _ in range(70)]
            fingerprints |= {
                centre ^ sum(1 << bit for bit in flipped) for flipped in flips
            }
    fingerprints, ids = sorted(fingerprints), list(range(len(fingerprints)))
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    nodes = spark.createDataFrame(pa.table({"node": signed, "first": ids}))

    edges = simhash.spanning_links(nodes, distance, segments, tile_size=8)
    groups = buckets.with_component_min(nodes, edges).select("first", "group_first")
    assert_rows_equal(
        groups,
        enumerate(
            min_id_per_component(
                ids, find_pairs_within_distance(fingerprints, distance)
            )
        ),
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    constant_cols = {
        "bucket": lit(0),
        "is_stored": lit(True),
        "clique": lit(buckets.NO_CLIQUE),
    }
    tiled = buckets.assign_tiles(
        spark.range(600).toDF("node").withColumns(constant_cols), 50
    )
    tile_sizes = to_row_tuples(
        tiled.groupBy("tile").pivot("is_stored", [True, False]).count().drop("tile")
    )
    assert max(map(max, tile_sizes)) < 100
    assert sum(stored * probing for stored, probing in tile_sizes) == 600 * 600
