import math

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm.cross_polytope import CrossPolytopeHash, hadamard
from ludomart.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpora import min_id_per_component, with_clashing_columns
from tests.support import assert_rows_equal, to_row_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def table(spark, rows):
    records = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(records))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == matrix


@pytest.mark.parametrize("dimensions", [10, 64, 300])
def test_collision_rate_is_high_at_threshold_and_low_for_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeHash()
    vectors = unit(rng.normal(size=(600, dimensions)))
    codes = lsh.codes(vectors)

    def collision_rate(cosine, probes=None):
        a = codes[..., :probes]
        b = lsh.codes(make_vectors_at_cosine(rng, vectors, cosine))[..., :probes]
        return ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean()

    assert collision_rate(0.93) >= 0.97 > 0.9 > collision_rate(0.93, probes=1)
    assert collision_rate(0.2) <= 0.01
    assert (lsh.codes(vectors[5:6]) == codes[5]).all()


@pytest.mark.parametrize("tile_size", [16, 512])
def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    centre = unit(rng.normal(size=(1, 32)))
    isolated = unit(rng.normal(size=(60, 32)))
    nearby_centre = make_vectors_at_cosine(rng, centre, 0.94)
    clusters = [(centre, 0.997, 150), (nearby_centre, 0.997, 90), (centre, 0.95, 30)]
    vectors = np.concatenate(
        [
            *[
                make_vectors_at_cosine(rng, centroid.repeat(size, 0), cosine)
                for centroid, cosine, size in clusters
            ],
            isolated,
            make_vectors_at_cosine(rng, isolated[:20], 0.9301),
            make_vectors_at_cosine(rng, isolated[20:40], 0.9299),
        ]
    )
    vectors = np.concatenate([vectors, vectors[[0, 0, 0, 250, 270]], 2 * vectors[:2]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 10 // 9

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = min_id_per_component(ids, np.argwhere(adjacency).tolist())
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components)
    df = table(spark, zip(ids, vectors.tolist(), labels.tolist()))
    actual = find_near_duplicate_vectors(
        df, 0.93, CrossPolytopeHash(20, 2, 5), tile_size
    )
    assert_rows_equal(actual, [(*row, row[0] == row[2]) for row in expected])


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0, 2.0, 0.0], 1)]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [(5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [1e200, 2e200], 1)]
    matched = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]
    assert_rows_equal(
        to_row_tuples(find_near_duplicate_vectors(table(spark, rows))),
        unmatched + matched,
    )
