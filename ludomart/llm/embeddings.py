"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Candidate pairs are never materialized as rows. Identical vectors are deduplicated first. Each task
emits per-vector link counts and a spanning forest of its links, and a pair that collides in
several buckets is counted only in the first. Dense clusters skip pairwise comparison entirely: by
the triangle inequality, vectors within half the threshold angle of a centroid form a clique.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from ludomart.llm import buckets
from ludomart.llm.buckets import NO_CLIQUE, Tile, matching_pairs
from ludomart.llm.cross_polytope import CrossPolytopeHash
from ludomart.llm.runs import to_list_array, flatten_lists, run_indices, reduce_runs
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.contraction import label_components
from ludomart.operators.joins import enrich_with_lookup, enrich_with_aggregates
from ludomart.operators.ranking import top_k
from ludomart.runtime.scratch import materialize

# Only the largest hot buckets get a clique. The rest use tiled comparison, with the same result.
MAX_CLIQUES = 256


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    lsh: CrossPolytopeHash = CrossPolytopeHash(),
    tile_size: int = 512,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of direct links), `component_id`
    (smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Only vectors with the same label and dimension are compared. Vectors that are null, zero or
    unlabelled, or that contain a null or non-finite element, get no links. Duplicate rows link to
    each other and share the same `kept` value. Null ids sort last. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not -1 < threshold <= 1:
        raise ValueError("the threshold is a cosine")
    point = struct(col("label").alias("label"), col("embedding").alias("vector"))
    points = vectors.select("vec_id", when(_is_valid_vector(), point).alias("point"))
    valid = points.filter(isnotnull("point"))
    invalid = points.filter(isnull("point"))

    deduplicated = aggregate_by(
        valid, ["point"], first=F.min("vec_id"), copies=count("*")
    )
    node_cols = {"node": monotonically_increasing_id(), "codes": _hash_codes(lsh)}
    nodes = materialize(deduplicated.withColumns(node_cols), "distinct-vectors")
    nodes = _with_cliques(nodes, threshold, tile_size)

    links = _links(nodes, threshold, lsh, tile_size).unionByName(_clique_links(nodes))
    links = materialize(links, "vector-links")
    degrees = aggregate_by(links, ["node"], links=F.sum("links"))
    forest = links.filter(col("node") != col("centre")).select("node", "centre")
    groups = buckets.with_component_min(nodes, forest)
    groups = enrich_with_lookup(groups, degrees, "node", {"links": lit(0)}).withColumns(
        {
            "n_links": col("links") + col("copies") - 1,
            "component_id": col("group_first"),
        }
    )

    defaults = {"n_links": lit(0).cast("bigint"), "component_id": col("vec_id")}
    linked = enrich_with_aggregates(
        valid, groups, "point", dict.fromkeys(defaults), size="copies"
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return linked.unionByName(invalid.withColumns(defaults)).select(
        "vec_id", *defaults, is_canonical
    )


def _is_valid_vector() -> Column:
    """Check that the row has a label and a finite, nonzero embedding with no null elements.

    Spark sorts NaN above infinity, so the min and max are enough to detect non-finite elements.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _hash_codes(lsh: CrossPolytopeHash) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = _UnitVectors(vectors).codes(np.arange(len(vectors)), lsh)
        return to_list_array(
            codes.ravel(), np.arange(len(codes) + 1) * lsh.tables * lsh.probes
        )

    return arrow_udf(hash_vectors, "array<bigint>")("point.vector")


def _blocking_key() -> Column:
    return struct("point.label", size("point.vector").alias("length"))


def _with_cliques(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add a `clique` id to vectors near a hot bucket's centroid, and `NO_CLIQUE` to the rest."""
    bucketed = nodes.withColumns({"space": _blocking_key(), "home": col("codes")[0]})
    hot_buckets = (
        bucketed.groupBy("space", "home").count().filter(col("count") > tile_size)
    )
    hot_buckets = top_k(hot_buckets, [desc("count")], MAX_CLIQUES)
    clique_id = row_number().over(Window.orderBy(desc("count"), "space", "home")) - 1
    hot_buckets = materialize(
        hot_buckets.withColumn("clique", clique_id), "crowded-buckets"
    )
    if hot_buckets.isEmpty():
        return nodes.withColumn("clique", lit(NO_CLIQUE))

    members = bucketed.join(broadcast(hot_buckets), ["space", "home"])
    elements = members.select("clique", posexplode("point.vector"))
    means = aggregate_by(elements, ["clique", "pos"], mean=avg("col"))
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    centroid_table = (
        aggregate_by(means, ["clique"], centre=centroid).toArrow().sort_by("clique")
    )
    centroids = _UnitVectors(centroid_table["centre"].combine_chunks())
    # Stay just inside half the threshold angle so rounding cannot link a pair below the threshold.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-12

    def assign_cliques(vectors: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        unit_vectors, (candidates, offsets) = _UnitVectors(vectors), flatten_lists(
            candidate_lists
        )
        candidates = candidates.to_numpy()
        row_ids = run_indices(offsets)
        cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
        for clique in np.unique(candidates)[::-1]:
            rows = row_ids[candidates == clique]
            cosines = (
                unit_vectors.gathered(rows)
                @ centroids.matrix(slice(clique, clique + 1))[0]
            )
            cliques[rows[cosines >= min_cosine]] = clique
        return pa.array(cliques)

    block_cliques = aggregate_by(hot_buckets, ["space"], choices=collect_list("clique"))
    clique = arrow_udf(assign_cliques, "int")("point.vector", "choices").alias("clique")
    with_candidates = bucketed.join(broadcast(block_cliques), "space", "left")
    return materialize(with_candidates.select(*nodes.columns, clique), "cliques")


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(col("clique") != NO_CLIQUE)
    cliques = aggregate_by(
        members, ["clique"], centre=F.min("node"), all=F.sum("copies")
    )
    linked = members.join(broadcast(cliques), "clique")
    return linked.select("node", "centre", (col("all") - col("copies")).alias("links"))


def _links(
    nodes: DataFrame, threshold: float, lsh: CrossPolytopeHash, tile_size: int
) -> DataFrame:
    """Return partial `links` counts per `node`, each with a local component root, `centre`."""

    def compare_batch(
        batch: pa.RecordBatch, tiles: list[Tile]
    ) -> Iterator[pa.RecordBatch]:
        unit_vectors = _UnitVectors(batch["vector"])
        node, copies, code = (
            batch[name].to_numpy() for name in ("node", "copies", "code")
        )

        def is_similar(stored: slice, probing: slice) -> np.ndarray:
            cosines = unit_vectors.matrix(stored) @ unit_vectors.matrix(probing).T
            return (cosines >= threshold) & (node[stored, None] != node[probing])

        for stored, probing in matching_pairs(tiles, is_similar):
            pairs = np.array([stored, probing])
            node_ids, first_indices, edges, _ = np.unique_all(node[pairs])
            rows = pairs.ravel()[first_indices]
            a, b = edges[
                :,
                _is_first_collision(
                    *edges, code[stored], unit_vectors.codes(rows, lsh)
                ),
            ]
            degrees = np.bincount(
                np.append(a, b), copies[rows][np.append(b, a)], len(node_ids)
            )
            roots = node_ids[label_components(a, b, len(node_ids))]
            columns = {
                "node": node_ids,
                "centre": roots,
                "links": degrees.astype(np.int64),
            }
            yield pa.record_batch(columns).filter(degrees > 0)

    probes = nodes.select("*", posexplode("codes").alias("place", "code")).select(
        "node",
        struct("code", _blocking_key().alias("space")).alias("bucket"),
        (col("place") % lsh.probes == 0).alias("is_stored"),
        "clique",
    )
    tiled = buckets.assign_tiles(probes, tile_size).withColumn(
        "code", col("bucket.code")
    )
    joined = tiled.join(nodes.select("node", "copies", "point.vector"), "node")
    return buckets.compare_tiles(
        joined, compare_batch, "node bigint, centre bigint, links bigint"
    )


def _is_first_collision(
    stored: np.ndarray, probing: np.ndarray, bucket_codes: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Check whether this is each pair's first collision across the hash tables.

    If a pair collides both ways in one table, only the one with the lower node stored counts.
    """
    is_first = np.zeros(len(stored), bool)
    pending = np.arange(len(stored))
    for table in np.moveaxis(codes, 1, 0):
        a, b = stored[pending], probing[pending]
        forward_match = (table[b] == table[a, :1]).any(axis=1)
        reverse_match = (table[a] == table[b, :1]).any(axis=1)
        is_first[pending] = (table[a, 0] == bucket_codes[pending]) & (
            (a < b) | ~reverse_match
        )
        pending = pending[~(forward_match | reverse_match)]
    return is_first


class _UnitVectors:
    """A column of L2-normalized float64 vectors, which may differ in dimension."""

    def __init__(self, vectors: pa.Array):
        values, self._bounds = flatten_lists(vectors)
        values = values.to_numpy().astype(np.float64)
        row_ids = run_indices(self._bounds)
        values /= reduce_runs(np.maximum, np.abs(values), self._bounds)[row_ids]
        self._values = (
            values / np.sqrt(reduce_runs(np.add, values**2, self._bounds))[row_ids]
        )

    def matrix(self, rows: slice) -> np.ndarray:
        """Return a contiguous slice of vectors as a matrix. Their dimensions must match."""
        values = self._values[self._bounds[rows.start] : self._bounds[rows.stop]]
        return values.reshape(rows.stop - rows.start, -1)

    def gathered(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors at the given indices as a matrix. Their dimensions must match."""
        dim = self._bounds[rows[0] + 1] - self._bounds[rows[0]]
        return self._values[self._bounds[rows, None] + np.arange(dim)]

    def codes(self, rows: np.ndarray, lsh: CrossPolytopeHash) -> np.ndarray:
        """Return the LSH bucket codes of the given rows, with shape (rows, tables, probes)."""
        codes = np.empty((len(rows), lsh.tables, lsh.probes), np.int64)
        dims = np.diff(self._bounds)[rows]
        for dim in np.unique(dims):
            codes[dims == dim] = lsh.codes(self.gathered(rows[dims == dim]))
        return codes
