"""K-means clustering for points in the unit cube, using few passes over the data.

A single randomly initialised run often converges to a poor local optimum, and each iteration costs
a full scan. Spark therefore pre-aggregates the points on a coarse grid of fixed size. The best of
many cheap runs on that grid provides the initial centroids, which Spark refines on the full data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
)

# Cells per dimension. Shares that sum to 1 over four dimensions occupy fewer than 5,000 cells.
GRID = 18
RESTARTS = 16

# Convergence threshold: stop once at most this fraction of points would change cluster.
TOLERANCE = 0.002
MAX_ITERATIONS = 200


def cluster(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit k-means and return an expression for each point's zero-based cluster id.

    Equal points get the same id. All `k` clusters are used given at least `k` distinct points.
    """
    prev_centroids = None
    centroids = _init_centroids(points, features, k)
    if not len(centroids):
        return lit(0)
    for _ in range(MAX_ITERATIONS):
        means, reassigned_fraction = _update_centroids(
            points, features, centroids, prev_centroids
        )
        if reassigned_fraction <= TOLERANCE:
            return _nearest_centroid(features, prev_centroids)["cluster"]
        prev_centroids, centroids = centroids, means
        if (
            len(means) < k
            and (split_centroids := _split_cluster(points, features, means)) is not None
        ):
            prev_centroids, centroids = None, split_centroids
    raise RuntimeError(f"the clusters have not settled after {MAX_ITERATIONS} passes")


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` id."""

    def squared_distance(centroid: np.ndarray) -> Column:
        deltas = [
            col(name) - float(value)
            for name, value in zip(features, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _update_centroids(
    points: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None,
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of points reassigned since `prev_centroids`."""
    prev_cluster = (
        lit(-1)
        if prev_centroids is None
        else _nearest_centroid(features, prev_centroids)["cluster"]
    )
    assigned = points.withColumns(
        {
            "cluster": _nearest_centroid(features, centroids)["cluster"],
            "before": prev_cluster,
        }
    )
    cluster_stats = assigned.groupBy("cluster").agg(
        count("*").alias("size"),
        count_if(col("before") != col("cluster")).alias("moved"),
        array(*[avg(name) for name in features]).alias("mean"),
    )
    _, sizes, reassigned_counts, means = zip(
        *sorted(cluster_stats.collect()), strict=True
    )
    return np.array(means), sum(reassigned_counts) / sum(sizes)


def _split_cluster(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> np.ndarray | None:
    """Replace one centroid with two distinct points from its cluster.

    Returns the new centroids, or None if no cluster has two distinct points.
    """
    point = array(*features)
    extremes = points.groupBy(
        _nearest_centroid(features, centroids)["cluster"].alias("cluster")
    ).agg(F.min(point).alias("low"), F.max(point).alias("high"))
    to_split = min(extremes.filter(col("low") != col("high")).collect(), default=None)
    if to_split is None:
        return None
    return np.vstack(
        [np.delete(centroids, to_split.cluster, axis=0), to_split.low, to_split.high]
    )


def _init_centroids(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    cells = points.groupBy(*[floor(col(name) * GRID) for name in features]).agg(
        array(*[avg(name) for name in features]).alias("mean"), count("*").alias("size")
    )
    cells = sorted(cells.collect())
    means = np.array([c.mean for c in cells])
    sizes = np.array([c.size for c in cells], float)
    if len(cells) <= k:
        return means
    rng = np.random.default_rng(0)
    runs = [_run_weighted_kmeans(means, sizes, k, rng) for _ in range(RESTARTS)]
    return np.array(sorted(min(runs, key=lambda run: run[0])[1].tolist(), reverse=True))


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centroids of one k-means++ run (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    for _ in range(k):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centroids)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        centroids = [
            np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
            for label in np.unique(labels)
        ]
    return cost, np.array(centroids)
