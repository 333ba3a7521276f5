import numpy as np
import pytest

from ludomart.jobs import models
from ludomart.models.segments import SHARE_COLUMNS, cluster_by_regional_share
from ludomart.schema import LISTING_KEY, REGIONAL_SALES
from tests.support import assert_rows_equal, to_row_tuples, run_named_query


def squared_distances_to_means(segments):
    """Return each listing's squared distance to the assigned, nearest and global centroids."""
    points = segments[list(SHARE_COLUMNS)].to_numpy()
    centroids = segments.groupby("segment")[list(SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_dist = distances[np.arange(len(points)), segments.segment - 1]
    return (
        assigned_dist,
        distances.min(axis=1),
        ((points - points.mean(axis=0)) ** 2).sum(axis=1),
    )


def test_clustering_converges_to_compact_segments(spark, medium):
    segments = models.regional_mix_segments(spark, medium).toPandas()
    assigned_dist, nearest_dist, global_dist = squared_distances_to_means(segments)
    assert (assigned_dist <= nearest_dist).mean() >= 0.99
    assert assigned_dist.sum() <= 0.1 * global_dist.sum()


def test_clustering_converges_on_data_without_cluster_structure(spark, awkward):
    actual = models.regional_mix_segments(spark, awkward).toArrow()
    assigned_dist, nearest_dist, _ = squared_distances_to_means(actual.to_pandas())
    assert (assigned_dist <= nearest_dist).mean() >= 0.99

    silver = to_row_tuples(
        run_named_query(awkward, "silver_build"), [*LISTING_KEY, *REGIONAL_SALES]
    )
    expected = [
        (title, code, *[(sales or 0) / total for sales in regional_sales])
        for title, code, *regional_sales in silver
        if (total := sum(filter(None, regional_sales)))
    ]
    assert_rows_equal(to_row_tuples(actual, [*LISTING_KEY, *SHARE_COLUMNS]), expected)


@pytest.mark.parametrize(
    ("splits", "segments"),
    [
        ([(100.0, 0.0)] * 2000 + [(100.0, 0.01), (100.0, 0.02), (100.0, 0.03)], 4),
        ([(0.1, 0.2), (1.0, 2.0), (0.3, 0.6), (0.7, 1.4)] * 25 + [(1.0, 0.0)], 2),
        ([(0.0, None)], 0),
    ],
    ids=[
        "four barely different splits",
        "equal splits of different sizes",
        "nothing sold",
    ],
)
def test_segment_count_matches_distinct_regional_shares(spark, splits, segments):
    sales_ddl = ", ".join(f"{name} double" for name in REGIONAL_SALES)
    schema = f"title string, platform_code string, {sales_ddl}"
    silver = spark.createDataFrame(
        [("T", "A", *split, None, None) for split in splits], schema
    )
    assignments = set(
        to_row_tuples(cluster_by_regional_share(silver), ["segment", *SHARE_COLUMNS])
    )
    assert sorted(segment for segment, *_ in assignments) == list(
        range(1, segments + 1)
    )
