"""Find chain roots by pointer jumping, in graphs where each node has at most one successor.

Each pass multiplies the path length, so the number of passes is logarithmic in the chain depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct

from ludomart.runtime.scratch import materialize

_JUMPS_PER_PASS = 5


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node, given two columns: a unique node and its successor.

    Returns `node`, `root`, `hops` and `in_loop`. A path ends at a node with no outgoing edge or
    with a self-loop; these nodes get no output row. If a path enters a cycle, its root is the
    smallest node in the cycle. `hops` is the number of edges followed to first reach the root.
    """
    edges = edges.toDF("node", "ahead").filter(col("node") != col("ahead"))
    paths, num_cyclic = _traverse_chains(edges)
    acyclic_roots = _as_roots(paths.filter(~col("goes_on")), in_loop=False)
    if not num_cyclic:
        return acyclic_roots

    # These paths now end on a cycle, and those that started on one have visited all of its nodes.
    cyclic_paths = paths.filter("goes_on")
    cycle_nodes = cyclic_paths.join(
        cyclic_paths.select(col("ahead").alias("node")), "node", "left_semi"
    )
    cycle_roots = cycle_nodes.select(col("smallest").alias("node")).distinct()
    pruned_edges = edges.join(cyclic_paths, "node", "left_semi").join(
        cycle_roots, "node", "left_anti"
    )
    paths_to_roots, _ = _traverse_chains(materialize(pruned_edges, "opened-loops"))
    zero_hop_paths = cycle_roots.select(
        "node", col("node").alias("ahead"), lit(0).alias("hops")
    )
    return acyclic_roots.union(_as_roots(paths_to_roots, True)).union(
        _as_roots(zero_hop_paths, True)
    )


def _traverse_chains(edges: DataFrame) -> tuple[DataFrame, int]:
    """Traverse from every node until each path has terminated or covered its entire cycle.

    Returns the paths and the number still active. Each path has its start `node`, the node `ahead`
    after `hops` steps, the `smallest` node visited, and whether it is still active (`goes_on`).
    """
    paths = edges.select(
        "node",
        "ahead",
        lit(1).cast("long").alias("hops"),
        col("node").alias("smallest"),
    )
    max_hops = 1
    while True:
        paths = materialize(_extend_paths(paths), "walks")
        checked_depth = max_hops * _JUMPS_PER_PASS
        max_hops = max_hops * (_JUMPS_PER_PASS + 1)
        ends_at_depth = ~col("goes_on") & (col("hops") == checked_depth)
        num_active, num_at_depth = paths.agg(
            count_if("goes_on"), count_if(ends_at_depth)
        ).first()
        # Any chain deeper than `checked_depth` has a node at exactly that depth. If there is none,
        # all active paths are in cycles, and no cycle can have more than `num_active` nodes.
        if not num_active or (not num_at_depth and max_hops >= num_active):
            return paths, num_active


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Repeatedly extend each path with the path that starts at its current endpoint."""
    next_paths = paths.select("node", struct("ahead", "hops", "smallest")).toDF(
        "ahead", "on"
    )
    for _ in range(_JUMPS_PER_PASS):
        paths = paths.join(next_paths, "ahead", "left").select(
            "node",
            coalesce("on.ahead", "ahead").alias("ahead"),
            (col("hops") + coalesce("on.hops", lit(0))).alias("hops"),
            least("smallest", "on.smallest").alias("smallest"),
            col("on").isNotNull().alias("goes_on"),
        )
    return paths


def _as_roots(paths: DataFrame, in_loop: bool) -> DataFrame:
    return paths.select(
        "node", col("ahead").alias("root"), "hops", lit(in_loop).alias("in_loop")
    )
