"""Connected components by iterative contraction, for graphs of any size and diameter.

Each task contracts a bounded chunk of edges into star graphs. The centres of stars that share a
node are linked to form the next, smaller graph. Centres are chosen by a hash that is reseeded
every iteration, so even a long chain shrinks by a constant factor each time; see Bögeholz, Brand
and Todor, "In-database connected component analysis" (2020).
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ludomart.operators import contraction
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_lookup
from ludomart.runtime.scratch import materialize, materialized


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = 500_000
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the component's representative node.

    The input is evaluated once. No task holds more than `edges_per_chunk` edges, and iteration
    stops when the remaining graph fits in one chunk. Only the result is kept in scratch storage.
    """
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(materialized(df, label))

        level_mappings = []
        for level in count():
            edges_df = materialize_temp(edges_df.toDF("a", "b"), "edges")
            if edges_df.count() <= edges_per_chunk:
                roots_df = _contract_edges(
                    edges_df.coalesce(1), level, edges_per_chunk
                ).toDF("node", "root")
                break
            # Range partitioning co-locates similar names but still splits a high-degree node's edges.
            partitioned_df = edges_df.repartitionByRange("a", "b").sortWithinPartitions(
                "a", "b"
            )
            stars_df = materialize_temp(
                _contract_edges(partitioned_df, level, edges_per_chunk), "stars"
            )
            centres_df = aggregate_by(
                stars_df, ["node"], root=F.min("centre"), last=F.max("centre")
            )
            centres_df = materialize_temp(centres_df, "centres")
            level_mappings.append(centres_df.drop("last"))
            shared_nodes_df = centres_df.filter(col("root") != col("last"))
            links_df = stars_df.join(shared_nodes_df, "node").filter(
                col("centre") != col("root")
            )
            edges_df = links_df.select("centre", "root").distinct()

        for mapping_df in reversed(level_mappings):
            root_lookup_df = roots_df.toDF("root", "final")
            resolved_df = enrich_with_lookup(
                mapping_df, root_lookup_df, "root", {"final": col("root")}
            )
            roots_df = resolved_df.select("node", col("final").alias("root"))
        return materialize(roots_df, "components")


def _contract_edges(edges_df: DataFrame, level: int, edges_per_chunk: int) -> DataFrame:
    hashed_df = edges_df.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(level), endpoint) for endpoint in "ab"}
    )
    dtype = dict(edges_df.dtypes)["a"]
    return hashed_df.mapInArrow(
        contraction.make_contraction_task(edges_per_chunk),
        f"node {dtype}, centre {dtype}",
    )
