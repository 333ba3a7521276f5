"""Compare nodes that share a hash bucket, and group the matches into connected components.

Each node is stored in some buckets and probes those plus a few more. Large buckets are split into
tiles of bounded size, each pairing a subset of the stored nodes with a subset of the probes.
Tiles are distributed across tasks and together cover the bucket, so no candidates are dropped,
and candidate pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from ludomart.llm.runs import reduce_runs, rebatch_by_run
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.components import connected_components
from ludomart.operators.joins import enrich_with_lookup, enrich_with_aggregates
from ludomart.runtime.scratch import materialize

# Row slices of a batch for one tile: (stored nodes, probes).
Tile = tuple[slice, slice]

NO_CLIQUE = -1

_ROWS_PER_BATCH = 1 << 13
_PAIRS_PER_BATCH = 1 << 18


def assign_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Return `node`, `bucket`, `tile` and `is_stored`, with about `tile_size` rows per tile side.

    `probes` has one row per `node` and probed `bucket`, with `is_stored` set if the node is also
    stored there. Nodes in the same `clique` are known to be connected and are not compared.
    Buckets with no candidate pairs produce no rows.
    """

    def num_parts(row_count: Column) -> Column:
        return ceil(row_count / tile_size).cast("int")

    counts = {"stored": count_if("is_stored"), "probing": count("*")}
    part_counts = struct(*[num_parts(col(side)).alias(side) for side in counts])
    buckets = aggregate_by(
        aggregate_by(probes, ["bucket", "clique"], **counts),
        ["bucket"],
        parts=map_from_entries(collect_list(struct("clique", part_counts))),
        has_pairs=(F.sum("stored") > 0) & (F.sum("probing") > 1),
    )
    buckets = materialize(buckets.filter("has_pairs").drop("has_pairs"), "buckets")

    def num_parts_for_side(parts: Column, is_stored: Column) -> Column:
        return when(is_stored, parts["stored"]).otherwise(parts["probing"])

    stored = col("is_stored")
    clique = col("clique")
    sides = explode(array_distinct(array(stored, lit(False))))
    own_part = pmod(F.hash("node"), num_parts_for_side(col("parts")[clique], stored))
    assignments = (
        probes.join(buckets, "bucket")
        .withColumn("is_stored", sides)
        .select("*", own_part.alias("part"), explode("parts").alias("other", "others"))
        .withColumn("others", num_parts_for_side(col("others"), ~stored))
        .filter(
            ((clique != col("other")) | (clique == NO_CLIQUE)) & (col("others") > 0)
        )
        .withColumn("other_part", explode(sequence(lit(0), col("others") - 1)))
    )
    own_keys = ["clique", "part"]
    other_keys = ["other", "other_part"]
    tile = when(stored, array(*own_keys, *other_keys)).otherwise(
        array(*other_keys, *own_keys)
    )
    return assignments.select("node", "bucket", tile.alias("tile"), "is_stored")


def compare_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.RecordBatch, list[Tile]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles. `tiled` may have additional columns."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_run(batches, _ROWS_PER_BATCH):
            is_stored = batch["is_stored"].cast(pa.int64()).to_numpy()
            probe_starts = offsets[:-1] + reduce_runs(np.add, is_stored, offsets)
            tile_bounds = zip(
                offsets[:-1].tolist(), probe_starts.tolist(), offsets[1:].tolist()
            )
            yield from compare(
                batch,
                [
                    (slice(start, mid), slice(mid, end))
                    for start, mid, end in tile_bounds
                ],
            )

    tile_window = Window.partitionBy("bucket", "tile").orderBy(desc("is_stored"))
    numbered = tiled.withColumn("position", row_number().over(tile_window) - 1)
    return numbered.drop("bucket", "tile").mapInArrow(compare_partition, schema)


def matching_pairs(
    tiles: Iterable[Tile], match_fn: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (stored, probe) row indices of matches in the tiles, in bounded-size batches."""
    pairs, pair_count = [], 0
    for stored, probing in tiles:
        pairs.append(
            np.argwhere(match_fn(stored, probing)) + (stored.start, probing.start)
        )
        pair_count += len(pairs[-1])
        if pair_count >= _PAIRS_PER_BATCH:
            yield tuple(np.concatenate(pairs).T)
            pairs, pair_count = [], 0
    if pair_count:
        yield tuple(np.concatenate(pairs).T)


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_first`, the minimum `first` in each node's connected component."""
    connected = nodes.select("node", "first").join(connected_components(edges), "node")
    connected = materialize(connected, "linked-nodes")
    components = aggregate_by(
        connected, ["root"], group_first=F.min("first"), members=count("*")
    )
    min_by_node = enrich_with_aggregates(
        connected, components, "root", {"group_first": None}, size="members"
    )
    return enrich_with_lookup(nodes, min_by_node, "node", {"group_first": col("first")})
