"""Executor-side step of connected components: contract bounded edge chunks into star graphs."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_contraction_task(
    edges_per_chunk: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function that maps each `node` in a chunk to its `centre`.

    The centre is the node with the lowest hash in the same component of that chunk. Input edges
    have the endpoints `a` and `b` and their hashes `a_draw` and `b_draw`.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            table = pa.table(batch)
            buffer = table if buffer is None else pa.concat_tables([buffer, table])
            while buffer.num_rows >= edges_per_chunk:
                yield _contract_to_stars(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer is not None and buffer.num_rows:
            yield _contract_to_stars(buffer)

    return contract_partition


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the lowest node index in its component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    hashes = pa.chunked_array(edges["a_draw"].chunks + edges["b_draw"].chunks)
    nodes = endpoints.take(pc.sort_indices(hashes)).unique()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    centres = nodes.take(label_components(src, dst, len(nodes)))
    return pa.record_batch({"node": nodes, "centre": centres})
