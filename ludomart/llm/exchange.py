"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each unit (a word or a group of words) moves to the class that increases the likelihood most
(Kneser and Ney, 1993; Martin, Liermann and Ney, 1998). Tasks evaluate moves in parallel against
the same class counts. Only a subset of the units may move in each step, which prevents
oscillation (Uszkoreit and Brants, 2008).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ludomart.llm.runs import flatten_lists, run_indices
from ludomart.operators.aggregates import aggregate_by
from ludomart.runtime.scratch import materialized

# The unit that marks the start and end of every text. It has its own reserved class.
BOUNDARY = 0

_STEPS_PER_SWEEP = 2


def exchange_classes(
    bigrams: DataFrame, n_units: int, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return each unit's class, learned from bigram counts (`left`, `right`, `count`).

    Each unit can move once per sweep, and keeps its current class on ties. If a step's moves
    together fail to improve the likelihood, the better half is retried, so the likelihood never
    decreases. The result does not depend on partitioning. A task holds a unit's adjacency list in
    memory, which has at most `2 * n_units` entries.
    """
    labels = 1 + np.arange(n_units) % (n_classes - 1)
    labels[BOUNDARY] = BOUNDARY
    with materialized(_neighbour_lists(bigrams, n_units), "neighbours") as adjacency:
        transitions = _class_bigrams(adjacency, labels, n_classes)
        for sweep in range(max_sweeps):
            previous, unit_step = labels, pmod(
                xxhash64("unit", lit(sweep)), _STEPS_PER_SWEEP
            )
            for step in range(_STEPS_PER_SWEEP):
                moves = _best_moves(
                    adjacency.filter(unit_step == step), labels, transitions
                )
                while len(moves):
                    new_labels = labels.copy()
                    new_labels[moves["unit"].to_numpy()] = moves["target"].to_numpy()
                    new_transitions = _class_bigrams(adjacency, new_labels, n_classes)
                    if log_likelihood(new_transitions) > log_likelihood(transitions):
                        labels, transitions = new_labels, new_transitions
                        break
                    moves = moves[: len(moves) // 2]
            if labels is previous:
                break
    return labels


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def move_gains(
    transitions: np.ndarray,
    current: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    loops: float,
) -> np.ndarray:
    """Return the `log_likelihood` gain of moving a unit from its `current` class to each class.

    `outgoing` and `incoming` count the unit's successors and predecessors by class. Both exclude
    self-loops (the unit following itself), which are counted in `loops`.
    """
    rest = transitions.copy()
    rest[current] -= outgoing
    rest[:, current] -= incoming
    rest[current, current] -= loops
    sizes = transitions.sum(axis=1)
    sizes[current] -= outgoing.sum() + loops

    baseline = _x_log_x(rest)
    deltas = (_x_log_x(rest + outgoing) - baseline) + (
        _x_log_x(rest.T + incoming) - baseline.T
    )
    diagonal_deltas = (
        _x_log_x(rest.diagonal() + outgoing + incoming + loops) - baseline.diagonal()
    )
    np.fill_diagonal(deltas, diagonal_deltas)
    gains = deltas.sum(axis=1) - 2 * (
        _x_log_x(sizes + outgoing.sum() + loops) - _x_log_x(sizes)
    )
    return gains - gains[current]


def _neighbour_lists(bigrams: DataFrame, n_units: int) -> DataFrame:
    """Build one adjacency list per unit. Predecessor ids are offset by `n_units`."""
    edges = array(
        struct(col("left").alias("unit"), col("right").alias("neighbour")),
        struct(col("right").alias("unit"), (col("left") + n_units).alias("neighbour")),
    )
    neighbours = collect_list(struct("neighbour", "count"))
    adjacency = aggregate_by(
        bigrams.select(inline(edges), "count"), ["unit"], all=neighbours
    )
    return adjacency.select("unit", "all.neighbour", "all.count")


def _contexts(
    batches: Iterable[pa.RecordBatch], labels: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's units with their `outgoing`, `incoming` and `loops` for `move_gains`."""
    bin_lookup = np.concatenate([labels, labels + n_classes])
    n_bins = 2 * n_classes + 1
    for batch in batches:
        units = batch["unit"].to_numpy()
        neighbours, offsets = flatten_lists(batch["neighbour"])
        neighbours = neighbours.to_numpy()
        row = run_indices(offsets)
        bins = np.where(
            neighbours % len(labels) == units[row], n_bins - 1, bin_lookup[neighbours]
        )
        counts = batch["count"].flatten().to_numpy()
        sums = np.bincount(row * n_bins + bins, counts, len(units) * n_bins).reshape(
            -1, n_bins
        )
        yield units, sums[:, :n_classes], sums[:, n_classes:-1], sums[:, -1] / 2


def _class_bigrams(
    adjacency: DataFrame, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_classes, n_classes))
        for units, outgoing, _, loops in _contexts(batches, labels, n_classes):
            np.add.at(counts, labels[units], outgoing)
            np.add.at(counts, (labels[units], labels[units]), loops)
        yield pa.record_batch({"counts": pa.array([counts.ravel()])})

    # Safe to collect: each task emits one matrix, and the small adjacency table needs few tasks.
    parts = (
        adjacency.mapInArrow(count, "counts array<double>")
        .toArrow()["counts"]
        .combine_chunks()
    )
    return parts.flatten().to_numpy().reshape(-1, n_classes, n_classes).sum(axis=0)


def _best_moves(
    adjacency: DataFrame, labels: np.ndarray, transitions: np.ndarray
) -> pa.Table:
    """Return each unit's best improving move, if any, sorted by descending gain."""
    # Treat gains within the floating-point error of the sums as ties.
    min_gain = 1e-13 * _x_log_x(transitions.sum())

    def propose_moves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, *context in _contexts(batches, labels, len(transitions)):
            rows = zip(labels[units], *context)
            gains = np.array([move_gains(transitions, *row) for row in rows])
            gains[:, BOUNDARY] = -np.inf
            best = {
                "unit": units,
                "target": gains.argmax(axis=1),
                "gain": gains.max(axis=1),
            }
            yield pa.record_batch(best).filter(best["gain"] > min_gain)

    movable = adjacency.filter(col("unit") != BOUNDARY)
    moves = movable.mapInArrow(
        propose_moves, "unit int, target bigint, gain double"
    ).toArrow()
    return moves.sort_by([("gain", "descending"), ("unit", "ascending")])


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
