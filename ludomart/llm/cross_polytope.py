"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and the fast Hadamard transform, then
hashed to the nearest signed axis. Similar vectors usually hash to the same axis, and otherwise
to one of the next nearest, which are also probed.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Fixed regardless of the input dimension, so the collision probability depends only on the angle.
AXES = 64

_VERTEX_BITS = 7
_ROUNDS = 3
_CHOICES_PER_HASH = 3
_NUMBERS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` hash tables, `hashes` hashes per key and `probes` probes per table.

    Each table has `128**hashes` buckets. The defaults give over 97% recall at a cosine similarity
    of 0.93, and suit groups of up to about ten million vectors. For each further 100x increase,
    add a hash and double the tables.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.hashes <= 7 and 0 < self.tables <= 1024):
            raise ValueError("need 1 to 7 hashes and 1 to 1024 tables")
        if not 0 < self.probes <= _CHOICES_PER_HASH**self.hashes:
            raise ValueError(f"need 1 to {_CHOICES_PER_HASH**self.hashes} probes")

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe.

        The first probe is the vector's own bucket, and the rest follow in decreasing collision
        probability. A vector's codes do not depend on the other vectors in the batch.
        """
        padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (_ROUNDS, padded_dim, 1, self.tables, self.hashes)
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)
        chunk_size = max(1, _NUMBERS_PER_STEP // signs[0].size)
        chunks = [
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        ]
        return np.concatenate(
            [self._nearest_vertices(_rotate(chunk, signs)) for chunk in chunks]
        )

    def _nearest_vertices(self, rotated: np.ndarray) -> np.ndarray:
        """Return the lowest-cost codes; an axis costs its squared gap to the largest magnitude."""
        magnitudes = np.abs(rotated)
        vertices = []
        costs = []
        max_magnitude = magnitudes.max(axis=-1, keepdims=True)
        for _ in range(_CHOICES_PER_HASH):
            axis = magnitudes.argmax(axis=-1, keepdims=True)
            value = np.take_along_axis(rotated, axis, -1)
            vertices.append(2 * axis + (value < 0))
            costs.append((max_magnitude - np.abs(value)) ** 2)
            np.put_along_axis(magnitudes, axis, -1, -1)
        vertices = np.concatenate(vertices, -1)
        costs = np.concatenate(costs, -1)

        choices = np.array(
            list(product(range(_CHOICES_PER_HASH), repeat=self.hashes))
        ).T
        code, cost = np.arange(self.tables)[:, None], 0
        for hash_index, choice in enumerate(choices):
            code = code << _VERTEX_BITS | vertices[:, :, hash_index, choice]
            cost = cost + costs[:, :, hash_index, choice]
        best_probes = np.argsort(cost, axis=-1, kind="stable")[..., : self.probes]
        return np.take_along_axis(code, best_probes, -1)


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    result = values.copy()
    for level in range(len(values).bit_length() - 1):
        pairs = result.reshape(1 << level, 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the first `AXES` coordinates of each rotation, indexed by vector, table and hash."""
    rotated = np.zeros((signs.shape[1], len(vectors), 1, 1))
    rotated[: vectors.shape[1], :, 0, 0] = vectors.T
    for round_signs in signs:
        rotated = hadamard(rotated * round_signs)
    return np.ascontiguousarray(np.moveaxis(rotated[:AXES], 0, -1))
