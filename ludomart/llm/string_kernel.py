"""A support vector machine (SVM) with a subsequence string kernel and Nyström landmarks.

The kernel measures similarity by shared character subsequences. A subsequence need not be
contiguous, but its weight decays with each skipped character (Lodhi et al., 2002), so "stuxpid"
stays close to "stupid". The SVM is fitted in the span of a few landmark strings (Williams and
Seeger, 2001). Their weighted sum is a single sparse subsequence vector, so the cost of scoring
a string is independent of the number of landmarks.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludomart.llm.runs import offsets_from_sizes, run_indices, slice_by_size
from ludomart.llm.words import extend_hashes, padded_characters, lookup_word_indices

_FEATURE_HASH_BITS = 40
_SKIP_BITS = 3
_CHARACTERS_PER_STEP = 1 << 15
_ROWS_PER_STEP = 256
_MAX_NEWTON_STEPS = 50


class Features(NamedTuple):
    """L2-normalised sparse vectors in COO format: string `row`, hashed `subsequence`, `weight`."""

    row: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised kernel over subsequences of `length` that skip up to `max_skips` characters.

    Each skip multiplies the weight by `decay`. Strings are space-padded to mark their boundaries.
    """

    length: int = 3
    max_skips: int = 2
    decay: float = 0.7

    def __post_init__(self):
        if self.length < 1 or not 0 <= self.max_skips < 1 << _SKIP_BITS:
            raise ValueError(
                f"need a positive length and under {1 << _SKIP_BITS} skips"
            )

    def features(self, strings: pa.Array) -> Features:
        """Compute the sparse feature vectors whose dot products give the kernel values."""
        characters, offsets = padded_characters(strings)
        row = run_indices(offsets)
        remaining = offsets[row + 1] - np.arange(len(row))
        row_bits = row.astype(np.uint64) << _FEATURE_HASH_BITS + _SKIP_BITS
        max_span = self.length + self.max_skips
        shifted = [np.roll(characters, -shift) for shift in range(max_span)]

        keys, hashes = [], {(): 0}
        for tail in combinations(range(1, max_span), self.length - 1):
            shifts = (0, *tail)
            for size in range(1, self.length + 1):
                if (prefix := shifts[:size]) not in hashes:
                    hashes[prefix] = extend_hashes(
                        hashes[prefix[:-1]], shifted[prefix[-1]]
                    )
            feature_bits = hashes[shifts] >> 64 - _FEATURE_HASH_BITS << _SKIP_BITS
            keys.append(
                (row_bits | feature_bits | shifts[-1] + 1 - self.length)[
                    remaining > shifts[-1]
                ]
            )

        # Sort so that occurrences of the same (row, subsequence) pair are adjacent.
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        pairs = keys >> _SKIP_BITS
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        decays = self.decay ** np.arange(1 << _SKIP_BITS)
        weight = np.add.reduceat(decays[keys & (1 << _SKIP_BITS) - 1], starts)
        row = pairs[starts] >> _FEATURE_HASH_BITS
        subsequence = pairs[starts] & (1 << _FEATURE_HASH_BITS) - 1
        return Features(
            row, subsequence, weight / np.sqrt(np.bincount(row, weight**2))[row]
        )

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `strings` (left) and `landmarks` (right)."""
        right = self.features(landmarks)
        right = Features(
            *(field[np.argsort(right.subsequence, kind="stable")] for field in right)
        )
        result = np.zeros((len(strings), len(landmarks)), np.float32)
        for start in range(0, len(strings), _ROWS_PER_STEP):
            block = result[start : start + _ROWS_PER_STEP]
            left = self.features(strings.slice(start, _ROWS_PER_STEP))
            first_match = np.searchsorted(right.subsequence, left.subsequence)
            offsets = offsets_from_sizes(
                np.searchsorted(right.subsequence, left.subsequence + 1) - first_match
            )
            left_idx = run_indices(offsets)
            right_idx = (
                np.arange(len(left_idx)) + (first_match - offsets[:-1])[left_idx]
            )
            flat_idx = left.row[left_idx] * len(landmarks) + right.row[right_idx]
            block.flat = np.bincount(
                flat_idx, left.weight[left_idx] * right.weight[right_idx], block.size
            )
        return result


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM whose margin is `bias` plus a weighted sum of kernel values with `landmarks`."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Compute margins: above 0 means the positive class (training targets are 1 and -1)."""
        basis = self.kernel.features(self.landmarks)
        vocab, inverse = np.unique_inverse(basis.subsequence)
        weights = np.append(
            np.bincount(inverse, basis.weight * self.coefficients[basis.row]), 0
        )
        margins = np.full(len(strings), self.bias)
        for batch in slice_by_size(
            pc.binary_length(strings).to_numpy() + 2, _CHARACTERS_PER_STEP
        ):
            features = self.kernel.features(strings[batch])
            indices = (
                pc.index_in(features.subsequence, pa.array(vocab))
                .fill_null(-1)
                .to_numpy()
            )
            margins[batch] += np.bincount(
                features.row, features.weight * weights[indices], len(margins[batch])
            )
        return margins


class MarginCache:
    """Cache SVM margins across batches, for up to `capacity` bytes of strings.

    Common words appear early, so the cache simply fills up and never evicts.
    """

    def __init__(self, svm: KernelMachine, capacity: int = 8 << 20):
        self._machine, self._capacity = svm, capacity
        self._strings = pa.array([], pa.string())
        self._margins = np.zeros(0)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the same margins as the SVM, computing only the cache misses."""
        indices = lookup_word_indices(strings, self._strings)
        misses = strings.filter(indices < 0).cast(pa.string())
        indices[indices < 0] = len(self._strings) + np.arange(len(misses))
        margins = np.append(self._margins, self._machine.margins(misses))
        if self._strings.nbytes + misses.nbytes <= self._capacity:
            self._strings, self._margins = (
                pa.concat_arrays([self._strings, misses]),
                margins,
            )
        return margins[indices]


def fit_machine(
    kernel: SubsequenceKernel, strings: pa.Array, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Fit a kernel SVM. Each cost's sign is the class label and its magnitude the sample weight."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_cutoff = eigenvalues > 1e-3
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = np.ones((len(strings), above_cutoff.sum() + 1), np.float32)
    np.matmul(kernel.matrix(strings, landmarks), whitening, out=features[:, :-1])
    weights = fit_linear(features, costs, np.zeros(features.shape[1]))
    return KernelMachine(
        kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
    )


def fit_linear(
    features: np.ndarray, costs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with Newton's method in the primal (Keerthi and DeCoste, 2005).

    Minimises the squared hinge loss with L2 regularisation towards `prior`.
    """
    labels, costs = np.sign(costs), np.abs(costs)

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)

    def objective(weights: np.ndarray) -> float:
        return np.sum((weights - prior) ** 2) + costs @ hinge_losses(weights) ** 2

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        loss = hinge_losses(weights)
        active = features[loss > 0]
        gradient = (
            weights
            - prior
            - (costs * labels * loss)[loss > 0].astype(np.float32) @ active
        )
        active *= np.sqrt(costs[loss > 0, None])
        step = np.linalg.solve(np.eye(len(weights)) + active.T @ active, gradient)
        candidate = min(
            (weights - step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(candidate) > objective(weights) * (1 - 1e-4):
            break
        weights = candidate
    return weights
