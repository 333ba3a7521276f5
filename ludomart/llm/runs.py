"""Helpers for ragged arrays stored as flat values plus offsets, such as the words of each text.

Run `i` is the segment `array[offsets[i]:offsets[i + 1]]`, and may be empty. Tasks use these helpers
to vectorize work across rows while keeping a bounded number of rows in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, default=0
) -> np.ndarray:
    """Reduce each run with a ufunc such as `np.add`. Empty runs get `default`."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), default, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten(), offsets_from_sizes(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets. It must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array containing the raw bytes of each run."""
    buffers = [
        *pa.array(offsets * values.itemsize, pa.int32()).buffers(),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed `target_size` by at most their last item."""
    slice_ids = offsets_from_sizes(sizes)[:-1] // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def release_memory() -> None:
    """Release unused memory to the OS, so a reused Python worker does not retain its peak usage."""
    # PyArrow only releases the current pool, so switch to each one. NumPy shares the system pool.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def rebatch_by_run(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of about `target_rows` rows with their run offsets, never splitting a run.

    The `position` column is each row's 0-based index in its run. Out-of-order rows fail the task.
    """
    buffer, flush_at = [], target_rows
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= flush_at:
            merged, offsets = _merge_batches(buffer)
            split_at = int(offsets[-2])
            if split_at:
                yield merged[:split_at], offsets[:-1]
            buffer = [merged[split_at:]]
            flush_at = max(target_rows, 2 * (len(merged) - split_at))
    if any(map(len, buffer)):
        yield _merge_batches(buffer)
    release_memory()


def _merge_batches(batches: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
    merged = pa.concat_batches(batches)
    position = merged["position"].to_numpy()
    if ((position != 0) & (np.diff(position, prepend=position[0]) != 1)).any():
        raise RuntimeError("the rows of a run did not arrive together and in order")
    return merged, np.append(np.flatnonzero(position == 0), len(merged))
