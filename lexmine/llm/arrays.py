"""NumPy and Arrow helpers shared by the operators' tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexmine.session import ship_package

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, then release the worker's unused Arrow memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slice_by_bytes(values: pa.Array, piece_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return non-empty slices of about ``piece_bytes`` over a string or binary array. No value is split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1) // piece_bytes
    )
    return [
        slice(*bounds)
        for bounds in itertools.pairwise(
            [*np.flatnonzero(mark_run_starts(chunk_ids)), len(values)]
        )
    ]


def pieces(
    batches: Batches, column: str = "text", piece_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about ``piece_bytes`` in ``column``, to bound a task's working memory."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch[column], piece_bytes)
    )


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values hold the items of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    result = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts[i]`` and have ``sizes[i]`` elements."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + step * np.arange(
        offsets[-1]
    )


def coverage_mask(
    starts: np.ndarray, sizes: np.ndarray | int, length: int
) -> np.ndarray:
    """Return a mask of ``length`` positions that marks those covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + sizes, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value and each value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _HASH_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)
