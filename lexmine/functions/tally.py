"""Partial aggregation of sorted context windows into n-gram counts.

Once Spark has sorted the windows, all occurrences of an n-gram are contiguous (Berberich and
Bedathur, 2013). A batch can therefore finalize every n-gram that lies strictly inside it, and prune
the rare ones before the shuffle. Only prefixes of a shard's first and last window in the batch may
also occur in other batches; these are emitted as partial counts for Spark to sum.
"""

import itertools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``side`` value of rows that count a category of rare n-grams; ``gram`` holds one example.
RARE = "rare"

# A feature is twice the neighbour's code, plus 1 for a right neighbour.
PROFILE_TYPE = pa.list_(pa.struct({"feature": pa.int32(), "cnt": pa.int64()}))

# Finalized n-grams have entropies; partial counts have a side and a neighbour instead.
NGRAM_STATS_SCHEMA = pa.schema(
    {
        "shard_id": pa.int64(),
        "gram": pa.binary(),
        "freq": pa.int64(),
        "left_entropy": pa.float64(),
        "right_entropy": pa.float64(),
        "profile": PROFILE_TYPE,
        "side": pa.string(),
        "neighbor": pa.int64(),
    }
)

_ARROW_BATCHES_PER_CHUNK = 16
_BOUNDARY_CODE = 0
# Script bitmask by character code: one bit each for digits, letters and Han characters.
_SCRIPT_BITS = (1 << np.searchsorted([ord("9"), ord("z")], np.arange(1 << 16))).astype(
    np.uint8
)


@dataclass(frozen=True)
class NgramAggregator:
    """A ``mapInArrow`` function that counts n-grams in rows of ``shard_id``, ``window`` and optional ``weight``.

    Each window ends with ``max_len + 1`` characters followed by their left neighbour. Shards may be
    interleaved, as long as the windows within each shard are sorted.

    Attributes:
        neighbors: Whether to compute neighbour entropies in addition to counts.
        distinct_edges: Treat each text boundary as a distinct neighbour instead of one shared symbol.
        cumulative: Shard ids to report, each aggregated over all windows with that shard id or lower.
        profiles: Also emit each finalized n-gram's counts by side and neighbour.
        census: Also count the finalized n-grams pruned as rare, by length and script combination.
    """

    max_len: int
    min_count: int
    neighbors: bool = True
    distinct_edges: bool = False
    cumulative: Sequence[int] = ()
    profiles: bool = False
    census: bool = False

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(itertools.islice(batches, _ARROW_BATCHES_PER_CHUNK)):
            batch = pa.concat_batches(batch_group)
            shard_ids = batch["shard_id"].to_numpy()
            weights = (
                batch["weight"].to_numpy()
                if "weight" in batch.schema.names
                else np.ones_like(shard_ids)
            )
            windows = _as_matrix(batch["window"])[:, -self.max_len - 2 :]
            if self.cumulative:
                for max_shard_id in self.cumulative:
                    rows = shard_ids <= max_shard_id
                    yield from self._count(
                        np.full(rows.sum(), max_shard_id), windows[rows], weights[rows]
                    )
            else:
                rows = (
                    np.argsort(shard_ids, kind="stable")
                    if (shard_ids[1:] < shard_ids[:-1]).any()
                    else slice(None)
                )
                yield from self._count(shard_ids[rows], windows[rows], weights[rows])

    def _count(
        self, shard_ids: np.ndarray, windows: np.ndarray, weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count n-grams by grouping rows on successively longer prefixes. ``is_run_start`` marks each group's first row."""
        rows = np.arange(len(shard_ids))
        is_run_start = _mark_run_starts(shard_ids)
        is_boundary_row = is_run_start | np.roll(is_run_start, -1)
        if self.census and len(rows):
            yield from self._count_rare(shard_ids, windows, weights, is_boundary_row)
        columns = windows.T.astype(np.uint16, order="C")
        next_codes = columns[0]
        for size in range(self.max_len + 1):
            if not len(rows):
                return
            if size:
                is_run_start = is_run_start | _mark_run_starts(next_codes)
            run_starts = np.flatnonzero(is_run_start)
            freq = _run_sums(weights, run_starts)
            is_partial = np.zeros(len(run_starts), bool)
            is_partial[
                np.searchsorted(run_starts, np.flatnonzero(is_boundary_row), "right")
                - 1
            ] = True
            run_mask = (is_partial | (freq >= self.min_count)) & (
                size == 0 or next_codes[run_starts] != _BOUNDARY_CODE
            )
            first_rows = rows[run_starts[run_mask]]
            ngrams = _Grams(
                shard_ids[first_rows],
                windows[first_rows, :size],
                freq[run_mask],
                is_partial[run_mask],
            )

            # An n-gram is never more frequent than its prefix, so rows with a rejected prefix can be pruned.
            run_lengths = np.diff(run_starts, append=len(rows))
            row_mask = np.repeat(run_mask, run_lengths)
            rows = rows[row_mask]
            is_run_start = is_run_start[row_mask]
            weights = weights[row_mask]
            is_boundary_row = is_boundary_row[row_mask]
            next_codes = columns[size].take(rows)
            if self.neighbors and size:
                neighbors_by_side = {"L": columns[-1].take(rows), "R": next_codes}
                yield from self._with_neighbors(
                    ngrams,
                    np.arange(len(first_rows)).repeat(run_lengths[run_mask]),
                    neighbors_by_side,
                    weights,
                )
            else:
                yield ngrams.output(
                    ngrams.partial, side=pa.repeat("L", ngrams.partial.sum())
                )
                yield ngrams.output(~ngrams.partial)

    def _count_rare(
        self,
        shard_ids: np.ndarray,
        windows: np.ndarray,
        weights: np.ndarray,
        is_boundary_row: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        is_run_start = _mark_run_starts(shard_ids)
        category_keys = np.cumsum(is_run_start) << 3
        for size in range(1, self.max_len + 1):
            is_run_start = is_run_start | _mark_run_starts(windows[:, size - 1])
            category_keys = category_keys | _SCRIPT_BITS[windows[:, size - 1]]
            run_starts = np.flatnonzero(is_run_start)
            is_final = ~np.logical_or.reduceat(is_boundary_row, run_starts) & (
                windows[run_starts, size - 1] != _BOUNDARY_CODE
            )
            rare_rows = run_starts[
                is_final & (_run_sums(weights, run_starts) < self.min_count)
            ]
            _, first_idx, counts = np.unique(
                category_keys[rare_rows], return_index=True, return_counts=True
            )
            categories = _Grams(
                shard_ids[rare_rows[first_idx]],
                windows[rare_rows[first_idx], :size],
                counts,
                np.ones(len(first_idx), bool),
            )
            yield categories.output(
                categories.partial, side=pa.repeat(RARE, len(first_idx))
            )

    def _with_neighbors(
        self,
        ngrams: "_Grams",
        row_ngram_ids: np.ndarray,
        neighbors_by_side: dict[str, np.ndarray],
        weights: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        entropy, profile_entries = {}, []
        for side, codes in neighbors_by_side.items():
            pairs = row_ngram_ids << 16 | codes
            pair_weights = weights
            # Right neighbours are already sorted within each n-gram.
            if side == "L":
                pairs, pair_weights = _sort_by_key(pairs, weights)
            run_starts = np.flatnonzero(_mark_run_starts(pairs))
            pairs = pairs[run_starts]
            ngram_ids = pairs >> 16
            neighbors = pairs & 0xFFFF
            counts = _run_sums(pair_weights, run_starts)
            symbol_counts = (
                np.where(neighbors == _BOUNDARY_CODE, 1, counts)
                if self.distinct_edges
                else counts
            )
            mean_log_count = np.bincount(
                ngram_ids,
                counts / ngrams.freq[ngram_ids] * np.log(symbol_counts),
                len(ngrams.freq),
            )
            entropy[side] = (np.log(ngrams.freq) - mean_log_count)[~ngrams.partial]
            is_partial = ngrams.partial[ngram_ids]
            if self.profiles:
                profile_entries.append(
                    np.stack([ngram_ids, 2 * neighbors + (side == "R"), counts])[
                        :, ~is_partial
                    ]
                )
            yield ngrams.output(
                ngram_ids[is_partial],
                freq=counts[is_partial],
                side=pa.repeat(side, is_partial.sum()),
                neighbor=neighbors[is_partial],
            )
        extra_columns = (
            {"profile": _build_profiles(*np.hstack(profile_entries))}
            if self.profiles
            else {}
        )
        yield ngrams.output(
            ~ngrams.partial,
            left_entropy=entropy["L"],
            right_entropy=entropy["R"],
            **extra_columns,
        )


@dataclass(frozen=True)
class _Grams:
    """The n-grams of a single length within a batch."""

    shard: np.ndarray
    units: np.ndarray
    freq: np.ndarray
    partial: np.ndarray

    def output(self, selection: np.ndarray, **columns) -> pa.RecordBatch:
        """Build a record batch for the selected n-grams with the given columns, filling missing columns with nulls."""
        units = self.units[selection]
        offsets = np.arange(len(units) + 1, dtype=np.int32) * (2 * units.shape[1])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(units.tobytes())]
        ngrams = pa.Array.from_buffers(pa.binary(), len(units), buffers)
        null_columns = {
            field.name: pa.nulls(len(units), field.type) for field in NGRAM_STATS_SCHEMA
        }
        base_columns = {
            "shard_id": self.shard[selection],
            "gram": ngrams,
            "freq": self.freq[selection],
        }
        return pa.record_batch(
            null_columns | base_columns | columns, schema=NGRAM_STATS_SCHEMA
        )


def _build_profiles(
    ngram_ids: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Group feature counts into one list per n-gram, omitting n-grams with no features."""
    order = np.argsort(ngram_ids, kind="stable")
    entries = pa.StructArray.from_arrays(
        [features[order].astype(np.int32), counts[order]], ["feature", "cnt"]
    )
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(_mark_run_starts(ngram_ids[order])), len(ngram_ids)),
        entries,
        PROFILE_TYPE,
    )


def _as_matrix(windows: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to rows of UTF-16 code units."""
    fixed_width = windows.cast(pa.binary(len(windows[0].as_py())))
    return np.frombuffer(
        fixed_width.buffers()[1],
        ">u2",
        len(fixed_width) * fixed_width.type.byte_width // 2,
    ).reshape(len(fixed_width), -1)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort small keys with their values. Packing the row index into the low bits is much faster than an argsort."""
    index_bits = len(keys).bit_length()
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, values[packed & (1 << index_bits) - 1]


def _run_sums(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Sum each run, given the start indices. Faster than ``np.add.reduceat`` for short runs."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[run_starts], append=prefix_sums[-1])


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
