"""Vectorised extraction, sorting, aggregation and shuffle compression of context windows.

A window is ``max_len + 1`` characters followed by the character that precedes them. One row per window
takes several times the space the data needs. Sorted windows tend to share prefixes, so blocks are front-coded:
they store only the differing suffixes, as ``Alphabet`` ranks. Duplicates are merged into one weighted window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lexmine.functions.alphabet import Alphabet

WINDOW_SCHEMA = "shard_id long, window binary, weight long"
BLOCK_SCHEMA = "range int, shard_id long, rows long, size long, packed binary"

_WORKING_MEMORY_BYTES = 224 << 20
_BATCH_ROWS = 1 << 14
_BOUNDARY_CODE = 0


def max_windows_per_task(max_len: int) -> int:
    """Return how many windows fit in a task's memory budget, allowing for two copies of each plus sort indices."""
    return _WORKING_MEMORY_BYTES // (4 * (max_len + 2) + 48)


@dataclass(frozen=True)
class WindowBatch:
    """Windows stored as rows of big-endian UTF-16 ``units``, each with a ``shard`` and ``weight``."""

    shard: np.ndarray
    units: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_passages(cls, passages: pa.Table, max_len: int) -> WindowBatch:
        """Extract one window per character, using the passage's ``weight`` if present and 1 otherwise."""
        sizes = passages["size"].to_numpy()
        padded_sizes = pc.binary_length(passages["units"]).to_numpy() // 2
        text = np.frombuffer(
            b"".join([*passages["units"].to_pylist(), bytes(2)]), ">u2"
        )
        starts = padded_sizes.cumsum() - (padded_sizes + sizes) // 2
        positions = np.arange(sizes.sum()) + np.repeat(
            starts - sizes.cumsum() + sizes, sizes
        )
        units = sliding_window_view(text, max_len + 2)[positions]
        units[:, -1] = text[positions - 1]
        weight = (
            passages["weight"].to_numpy()
            if "weight" in passages.column_names
            else np.ones(len(sizes), np.int8)
        )
        return cls(
            np.repeat(passages["shard_id"].to_numpy(), sizes),
            units,
            np.repeat(weight, sizes),
        )

    @classmethod
    def of_rows(cls, rows: pa.Table, max_len: int) -> WindowBatch:
        """Build a batch from ``WINDOW_SCHEMA`` rows. Inverse of ``batches``."""
        windows = rows["window"].cast(pa.binary(2 * (max_len + 2))).combine_chunks()
        units = np.frombuffer(
            windows.buffers()[1], ">u2", len(windows) * (max_len + 2)
        ).reshape(-1, max_len + 2)
        return cls(rows["shard_id"].to_numpy(), units, rows["weight"].to_numpy())

    @classmethod
    def of_blocks(
        cls, blocks: pa.Table, max_len: int, alphabet: Alphabet
    ) -> WindowBatch:
        """Decompress and decode ``BLOCK_SCHEMA`` rows. Inverse of ``blocks``."""
        codec = pa.Codec("zstd")
        counts = blocks["rows"].to_numpy()
        width = max_len + 2
        headers, suffixes = [], []
        for count, size, packed in zip(
            counts.tolist(), blocks["size"].to_pylist(), blocks["packed"].to_pylist()
        ):
            payload = np.frombuffer(
                codec.decompress(packed, size, asbytes=True), np.uint8
            )
            low_bytes, high_bytes = payload[8 * count :].reshape(2, -1)
            headers.append(payload[: 8 * count].reshape(8, count))
            suffixes.append(high_bytes.astype(np.uint16) << 8 | low_bytes)
        prefix_lens, weight = (
            np.ascontiguousarray(np.hstack(headers).T).view("<i4").T.copy()
        )
        units = np.empty((len(prefix_lens), width), np.uint16)
        units[_suffix_mask(prefix_lens, width)] = np.concatenate(suffixes)
        block_starts = counts.cumsum() - counts
        chunk_starts = block_starts[
            np.diff(block_starts // _BATCH_ROWS, prepend=-1) > 0
        ]
        for rows in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            ranks = np.zeros(len(prefix_lens[rows]), np.uint16)
            for position, codes in enumerate(units[rows].T):
                idx = np.flatnonzero(prefix_lens[rows] <= position)
                ranks = np.repeat(
                    alphabet.swap_expected(ranks[idx], codes[idx]),
                    np.diff(idx, append=len(codes)),
                )
                codes.view(">u2")[:] = alphabet.units.take(ranks)
        return cls(
            np.repeat(blocks["shard_id"].to_numpy(), counts), units.view(">u2"), weight
        )

    def take(self, indices: np.ndarray) -> WindowBatch:
        """Return the windows at the given row indices."""
        return WindowBatch(
            self.shard[indices], self.units.take(indices, axis=0), self.weight[indices]
        )

    def merged(self) -> WindowBatch:
        """Deduplicate windows within each shard, summing their weights, and sort by window.

        The first four characters order most windows. Only ties are sorted further, by up to two characters per pass.
        """
        if not len(self.shard):
            return self
        keys = list(
            self.units.view(">u4").T if self.units.shape[1] % 2 == 0 else self.units.T
        )
        if self.shard.min() < self.shard.max():
            keys.append(
                pc.dictionary_encode(self.shard).indices.to_numpy().view(np.uint32)
            )
        order, run_starts = _argsort_with_run_starts(
            keys[0].astype(np.uint64) << 32 | keys[1]
        )
        tied = np.flatnonzero(~(run_starts & np.roll(run_starts, -1)))
        for key in keys[2:]:
            rows = order[tied]
            tie_order, tie_starts = _argsort_with_run_starts(
                np.cumsum(run_starts[tied], dtype=np.uint64) << 32 | key[rows]
            )
            order[tied], run_starts[tied] = rows[tie_order], tie_starts
            tied = tied[~(tie_starts & np.roll(tie_starts, -1))]
        weight = np.add.reduceat(
            self.weight[order], np.flatnonzero(run_starts), dtype=np.int64
        )
        rows = order[run_starts]
        return WindowBatch(self.shard[rows], self.units.take(rows, axis=0), weight)

    def by_shard(self) -> WindowBatch:
        """Sort by shard, preserving the order of windows within each shard."""
        return (
            self
            if (self.shard[1:] >= self.shard[:-1]).all()
            else self.take(np.argsort(self.shard, kind="stable"))
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the windows as Arrow record batches matching ``WINDOW_SCHEMA``."""
        for start in range(0, len(self.shard), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            units = self.units[rows]
            windows = pa.Array.from_buffers(
                pa.binary(units[0].nbytes),
                len(units),
                [None, pa.py_buffer(units.tobytes())],
            )
            shard = self.shard[rows].astype(np.int64)
            weight = self.weight[rows].astype(np.int64)
            yield pa.record_batch(
                {
                    "shard_id": shard,
                    "window": windows.cast(pa.binary()),
                    "weight": weight,
                }
            )

    def blocks(
        self, bounds: np.ndarray, alphabet: Alphabet
    ) -> Iterator[pa.RecordBatch]:
        """Compress merged windows into one ``BLOCK_SCHEMA`` row per shard and range, split at the sorted ``bounds``."""
        codec = pa.Codec("zstd", 1)
        shards = pc.unique(self.shard).to_pylist()
        for shard in shards:
            batch = (
                self
                if len(shards) == 1
                else self.take(np.flatnonzero(self.shard == shard))
            )
            offsets = np.r_[
                0,
                np.searchsorted(batch.units.view(bounds.dtype)[:, 0], bounds),
                len(batch.shard),
            ]
            ranges = np.flatnonzero(np.diff(offsets))
            prefix_lens = batch._shared()
            prefix_lens[offsets[ranges]] = 0
            headers = np.stack([prefix_lens, batch.weight], axis=1, dtype="<i4").view(
                np.uint8
            )
            codes = batch._codes(alphabet)
            is_suffix = _suffix_mask(prefix_lens, batch.units.shape[1])
            sizes, packed = [], []
            for rows in map(slice, offsets[ranges], offsets[ranges + 1]):
                suffixes = codes[rows][is_suffix[rows]]
                parts = [
                    part.astype(np.uint8, copy=False).tobytes()
                    for part in (headers[rows].T, suffixes, suffixes >> 8)
                ]
                sizes.append(sum(map(len, parts)))
                # Compress headers, low bytes and high bytes as separate frames so each gets its own entropy coding.
                packed.append(
                    b"".join(codec.compress(part, asbytes=True) for part in parts)
                )
            block_keys = {
                "range": ranges.astype(np.int32),
                "shard_id": np.full(len(ranges), shard),
            }
            yield pa.record_batch(
                block_keys
                | {"rows": np.diff(offsets)[ranges], "size": sizes, "packed": packed}
            )

    def strings(self) -> Iterator[pa.RecordBatch]:
        """Yield the prefixes (``gram``) of one shard's merged windows in sorted order, skipping any with ``freq`` 0."""
        prefix_lens = np.append(self._shared(), np.int32(0))
        cum_weights = np.append(0, np.cumsum(self.weight))
        for start in range(0, len(self.shard), 4 * _BATCH_ROWS):
            end = min(start + 4 * _BATCH_ROWS, len(self.shard))
            texts = _units_to_strings(self.units[start:end, :-2])
            gram_batches = []
            for gram_len in range(1, self.units.shape[1] - 1):
                run_starts = start + np.flatnonzero(prefix_lens[start:end] < gram_len)
                freq = np.diff(
                    cum_weights[
                        np.append(
                            run_starts, end + np.argmax(prefix_lens[end:] < gram_len)
                        )
                    ]
                )
                is_valid = (freq != 0) & (
                    self.units[run_starts, gram_len - 1] != _BOUNDARY_CODE
                )
                grams = pc.utf8_slice_codeunits(
                    texts.take(run_starts[is_valid] - start), 0, gram_len
                )
                gram_batches.append(
                    pa.record_batch(
                        {
                            "gram": grams,
                            "freq": freq[is_valid],
                            "row": run_starts[is_valid],
                        }
                    )
                )
            batch = pa.concat_batches(gram_batches)
            yield batch.drop_columns("row").take(
                np.argsort(batch["row"].to_numpy(), kind="stable")
            )

    def _codes(self, alphabet: Alphabet) -> np.ndarray:
        """Encode each unit as its alphabet rank, or as 0 if it is the expected successor of the previous unit."""
        codes = np.empty(self.units.shape, np.uint16)
        for start in range(0, len(codes), _BATCH_ROWS):
            ranks = alphabet.ranks.take(self.units[start : start + _BATCH_ROWS])
            prev_ranks = np.roll(ranks, 1)
            prev_ranks[:, 0] = 0
            codes[start : start + _BATCH_ROWS] = alphabet.swap_expected(
                prev_ranks, ranks
            )
        return codes

    def _shared(self) -> np.ndarray:
        """Return each window's common prefix length with the previous window. Windows must be distinct."""
        return np.append(
            0,
            (self.units[1:].view(np.uint16) != self.units[:-1].view(np.uint16)).argmax(
                1
            ),
        ).astype("i4")


def chunk_passages(
    passages: Iterable[pa.RecordBatch], target_chars: int, whole_shards: bool = False
) -> Iterator[pa.Table]:
    """Rebatch passages into tables of about ``target_chars`` characters, keeping shards intact if ``whole_shards``."""
    buffered, remaining = [], target_chars
    for batch in passages:
        while len(batch):
            sizes = batch["size"].to_numpy()
            can_split = sizes.cumsum() - sizes >= remaining
            if whole_shards:
                shard = batch["shard_id"].to_numpy()
                can_split &= shard != np.append(
                    buffered[-1]["shard_id"][-1].as_py() if buffered else shard[0],
                    shard[:-1],
                )
            if not can_split.any():
                buffered = [*buffered, batch]
                remaining = remaining - int(sizes.sum())
                break
            yield pa.Table.from_batches([*buffered, batch[: can_split.argmax()]])
            buffered = []
            remaining = target_chars
            batch = batch[can_split.argmax() :]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _suffix_mask(prefix_lens: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the units that follow each window's common prefix with the previous window."""
    return np.triu(np.ones((width, width), bool)).take(prefix_lens, axis=0)


def _argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and a mask marking the start of each run of equal sorted keys."""
    order = np.argsort(keys)
    run_starts = np.ones(len(keys), bool)
    keys = keys[order]
    run_starts[1:] = keys[1:] != keys[:-1]
    return order, run_starts


def _units_to_strings(units: np.ndarray) -> pa.Array:
    byte_lens = (
        units.shape[1] + (units > 0x7F).sum(axis=1) + (units > 0x7FF).sum(axis=1)
    )
    offsets = np.append(0, byte_lens.cumsum()).astype(np.int32)
    utf8 = units.tobytes().decode("utf-16-be").encode()
    return pa.StringArray.from_buffers(
        len(units), pa.py_buffer(offsets), pa.py_buffer(utf8)
    )
