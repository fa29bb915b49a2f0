"""Fixed-size sketch that gives an upper bound on the count of every n-gram in a text.

Each n-gram increments one hash bucket for its length, so its count never exceeds the bucket's.
Unigrams each have a dedicated bucket. Both passes read passages from the ``units`` column.
"""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
NUM_PARTS = 128

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ARROW_BATCHES_PER_CHUNK = 4
_CHARACTERS_PER_CHUNK = 1 << 22
_BOUNDARY_CODE = 0


def bucket_loads(
    batches: Iterator[pa.RecordBatch], max_len: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial bucket counts (``loads``) for each ``part`` of the sketch. Parts are summed independently."""
    loads = np.zeros((max_len, NUM_BUCKETS), np.int64)
    for codes, positions in _iter_encoded_chunks(batches, max_len):
        hashes = np.zeros(len(positions), np.uint32)
        for size in range(1, max_len + 1):
            hashes, buckets = _extend_hashes(
                hashes, codes[positions + (size - 1)], size
            )
            loads[size - 1] += np.bincount(buckets, minlength=NUM_BUCKETS)
    yield pa.record_batch(
        {
            "part": np.arange(NUM_PARTS),
            "loads": [part.tobytes() for part in loads.reshape(NUM_PARTS, -1)],
        }
    )


@dataclass(frozen=True)
class CountSketch:
    """Bucket counts (``loads``) summed over the full text, with one row per n-gram length, starting at 1."""

    loads: np.ndarray

    def floor_for(self, num_ngrams: int) -> int:
        """Return the count threshold that about ``num_ngrams`` n-grams of length 2+ may reach, or 0 if nearly all may."""
        loads = self.loads[1:].ravel()
        return (
            int(np.partition(loads, -num_ngrams)[-num_ngrams])
            if num_ngrams < len(loads)
            else 0
        )

    def counts(
        self, batches: Iterator[pa.RecordBatch], min_counts: Mapping[int, int]
    ) -> Iterator[pa.RecordBatch]:
        """Yield exact partial counts (``units``, ``cnt``) of n-grams that may reach the threshold for their length."""
        for codes, positions in _iter_encoded_chunks(batches, len(self.loads)):
            hashes = np.zeros(len(positions), np.uint32)
            ngram_ids = np.zeros_like(positions)
            for size in range(1, max(min_counts, default=0) + 1):
                last_codes = codes[positions + (size - 1)]
                hashes, buckets = _extend_hashes(hashes, last_codes, size)
                min_count = min(
                    min_count
                    for length, min_count in min_counts.items()
                    if length >= size
                )
                frequent_idx = np.flatnonzero(
                    (self.loads[size - 1] >= min_count)[buckets]
                    & (last_codes != _BOUNDARY_CODE)
                )
                positions = positions[frequent_idx]
                hashes = hashes[frequent_idx]
                ngram_ids = (
                    pc.dictionary_encode(
                        ngram_ids[frequent_idx] << 16 | last_codes[frequent_idx]
                    )
                    .indices.to_numpy()
                    .astype(np.int64)
                )
                if size in min_counts:
                    mask = (self.loads[size - 1] >= min_counts[size])[
                        buckets[frequent_idx]
                    ]
                    counts_batch = _count_neighbor_features(
                        codes,
                        positions[mask],
                        size,
                        ngram_ids[mask],
                        np.zeros(mask.sum(), bool),
                    )
                    yield counts_batch.drop_columns("feature")

    def neighbors(
        self, batches: Iterator[pa.RecordBatch], min_count: int, min_cohesion: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield exact partial counts (``units``, ``feature``, ``cnt``) of n-grams that may reach ``min_count``.

        A feature is twice the neighbour's code, plus 1 for a right neighbour. N-grams that cannot be
        words get only a total count, under feature 0: the empty string, unigrams, and bigrams whose
        cohesion is below ``min_cohesion`` even at their upper-bound count.
        """
        char_counts = self.loads[0].astype(float)
        total_chars = self.loads[0].sum()
        for codes, positions in _iter_encoded_chunks(batches, len(self.loads)):
            yield pa.record_batch(
                {"units": [b""], "feature": [0], "cnt": [len(positions)]}
            )
            hashes = np.zeros(len(positions), np.uint32)
            ngram_ids = np.zeros_like(positions)
            for size, loads in enumerate(self.loads, 1):
                last_codes = codes[positions + (size - 1)]
                hashes, buckets = _extend_hashes(hashes, last_codes, size)
                upper_bounds = loads[buckets]
                frequent_idx = np.flatnonzero(
                    (upper_bounds >= min_count) & (last_codes != _BOUNDARY_CODE)
                )
                positions = positions[frequent_idx]
                hashes = hashes[frequent_idx]
                upper_bounds = upper_bounds[frequent_idx]
                last_codes = last_codes[frequent_idx]
                ngram_ids = (
                    pc.dictionary_encode(ngram_ids[frequent_idx] << 16 | last_codes)
                    .indices.to_numpy()
                    .astype(np.int64)
                )
                is_candidate = np.full(len(positions), size > 1)
                if size == 2:
                    is_candidate = (
                        upper_bounds
                        / char_counts[codes[positions]]
                        / char_counts[last_codes]
                        * (total_chars + 1)
                        >= min_cohesion
                    )
                yield _count_neighbor_features(
                    codes, positions, size, ngram_ids, is_candidate
                )


def _count_neighbor_features(
    codes: np.ndarray,
    positions: np.ndarray,
    size: int,
    ngram_ids: np.ndarray,
    is_candidate: np.ndarray,
) -> pa.RecordBatch:
    """Count the neighbour features of the n-grams of length ``size`` that start at ``positions``."""
    keys = ngram_ids << 17
    starts = positions[is_candidate]
    keys = [
        keys[~is_candidate],
        keys[is_candidate] + 2 * codes[starts - 1],
        keys[is_candidate] + 2 * codes[starts + size] + 1,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    example_positions = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
    example_positions[ngram_ids] = positions
    ngram_buffer = pa.py_buffer(
        codes[example_positions[:, None] + np.arange(size)].astype(">u2").tobytes()
    )
    units = pa.Array.from_buffers(
        pa.binary(2 * size), len(example_positions), [None, ngram_buffer]
    ).cast(pa.binary())
    return pa.record_batch(
        {"units": units.take(keys >> 17), "feature": keys & 0x1FFFF, "cnt": counts}
    )


def _extend_hashes(
    hashes: np.ndarray, last_codes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each n-gram by one character to length ``size``, and return the updated hashes and buckets."""
    hashes = (hashes ^ hashes >> np.uint32(15) ^ last_codes) * _HASH_MULTIPLIER
    return hashes, last_codes if size == 1 else hashes >> np.uint32(32 - BUCKET_BITS)


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch], margin: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated code units and the non-margin positions of each chunk of passages."""
    while batch_group := list(itertools.islice(batches, _ARROW_BATCHES_PER_CHUNK)):
        units = pa.concat_batches(batch_group)["units"]
        lengths = pc.binary_length(units).to_numpy() // 2
        for rows in np.array_split(
            np.arange(len(units)), lengths.sum() // _CHARACTERS_PER_CHUNK + 1
        ):
            inner_lengths = lengths[rows] - 2 * margin
            positions = np.arange(inner_lengths.sum()) + np.repeat(
                margin * (2 * np.arange(len(rows)) + 1), inner_lengths
            )
            yield np.frombuffer(
                b"".join(units.take(rows).to_numpy(False)), ">u2"
            ).astype(np.uint32), positions
