"""Documents as sets of word shingles, ordered by ascending document frequency across the corpus.

Nearly all shingles occur in a single document. These sort first and can never match, so a set is
fully described by its size and its shared shingles. Finding the shared ones requires counting
every shingle. One row per shingle would be four times the size of the corpus, so shingles are
packed to about seven bytes each and shuffled to fixed-size buckets.
"""

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.arrays import (
    Batches,
    mark_run_starts,
    map_batches,
    sizes_to_offsets,
    pieces,
    concat_ranges,
    mix_hash64,
    sums,
)
from lexmine.llm.words import Words
from lexmine.operators.partitioning import get_shuffle_partitions

SHINGLES_PER_BUCKET = 750_000

# Shingles that reach this count during summarisation are hot keys. They are salted across all buckets
# to avoid skew and ranked by that approximate count. This affects performance only, never results.
MIN_HOT_COUNT = 1000
_MIN_HOT_COUNT_IN_PIECE = 3
_MAX_HOT_SHINGLES = 100_000

_SIGHTING_BYTES = 1 << 20
_PIECES_PER_PACKET = 48
_NAME_BYTES = 6
_NAME_MASK = (1 << 8 * _NAME_BYTES) - 1
_RANKS_PER_DOUBLING = 256


def summarise_sets(texts: DataFrame, n: int) -> DataFrame:
    """Given ``key``, ``id`` and ``text``, replace the text with its shingle set's ``size`` and 128-bit ``digest``.

    The first row of each chunk also has ``sightings``: partial counts of the shingles that occur
    in several of the chunk's documents.
    """
    schema = "key long, id long, size long, digest binary, sightings array<struct<name: long, count: long>>"
    return map_batches(texts, partial(_summarise_batches, n=n), schema)


def find_shared_shingles(
    texts: DataFrame, summaries: DataFrame, n: int, total_shingles: int
) -> DataFrame:
    """Return, for each ``key``, the sorted ``tokens`` of its shingles that may also occur in other texts.

    A token is a shingle's frequency rank followed by 48 bits of its hash, so rare shingles sort first.
    """
    approx_counts = (
        summaries.select(F.inline("sightings"))
        .groupBy("name")
        .agg(F.sum("count").alias("count"))
    )
    hot_shingles = (
        approx_counts.filter(F.col("count") >= MIN_HOT_COUNT)
        .orderBy(F.desc("count"), "name")
        .limit(_MAX_HOT_SHINGLES)
    )
    hot_ids, hot_counts = (
        np.array(sorted(hot_shingles.collect()), np.int64).reshape(-1, 2).T
    )
    counter = _ShingleCounter(
        n,
        max(1, math.ceil(total_shingles / SHINGLES_PER_BUCKET)),
        hot_ids.copy(),
        hot_counts.copy(),
    )

    def count_bucket(packets: pa.Table) -> pa.Table:
        return counter.count(packets)

    packets = map_batches(
        texts.select("key", "text"), counter.pack, "bucket int, packet binary"
    )
    buckets = packets.repartitionById(
        get_shuffle_partitions(packets), "bucket"
    ).groupBy("bucket")
    shared_tokens = buckets.applyInArrow(count_bucket, "key long, token long")
    return (
        shared_tokens.repartition("key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )


def estimate_document_frequency(token: Column | str) -> Column:
    """Estimate the number of sets that contain a token from its frequency rank."""
    return F.pow(2, F.shiftright(token, 8 * _NAME_BYTES) / _RANKS_PER_DOUBLING)


@dataclass(frozen=True)
class _ShingleCounter:
    """The map and reduce sides of the shuffle that counts shingles."""

    n: int
    buckets: int
    hot_names: np.ndarray
    hot_counts: np.ndarray

    def pack(self, batches: Batches) -> Batches:
        """Group (text key, shingle) pairs by bucket and pack them into compressed packets."""
        bucketed = map(self._deal, pieces(batches))
        while columns := [
            np.concatenate(parts)
            for parts in zip(*itertools.islice(bucketed, _PIECES_PER_PACKET))
        ]:
            keys, sizes, shingle_ids, buckets = columns
            end_offsets, order = sizes.cumsum(), np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
            parts = np.split(order, bucket_starts)[1:]
            packets = [
                _pack_shingles(
                    keys[end_offsets.searchsorted(part, "right")], shingle_ids[part]
                )
                for part in parts
            ]
            bucket_ids = buckets[order[bucket_starts]].astype(np.int32)
            yield pa.record_batch(
                {"bucket": bucket_ids, "packet": pa.array(packets, pa.binary())}
            )

    def count(self, packets: pa.Table) -> pa.Table:
        """Return the ``key`` and ``token`` of every occurrence of a shared shingle in one bucket."""
        keys, shingle_ids = np.concatenate(
            [_unpack_shingles(packet.as_py()) for packet in packets["packet"]], axis=1
        )
        order = np.argsort(shingle_ids)
        shingle_ids = shingle_ids[order]
        run_starts = np.flatnonzero(mark_run_starts(shingle_ids))
        shingle_ids = shingle_ids[run_starts]
        occurrences = np.diff(run_starts, append=len(order))
        counts = occurrences.copy()
        is_hot = self._is_hot(shingle_ids)
        counts[is_hot] = self.hot_counts[
            np.searchsorted(self.hot_names, shingle_ids[is_hot])
        ]

        shared_idx = np.flatnonzero(counts > 1)
        ranks = (
            (np.log2(counts[shared_idx]) * _RANKS_PER_DOUBLING).round().astype(np.int64)
        )
        tokens = np.repeat(
            ranks << 8 * _NAME_BYTES | shingle_ids[shared_idx], occurrences[shared_idx]
        )
        return pa.table(
            {
                "key": keys[
                    order[
                        concat_ranges(run_starts[shared_idx], occurrences[shared_idx])
                    ]
                ],
                "token": tokens,
            }
        )

    def _deal(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each text's key and set size, and each shingle's id (48-bit hash) and bucket."""
        keys, (hashes, offsets) = batch["key"].to_numpy().copy(), _hash_shingle_sets(
            batch["text"], self.n
        )
        shingle_ids = hashes.view(np.int64) & _NAME_MASK
        sizes = np.diff(offsets)
        partition_hashes = np.where(
            self._is_hot(shingle_ids),
            np.repeat(mix_hash64(keys.view(np.uint64)), sizes),
            hashes,
        )
        buckets = (partition_hashes >> np.uint64(32)) % np.uint64(self.buckets)
        return (
            keys,
            sizes,
            shingle_ids,
            buckets.astype(np.min_scalar_type(self.buckets)),
        )

    def _is_hot(self, shingle_ids: np.ndarray) -> np.ndarray:
        return pc.is_in(shingle_ids, value_set=pa.array(self.hot_names)).to_numpy(
            zero_copy_only=False
        )


def _hash_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, n)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = sizes_to_offsets(counts)
    hashes = words.fingerprints(starts, starts + np.repeat(widths, counts))
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = mark_run_starts(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], sizes_to_offsets(sums(distinct_mask, offsets))


def _summarise_batches(batches: Batches, n: int) -> Batches:
    for batch in pieces(batches, piece_bytes=_SIGHTING_BYTES):
        hashes, offsets = _hash_shingle_sets(batch["text"], n)
        digest_halves = np.column_stack(
            [
                sums(values, offsets, np.uint64)
                for values in (hashes, mix_hash64(hashes))
            ]
        )
        shingle_ids, counts = np.unique(
            hashes.view(np.int64) & _NAME_MASK, return_counts=True
        )
        is_frequent = counts >= _MIN_HOT_COUNT_IN_PIECE
        partial_counts = pa.StructArray.from_arrays(
            [shingle_ids[is_frequent], counts[is_frequent]], ["name", "count"]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "id": batch["id"],
                "size": np.diff(offsets),
                "digest": pa.array(
                    [pair.tobytes() for pair in digest_halves], pa.binary()
                ),
                "sightings": pa.ListArray.from_arrays(
                    [0] + [len(partial_counts)] * len(batch), partial_counts
                ),
            }
        )


def _pack_shingles(keys: np.ndarray, shingle_ids: np.ndarray) -> bytes:
    """Delta-encode the keys and byte-shuffle both arrays so that everything but the hash bits compresses well."""
    entries = np.column_stack([np.diff(keys, prepend=0), shingle_ids]).astype("<i8")
    return zstandard.compress(
        entries.view(np.uint8)[:, : 8 + _NAME_BYTES].T.tobytes(), 1
    )


def _unpack_shingles(packet: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
        8 + _NAME_BYTES, -1
    )
    entries = np.zeros((byte_planes.shape[1], 16), np.uint8)
    entries[:, : len(byte_planes)] = byte_planes.T
    key_deltas, shingle_ids = entries.view("<i8").T
    return np.stack([key_deltas.cumsum(), shingle_ids])
