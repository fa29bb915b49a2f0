"""Distributed sorting of a text's context windows using bounded-size range partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmine.functions.alphabet import Alphabet
from lexmine.functions.batches import encode_texts
from lexmine.functions.windows import (
    BLOCK_SCHEMA,
    WINDOW_SCHEMA,
    WindowBatch,
    chunk_passages,
    max_windows_per_task,
)
from lexmine.operators.joins import total
from lexmine.operators.passages import build_passages_locally
from lexmine.session import ship_package

Reducer = Callable[[WindowBatch], Iterator[pa.RecordBatch]]

_SAMPLES_PER_RANGE = 400
_SAMPLED_AT_ONCE = 1 << 16
_WINDOWS_CUT_PER_SAMPLE = 64
_ALPHABET_SAMPLES = 50_000
_PREFIX_HASH_BITS = 27


def map_window_ranges(
    passages: DataFrame,
    max_len: int,
    num_ranges: int,
    reducer: Reducer,
    schema: StructType | str,
    window_filter: Callable[[WindowBatch], WindowBatch] = lambda windows: windows,
) -> DataFrame:
    """Range-partition the passages' context windows and apply ``reducer`` to each range's ``merged`` windows.

    Each task merges its windows map-side and shuffles one packed block per range, so even the most frequent
    window is sent only once per chunk of text. Sampling only affects the range bounds and alphabet encoding.

    Args:
        window_filter: Selects the windows to process.
    """
    ship_package(passages.sparkSession)
    passages = passages.select(
        [
            name
            for name in ("shard_id", "size", "units", "weight")
            if name in passages.columns
        ]
    )
    num_samples = max(_SAMPLES_PER_RANGE * num_ranges, _ALPHABET_SAMPLES)
    window_fraction = (
        min(num_samples / max(total(passages, "size"), 1), 1) if num_ranges > 1 else 0
    )
    passage_fraction = min(float(window_fraction * _WINDOWS_CUT_PER_SAMPLE), 1.0)

    def extract_windows(
        batches: Iterator[pa.RecordBatch], chunk_size: int
    ) -> Iterator[WindowBatch]:
        return (
            window_filter(WindowBatch.of_passages(chunk, max_len))
            for chunk in chunk_passages(batches, chunk_size)
        )

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for windows in extract_windows(batches, _SAMPLED_AT_ONCE):
            count = len(windows.shard)
            yield from windows.take(
                rng.integers(
                    count, size=rng.binomial(count, window_fraction / passage_fraction)
                )
            ).batches()

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = extract_windows(batches, max_windows_per_task(max_len))
        for blocks in map(
            lambda windows: windows.merged().blocks(bounds, alphabet), chunks
        ):
            yield from blocks

    def unpack_and_reduce(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if blocks := list(batches):
            yield from reducer(
                WindowBatch.of_blocks(
                    pa.Table.from_batches(blocks), max_len, alphabet
                ).merged()
            )

    sampled_windows = passages.sample(passage_fraction, seed=1).mapInArrow(
        sample_windows, WINDOW_SCHEMA
    )
    range_starts, alphabet_sample = (
        _get_range_bounds_and_samples(sampled_windows, num_ranges)
        if window_fraction
        else ([], [])
    )
    alphabet = Alphabet.of(
        np.frombuffer(b"".join(alphabet_sample), ">u2").reshape(-1, max_len + 2)[:, :-1]
    )
    bounds = np.array(range_starts[1:], f"S{2 * (max_len + 2)}")
    blocks = passages.mapInArrow(pack_windows, BLOCK_SCHEMA).repartitionById(
        len(bounds) + 1, F.col("range")
    )
    return blocks.mapInArrow(unpack_and_reduce, schema)


def map_whole_shards(
    text: DataFrame, max_len: int, reducer: Reducer, schema: StructType | str
) -> DataFrame:
    """Like ``map_window_ranges``, but without a shuffle. Each shard must be small and lie in a single partition.

    Args:
        text: Passages, or records with offsets, which are converted to passages within each partition.
    """
    ship_package(text.sparkSession)
    has_passages = "units" in text.columns

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_passages(
            batches, max_windows_per_task(max_len) // 8, whole_shards=True
        ):
            passages = chunk if has_passages else build_passages_locally(chunk, max_len)
            yield from reducer(WindowBatch.of_passages(passages, max_len).merged())

    if has_passages:
        return (
            text.select("shard_id", "size", "units")
            .sortWithinPartitions("shard_id")
            .mapInArrow(reduce_partition, schema)
        )
    records = text.filter(F.col("clean") != "").sortWithinPartitions(
        "shard_id", "start"
    )
    return records.select(
        "shard_id", F.length("clean").alias("size"), "clean"
    ).mapInArrow(reduce_partition, schema)


def build_prefix_filter(
    prefixes: DataFrame, prefix_len: int
) -> Callable[[WindowBatch], WindowBatch]:
    """Build a single-hash Bloom filter that keeps windows starting with a ``gram`` of length ``prefix_len``.

    Prefixes are hashed into a fixed-size bitmap, which can be broadcast regardless of their number.
    False positives are possible, but windows that share a prefix are either all kept or all dropped.
    """
    ship_package(prefixes.sparkSession)

    def hash_grams(grams: pa.Array) -> pa.Array:
        return pa.array(
            _hash_prefixes(
                encode_texts(grams)[0].reshape(-1, prefix_len + 1)[:, :prefix_len]
            )
        )

    bits = prefixes.select(F.arrow_udf(hash_grams, "long")("gram").alias("bit"))
    masks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (_PREFIX_HASH_BITS - 6), np.int64)
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    broadcast_bitmap = prefixes.sparkSession.sparkContext.broadcast(bitmap)

    def filter_windows(windows: WindowBatch) -> WindowBatch:
        bit_indices = _hash_prefixes(windows.units[:, :prefix_len])
        return windows.take(
            np.flatnonzero(
                broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
        )

    return filter_windows


def _hash_prefixes(prefixes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(prefixes), np.uint64)
    for characters in prefixes.T:
        hashes = (hashes ^ hashes >> np.uint64(32) ^ characters) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return (hashes >> np.uint64(64 - _PREFIX_HASH_BITS)).astype(np.int64)


def _get_range_bounds_and_samples(
    sample: DataFrame, num_ranges: int
) -> tuple[list[bytes], list[bytes]]:
    """Return the first window of each range and a bounded sample of windows for building the alphabet."""
    sample = sample.select("window").persist()
    try:
        sample_size = max(sample.count(), 1)
        bounds_sample, alphabet_sample = (
            sample.sample(min(n / sample_size, 1.0), 0)
            for n in (_SAMPLES_PER_RANGE * num_ranges, _ALPHABET_SAMPLES)
        )
        range_starts = (
            bounds_sample.repartitionByRange(num_ranges, "window")
            .groupBy(F.spark_partition_id())
            .agg(F.min("window"))
        )
        return (
            sorted(bytes(window) for _, window in range_starts.collect()),
            alphabet_sample.toArrow()["window"].to_pylist(),
        )
    finally:
        sample.unpersist()
