"""Word co-occurrence counts for a small lexicon, packed into blocks to avoid per-row overhead for rare pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import total
from lexmine.operators.partitioning import cores
from lexmine.session import materialize, ship_package

_PAIRS_PER_CHUNK = 4_000_000


def count_frequent_cooccurrences(
    sequences: DataFrame, lexicon: DataFrame, max_distance: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return co-occurrence counts (``meetings``) of at least ``min_count``, and per-word partial sums over all pairs.

    Args:
        lexicon: The distinct ``word`` values in the sequences. Must be small enough to broadcast.
    """
    ship_package(sequences.sparkSession)
    words = sequences.sparkSession.sparkContext.broadcast(
        lexicon.toArrow()["word"].combine_chunks().sort()
    )
    tasks_per_core = 1 + max_distance * total(sequences, F.size("words")) // (
        cores(sequences) * _PAIRS_PER_CHUNK
    )
    num_partitions = tasks_per_core * cores(sequences)
    # Pairs are encoded as ``a * width + b``. This width partitions them by ``a + b``, avoiding skew from frequent words.
    width = num_partitions * (len(words.value) // num_partitions + 1) + 1
    keys_per_partition = width * width // num_partitions + 1

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_encoded_pairs(batches, words.value, max_distance, width):
            keys, counts = np.unique(
                pairs % num_partitions * keys_per_partition + pairs // num_partitions,
                return_counts=True,
            )
            bounds = np.searchsorted(
                keys, keys_per_partition * np.arange(num_partitions + 1)
            )
            partition_ids = np.flatnonzero(np.diff(bounds))
            packed = [
                _encode_counts(keys[row_slice], counts[row_slice])
                for row_slice in map(
                    slice, bounds[partition_ids], bounds[partition_ids + 1]
                )
            ]
            yield pa.record_batch(
                {
                    "part": partition_ids.astype(np.int32),
                    "rows": np.diff(bounds)[partition_ids],
                    "packed": packed,
                }
            )

    def merge_pair_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [
            _decode_counts(block["packed"], block["rows"])
            for batch in batches
            for block in batch.to_pylist()
        ]
        if not blocks:
            return
        keys, counts = np.hstack(blocks)
        blocks.clear()
        keys, inverse = np.unique(keys, return_inverse=True)
        counts, word_ids = np.bincount(inverse, counts).astype(np.int64), np.divmod(
            keys % keys_per_partition * num_partitions + keys // keys_per_partition,
            width,
        )
        word_a, word_b = (
            words.value.take(ids[counts >= min_count]) for ids in word_ids
        )
        yield pa.record_batch(
            {
                "word_a": word_a,
                "word_b": word_b,
                "meetings": counts[counts >= min_count],
            }
        )

    def count_marginals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marginals = np.zeros(len(words.value), np.int64)
        for pairs in _iter_encoded_pairs(batches, words.value, max_distance, width):
            marginals += sum(
                np.bincount(ids, minlength=len(marginals))
                for ids in np.divmod(pairs, width)
            )
        yield pa.record_batch({"word": words.value, "meetings": marginals})

    word_lists = sequences.select("words").dropna()
    blocks = word_lists.mapInArrow(
        pack_partial_counts, "part int, rows long, packed binary"
    ).repartitionById(num_partitions, F.col("part"))
    frequent_pairs = materialize(
        blocks.mapInArrow(
            merge_pair_counts, "word_a string, word_b string, meetings long"
        )
    )
    return frequent_pairs, word_lists.coalesce(cores(word_lists)).mapInArrow(
        count_marginals, "word string, meetings long"
    )


def _iter_encoded_pairs(
    batches: Iterator[pa.RecordBatch], words: pa.Array, max_distance: int, width: int
) -> Iterator[np.ndarray]:
    """Yield one integer-encoded pair per co-occurrence, in chunks of a few million."""
    buffer = []
    for word_lists in (batch["words"] for batch in batches):
        word_ids = (
            pc.index_in(word_lists.flatten(), words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        record_ids = np.repeat(np.arange(len(word_lists)), word_lists.value_lengths())
        for distance in range(1, max_distance + 1):
            low = np.minimum(word_ids[:-distance], word_ids[distance:])
            high = np.maximum(word_ids[:-distance], word_ids[distance:])
            buffer.append(
                (low * width + high)[
                    (record_ids[:-distance] == record_ids[distance:])
                    & (low >= 0)
                    & (low < high)
                ]
            )
            if sum(map(len, buffer)) >= _PAIRS_PER_CHUNK:
                yield np.concatenate(buffer)
                buffer = []
    if sum(map(len, buffer)):
        yield np.concatenate(buffer)


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted keys and their counts. Delta-encoding the keys and transposing bytes gives long zero runs."""
    values = np.stack([np.diff(keys, prepend=0), counts], axis=1, dtype="<i8")
    return pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decode_counts(packed: bytes, num_rows: int) -> np.ndarray:
    raw_bytes = np.frombuffer(pa.decompress(packed, 16 * num_rows, "zstd"), np.uint8)
    deltas, counts = (
        np.ascontiguousarray(raw_bytes.reshape(16, num_rows).T).view("<i8").T
    )
    return np.stack([deltas.cumsum(), counts])
