"""Low-cost preview of the most frequent words in a large corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions.count_sketch import (
    NUM_BUCKETS,
    NUM_PARTS,
    CountSketch,
    bucket_loads,
)
from lexmine.functions.units import to_text
from lexmine.operators.lexicon import top_words
from lexmine.operators.scores import compute_neighbor_entropies, shard_words
from lexmine.session import materialize, ship_package
from lexmine.settings import DEFAULT, Settings

# Initial number of candidate n-grams per requested word, and the factor it grows by on each retry.
_STRINGS_PER_WORD = 32
_WIDENING = 4


def preview_top_words(
    passages: DataFrame, k: int = 1000, settings: Settings = DEFAULT
) -> DataFrame:
    """Return the ``k`` most frequent words of one stitched text: ``word``, ``freq_estimate`` and ``position``.

    The first pass builds a sketch that bounds all counts using hash buckets. The second counts the
    n-grams that may reach a frequency threshold, along with their neighbours. Only those are scored,
    and no context windows are shuffled or sorted. The threshold is lowered until ``k`` words qualify.
    Every word above it is found, so the ranking and counts are exact.

    Args:
        passages: Passages with margins of exactly ``settings.max_len``.
    """
    spark = passages.sparkSession
    text = passages.select("units")
    ship_package(spark)
    sketch = spark.sparkContext.broadcast(build_count_sketch(text, settings.max_len))
    num_candidates = _STRINGS_PER_WORD * k
    while True:
        threshold = max(sketch.value.floor_for(num_candidates), settings.min_count)
        words = shard_words(
            _get_ngrams_above_threshold(text, sketch, threshold, settings), settings
        )
        top_k = materialize(top_words(words.select("word", "freq"), k))
        if threshold == settings.min_count or top_k.count() == k:
            return top_k.withColumnRenamed("freq", "freq_estimate")
        num_candidates *= _WIDENING


def build_count_sketch(text: DataFrame, max_len: int) -> CountSketch:
    """Build a sketch of upper bounds on the counts of all n-grams in ``units``.

    Args:
        text: Passages with margins of exactly ``max_len``.
    """

    def sum_bucket_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = sum(
            np.frombuffer(row.as_buffer(), np.int64)
            for batch in batches
            for row in batch["loads"]
        )
        yield pa.record_batch({"part": [key[0]], "loads": [bucket_counts.tobytes()]})

    schema = "part long, loads binary"
    bucket_counts = np.zeros((max_len, NUM_BUCKETS), np.int64)
    task_counts = text.mapInArrow(partial(bucket_loads, max_len=max_len), schema)
    for part, sums in (
        task_counts.groupBy("part").applyInArrow(sum_bucket_counts, schema).collect()
    ):
        bucket_counts.reshape(NUM_PARTS, -1)[part] = np.frombuffer(sums, np.int64)
    return CountSketch(bucket_counts)


def _get_ngrams_above_threshold(
    text: DataFrame, sketch: Broadcast, threshold: int, settings: Settings
) -> DataFrame:
    """Return the equivalent of ``frequent_ngrams`` with ``threshold`` as the minimum count.

    Entropies may be missing for n-grams that cannot qualify as words.
    """

    def count_partition_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sketch.value.neighbors(batches, threshold, settings.min_cohesion)

    counts = text.mapInArrow(
        count_partition_neighbors, "units binary, feature long, cnt long"
    ).groupBy("units", "feature")
    side = F.when(F.col("feature") % 2 == 0, "L").otherwise("R")
    neighbors = counts.agg(F.sum("cnt").alias("cnt")).withColumns(
        {"shard_id": F.lit(0), "side": side}
    )
    frequent = compute_neighbor_entropies(
        neighbors.withColumnRenamed("units", "gram")
    ).filter(F.col("freq") >= threshold)
    return materialize(frequent.withColumn("gram", to_text("gram")))
