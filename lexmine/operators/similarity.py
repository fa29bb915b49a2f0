"""Approximate nearest neighbor search over words, validated against an exact baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.operators.ordering import top_per_group, with_row_number
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.session import materialize, ship_package

_PAIR_SCHEMA = "word string, other_word string, cosine double"
_FEATURE_BATCH_SIZE = 2048
_STANDARD_ERRORS = 4
# Features are sampled in proportion to their weight raised to this power. It only affects convergence speed.
_FEATURE_SAMPLING_BIAS = 4


def find_similar_words(
    profiles: DataFrame,
    k: int = 5,
    quality: float = 0.95,
    block_words: int = 1024,
    sample_size: int = 512,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors for each word from ``build_word_profiles``.

    Words are sorted by a weighted MinHash signature, which tends to place similar words together,
    and compared within blocks of that ordering. More random orderings are tried until the summed
    cosine similarity reaches ``quality`` times the optimum. This is checked by comparing a random
    sample of words with all others, allowing for sampling error.

    Args:
        block_words: Number of words per block, which bounds memory use per task.
        sample_size: Number of words in the validation sample. If it covers all words, the check is exact.

    Returns:
        One row per ``word`` and neighbor (``other_word``), with its rank (``position``) and exact ``cosine``.
    """
    if block_words < 2 * (k + 1) or not 0 <= quality < 1:
        raise ValueError(
            f"need blocks of at least {2 * (k + 1)} words and a quality below 1"
        )
    ship_package(profiles.sparkSession)
    vectors = materialize(_build_unit_vectors(profiles))
    num_words = vectors.count()
    baseline = _compute_exact_baseline(vectors, k, block_words, sample_size)
    neighbors, seeds = None, range(1)
    while True:
        candidates = _compare_within_blocks(
            vectors, seeds, num_words, max(1, math.ceil(num_words / block_words)), k
        )
        candidates = (
            candidates
            if neighbors is None
            else candidates.unionByName(neighbors.drop("position"))
        )
        neighbors = materialize(
            _select_top_k_neighbors(
                candidates.groupBy("word", "other_word").agg(
                    F.max("cosine").alias("cosine")
                ),
                k,
            )
        )
        if _meets_quality_target(neighbors, baseline, quality, num_words):
            return neighbors.select("word", "other_word", "position", "cosine")
        seeds = range(seeds.stop, 3 * seeds.stop)


def _build_unit_vectors(profiles: DataFrame) -> DataFrame:
    """Collect ``features`` and L2-normalized ``weights`` per ``word``. The alphabet size bounds both arrays."""
    entries = F.sort_array(F.collect_list(F.struct("feature", "cnt")))
    norm = F.sqrt(F.sum(F.pow("cnt", 2)))
    count_vectors = (
        repartition_by_keys(profiles, "word")
        .groupBy("word")
        .agg(entries.alias("cells"), norm.alias("norm"))
    )
    weights = F.transform("cells.cnt", lambda count: count / F.col("norm"))
    return count_vectors.select(
        "word", F.col("cells.feature").alias("features"), weights.alias("weights")
    )


def _compare_within_blocks(
    vectors: DataFrame, seeds: range, num_words: int, num_blocks: int, k: int
) -> DataFrame:
    def build_sampling_key(feature: Column, weight: Column) -> Column:
        """Scale a feature's exponential draw, shared by all words, so that higher weights tend to sort first."""
        feature_hash = F.xxhash64("order", feature)
        scaled_draw = (
            -F.ln((F.shiftrightunsigned(feature_hash, 12) + 0.5) / 2.0**52)
            / weight**_FEATURE_SAMPLING_BIAS
        )
        return F.struct(
            scaled_draw.alias("time"), F.xxhash64(feature_hash).alias("name")
        )

    def compare_block(block: pa.Table) -> pa.Table:
        return _compute_top_k_pairs(block, block, k)

    ranked_features = F.sort_array(
        F.zip_with("features", "weights", build_sampling_key)
    )
    replicated = vectors.withColumn("order", F.explode(F.lit(list(seeds))))
    replicated = replicated.withColumns(
        {
            "winners": F.slice(ranked_features["name"], 1, 3),
            "lot": F.xxhash64("order", "word"),
        }
    )
    ranked_vectors = with_row_number(
        replicated, ["winners", "lot", "word"], within=["order"]
    )
    ranked_vectors = ranked_vectors.selectExpr(
        *vectors.columns,
        "order",
        f"(position - 1) * {num_blocks} DIV {max(num_words, 1)} AS block",
    )
    return (
        repartition_by_keys(ranked_vectors, "order", "block")
        .groupBy("order", "block")
        .applyInArrow(compare_block, _PAIR_SCHEMA)
    )


def _compute_exact_baseline(
    vectors: DataFrame, k: int, block_words: int, sample_size: int
) -> DataFrame:
    """Compute ``best``, the exact sum of the top ``k`` cosine similarities, for each word in a random sample."""
    sample = vectors.orderBy(F.xxhash64("word"), "word").limit(sample_size)
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_words):
                yield from _compute_top_k_pairs(
                    broadcast_sample.value,
                    pa.table(batch[start : start + block_words]),
                    k,
                ).to_batches()

    neighbors = _select_top_k_neighbors(
        vectors.mapInArrow(compare_with_sample, _PAIR_SCHEMA), k
    )
    return materialize(neighbors.groupBy("word").agg(F.sum("cosine").alias("best")))


def _meets_quality_target(
    neighbors: DataFrame, baseline: DataFrame, quality: float, num_words: int
) -> bool:
    cosine_sums = (
        neighbors.join(F.broadcast(baseline), "word")
        .groupBy("word", "best")
        .agg(F.sum("cosine").alias("found"))
    )
    margin = F.col("found") - quality * F.col("best")
    sample_size, mean, stddev = cosine_sums.agg(
        F.count("*"), F.avg(margin), F.stddev_pop(margin)
    ).first()
    return not sample_size or mean >= _STANDARD_ERRORS * stddev * math.sqrt(
        1 / sample_size - 1 / num_words
    )


def _select_top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["word"], [F.desc("cosine"), "other_word"], k)


def _compute_top_k_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Pair each query with its ``k`` nearest candidates, excluding self-matches. Expects unit vectors."""
    cosines = _inner_products(queries, candidates)
    cosines[queries["word"].to_numpy()[:, None] == candidates["word"].to_numpy()] = -1
    k = min(k, len(candidates))
    rows = np.repeat(np.arange(len(queries)), k)
    columns = np.argpartition(-cosines, k - 1)[:, :k].ravel()
    pairs = {
        "word": queries["word"].take(rows),
        "other_word": candidates["word"].take(columns),
    }
    return pa.table({**pairs, "cosine": cosines[rows, columns]}).filter(
        cosines[rows, columns] >= 0
    )


def _inner_products(*tables: pa.Table) -> np.ndarray:
    """Compute pairwise dot products of two sets of sparse vectors, densifying shared features in batches."""
    sparse_vectors = [
        (table["features"].combine_chunks(), table["weights"].combine_chunks())
        for table in tables
    ]
    shared_features = np.intersect1d(
        *(features.flatten() for features, _ in sparse_vectors)
    )
    products = np.zeros([len(table) for table in tables])
    for start in range(0, len(shared_features), _FEATURE_BATCH_SIZE):
        feature_batch = shared_features[start : start + _FEATURE_BATCH_SIZE]
        matrices = []
        for features, weights in sparse_vectors:
            flat_features = features.flatten().to_numpy()
            matrix = np.zeros((len(features), len(feature_batch)))
            rows = np.repeat(np.arange(len(features)), features.value_lengths())
            in_batch = np.isin(flat_features, feature_batch)
            matrix[
                rows[in_batch], feature_batch.searchsorted(flat_features[in_batch])
            ] = weights.flatten().to_numpy()[in_batch]
            matrices.append(matrix)
        products += matrices[0] @ matrices[1].T
    return products
