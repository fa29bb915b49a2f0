"""Document quality filtering with rule statistics and an isolation forest (Liu, Ting and Zhou, 2008).

Random splits on the statistics isolate an outlier in few steps, so a short mean path length
indicates an anomaly. The anomaly threshold is calibrated on labelled documents.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.arrays import Batches, coverage_mask, map_batches, pieces, sums
from lexmine.llm.words import Words
from lexmine.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WIDTH = 5
SYMBOLS = "#*$%&|<>"

_SHORT_WORD_BYTES = 3
_SCORE_BINS = 10_000
_BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_marks": string.punctuation,
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_BYTE_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_echo_words",
)

# Forest features as (numerator, denominator) pairs. Repeated n-grams are handled by a separate base rule.
_RATE_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_marks", "n_words"),
    ("n_short_words", "n_words"),
    ("n_echo_words", "n_words"),
)
# Smooth the rates with this many corpus-average words, so that short texts are not flagged by chance.
_PRIOR_WORDS = 50


def compute_rule_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the following counts over its full text, all 0 for null or empty text.

    * ``n_words`` and ``word_chars``: words and the code points in them;
    * ``n_symbols``, ``n_capitals`` and ``n_marks``: characters in ``SYMBOLS``, A to Z and ASCII punctuation;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    * ``n_short_words`` and ``n_echo_words``: words of at most three bytes, and words equal to the next word.

    ``base_failed`` flags texts with fewer than ten words or with over 20% of their words in repeated 5-grams.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    counts = map_batches(
        texts,
        _compute_batch_statistics,
        ", ".join(f"{name} long" for name in ("id", *_COUNT_COLUMNS)),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return counts.withColumn("base_failed", failed).withColumnRenamed("id", id_col)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return the output of ``compute_rule_statistics`` with an ``anomaly`` score from 0 to 1 and a ``kept`` flag.

    A row is kept if it passes the base rules and its score does not exceed the threshold, which
    minimises errors on all labelled rows that pass those rules. Without such rows only the base
    rules apply. Rows with a null or duplicate id are scored normally, identical texts get identical
    results, other columns are ignored, and empty input yields empty output.

    Args:
        labels: Ids labelled 1 (good) or 0 (bad). Nulls are skipped; an id with several labels gets the minimum.
        rows_per_tree: The forest is trained on a seeded sample of at most ``trees * rows_per_tree`` labelled rows.
    """
    statistics = materialize(compute_rule_statistics(docs, id_col, text_col))
    deduped_labels = (
        labels.groupBy(id_col)
        .agg((F.min(F.col(label_col).cast("int")) > 0).alias("good"))
        .dropna()
    )
    passing = statistics.filter(~F.col("base_failed"))
    rates = _build_rate_features(passing)
    labelled = passing.join(deduped_labels, id_col).withColumn("rates", rates)
    sampling_key = F.xxhash64(F.lit(seed), id_col, "rates")
    sample = (
        labelled.orderBy(sampling_key)
        .limit(trees * rows_per_tree)
        .select("rates")
        .toArrow()["rates"]
        .combine_chunks()
    )
    forest = IsolationForest.grow(_as_matrix(sample), trees, rows_per_tree, seed)

    def score_batch(points: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_as_matrix(points)))

    anomaly_udf = F.arrow_udf(score_batch, "double")
    threshold = _calibrate_threshold(
        labelled.select(anomaly_udf("rates").alias("anomaly"), "good")
    )
    scored = statistics.withColumn("anomaly", anomaly_udf(rates))
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, one per array row, where node ``i`` has children ``2i`` and ``2i + 1``.

    An unsplit node has an infinite split threshold in ``cuts``, so all points go to its left child.

    Attributes:
        paths: Path length of a point ending at each node, normalised by the average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree by randomly splitting a subsample until its points are isolated or the depth limit is hit."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        n_leaves = 1 << math.ceil(math.log2(max(sample_size, 2)))
        splits_shape = (trees, n_leaves)
        forest = cls(
            np.zeros(splits_shape, np.int8),
            np.full(splits_shape, np.inf),
            np.zeros((trees, 2 * n_leaves)),
        )

        def split_node(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
            candidate_features = (
                np.flatnonzero(np.ptp(rows, axis=0))
                if len(rows) > 1 and node < n_leaves
                else ()
            )
            if not len(candidate_features):
                leaf = node * n_leaves >> depth
                forest.paths[tree, leaf] = (
                    depth + _average_path_length(len(rows))
                ) / _average_path_length(max(sample_size, 2))
                return
            feature = candidate_features[rng.integers(len(candidate_features))]
            threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            split_node(tree, 2 * node, depth + 1, rows[rows[:, feature] <= threshold])
            split_node(
                tree, 2 * node + 1, depth + 1, rows[rows[:, feature] > threshold]
            )

        for tree in range(trees):
            split_node(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or less for inliers, and closer to 1 for points isolated in fewer splits."""
        rows = np.arange(len(points))
        path_lengths = np.zeros(len(points))
        for features, thresholds, paths in zip(self.features, self.cuts, self.paths):
            nodes = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            path_lengths += paths[nodes]
        return 2 ** -(path_lengths / len(self.paths))


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / rank for rank in range(2, n_points + 1))


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the midpoint of the highest threshold range that minimises errors, using a fixed-size histogram."""
    histogram = scored.groupBy(F.ceil(F.col("anomaly") * _SCORE_BINS)).agg(
        F.sum(F.when(F.col("good"), 1).otherwise(-1))
    )
    gains = np.zeros(_SCORE_BINS + 1)
    for score_bin, gain in histogram.collect():
        gains[score_bin] = gain
    cumulative_gains = np.cumsum(gains)
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    if best_bins[-1] == _SCORE_BINS:
        return 1.0
    return float(
        np.split(best_bins, np.flatnonzero(np.diff(best_bins) > 1) + 1)[-1].mean()
        / _SCORE_BINS
    )


def _build_rate_features(corpus: DataFrame) -> Column:
    totals = corpus.agg(
        *(F.greatest(F.sum(name), F.lit(1)).alias(name) for name in _COUNT_COLUMNS)
    ).first()
    smoothed = {
        name: F.col(name) + _PRIOR_WORDS * totals[name] / totals["n_words"]
        for name in _COUNT_COLUMNS
    }
    return F.array(
        *(
            smoothed[numerator] / smoothed[denominator]
            for numerator, denominator in _RATE_FEATURES
        )
    )


def _as_matrix(rates: pa.Array) -> np.ndarray:
    return rates.flatten().to_numpy().reshape(-1, len(_RATE_FEATURES))


def _compute_batch_statistics(batches: Batches) -> Batches:
    byte_masks = {
        name: np.isin(np.arange(256), list(chars.encode()))
        for name, chars in _BYTE_CLASSES.items()
    }
    for batch in pieces(batches):
        words = Words(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch), dtype=np.uint64), words.counts)
        windows = words.windows(REPEAT_WIDTH)
        bigrams = words.windows(2)
        doc_ngram_keys = (
            words.fingerprints(windows, windows + REPEAT_WIDTH) + doc_indices[windows]
        )
        _, inverse, occurrences = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        word_flags = {
            "n_repeat_words": coverage_mask(
                windows[occurrences[inverse] > 1], REPEAT_WIDTH, len(words)
            ),
            "n_short_words": words.end - words.start <= _SHORT_WORD_BYTES,
            "n_echo_words": coverage_mask(
                bigrams[words.names[bigrams] == words.names[bigrams + 1]], 1, len(words)
            ),
        }
        byte_flags = {name: mask[words.data] for name, mask in byte_masks.items()}
        byte_flags["word_chars"] = words.solid & (words.data & 0xC0 != 0x80)
        counts = {
            "n_words": words.counts,
            "n_dup_lines": [
                _count_duplicate_lines(text or b"")
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            **{name: sums(flags, words.offsets) for name, flags in word_flags.items()},
            **{
                name: sums(flags, words.byte_offsets)
                for name, flags in byte_flags.items()
            },
        }
        yield pa.record_batch(
            {"id": batch["id"], **{name: counts[name] for name in _COUNT_COLUMNS}}
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
