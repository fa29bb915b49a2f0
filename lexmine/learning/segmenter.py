"""A word segmenter that predicts whether each gap between two characters is a word boundary.

Each gap is described by five short contexts. For each context, the features are its frequency and
entropies in unlabelled text, and how often annotators labelled the gap as a boundary (``cuts``) or
not (``joins``). A logistic regression combines these features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.batches import split_batches, encode_texts, get_text_slices
from lexmine.functions.text import BOUNDARY_MARKER
from lexmine.learning.contexts import (
    CONTEXTS,
    ContextTable,
    compute_gaps_and_keys,
    encode_context_key,
)
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.operators.partitioning import materialize_in_stable_order
from lexmine.operators.passages import build_single_shard_passages
from lexmine.session import materialize, ship_package
from lexmine.settings import Settings

_UNLABELLED_SETTINGS = Settings(max_len=2, min_count=3)
_CONTEXT_STAT_COLUMNS = ("freq", "left_entropy", "right_entropy", "cuts", "joins")


@dataclass(frozen=True)
class Segmenter:
    """Predicts a word boundary at each gap where ``bias`` plus the summed ``score`` of its contexts is positive."""

    scores: DataFrame
    bias: float

    @classmethod
    def fit(cls, sentences: DataFrame, id_col: str, unlabelled: DataFrame) -> Segmenter:
        """Fit the model on the output of ``clean_gold_sentences`` and on records of unlabelled ``clean`` text."""
        sentences = sentences.select(id_col, "clean", "pieces")
        context_stats = materialize(
            _compute_context_stats(_extract_labelled_gaps(sentences), unlabelled)
        )
        score, bias = _fit_context_scorer(sentences, id_col, context_stats)
        usage_count = F.greatest("uses", "freq").alias("uses")
        return cls(
            context_stats.select("context", "key", score.alias("score"), usage_count),
            bias,
        )

    @cached_property
    def _table(self) -> ContextTable:
        return ContextTable(self.scores, ["score"])

    def segment(self, records: DataFrame, id_col: str) -> DataFrame:
        """Replace ``clean`` with ``segmented``, the same text with a space at each predicted word boundary."""
        lookup, bias = self._table.reader(), self.bias

        def segment_texts(texts: pa.Array, rare: pa.Array) -> pa.Array:
            segmented = []
            for rows in get_text_slices(texts):
                codes, _ = encode_texts(texts[rows])
                gaps, scores = lookup(codes, rare[rows])
                spaced = np.insert(codes, gaps[bias + sum(scores)[:, 0] > 0], ord(" "))
                segmented += (
                    spaced.tobytes().decode("utf-16-le").split(BOUNDARY_MARKER)[:-1]
                )
            return pa.array(segmented, pa.string())

        segmented = F.arrow_udf(segment_texts, "string")("clean", "rare")
        return (
            self._table.with_rare(records, id_col)
            .withColumn("segmented", segmented)
            .drop("clean", "rare")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.scores.write.parquet(f"{path}/scores")
        one_row = self.scores.sparkSession.range(1, numPartitions=1)
        one_row.select(F.lit(self.bias).alias("bias")).write.parquet(f"{path}/bias")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmenter:
        """Load a model written by ``save``."""
        scores = spark.read.parquet(f"{path}/scores")
        if "uses" not in scores.columns:
            raise ValueError(
                f"the model at {path} has hashed keys and must be fitted again"
            )
        return cls(scores, spark.read.parquet(f"{path}/bias").first().bias)


def _compute_gap_labels(sentences: pa.RecordBatch, gaps: np.ndarray) -> np.ndarray:
    """Label each gap in the sentences' ``encode_texts`` codes: 1 if a gold segment starts there, otherwise 0."""
    pieces = sentences["pieces"]
    sentence_idx = np.repeat(np.arange(len(pieces)), pieces.value_lengths())
    return np.isin(
        gaps, pc.utf8_length(pieces.flatten()).to_numpy().cumsum() + sentence_idx
    ).astype(np.int64)


def _extract_labelled_gaps(sentences: DataFrame) -> DataFrame:
    """Return one row per gap in the gold sentences, with its ``label`` and the key of each context."""
    ship_package(sentences.sparkSession)

    def label_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            gaps, keys = compute_gaps_and_keys(encode_texts(batch["clean"])[0])
            contexts = {
                name: keys[length][gaps + start]
                for name, (start, length) in CONTEXTS.items()
            }
            yield pa.record_batch(
                {"label": _compute_gap_labels(batch, gaps), **contexts}
            )

    return sentences.mapInArrow(
        label_gaps, ", ".join(f"{name} long" for name in ("label", *CONTEXTS))
    )


def _compute_context_stats(gaps: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Compute corpus statistics and label counts per ``context`` and ``key``; ``uses`` is the labelled gap count."""
    label_counts = (
        gaps.unpivot("label", list(CONTEXTS), "context", "key")
        .groupBy("context", "key")
        .agg(F.sum("label").alias("cuts"), F.sum(1 - F.col("label")).alias("joins"))
    )
    lengths = _build_context_map([length for _, length in CONTEXTS.values()])
    ngram_stats = (
        frequent_ngrams(
            build_single_shard_passages(unlabelled, _UNLABELLED_SETTINGS.max_len),
            _UNLABELLED_SETTINGS,
            distinct_edges=True,
        )
        .select("*", F.explode(lengths).alias("context", "length"))
        .filter("length = length(gram)")
        .withColumn("key", encode_context_key("gram"))
    )
    joined = label_counts.join(ngram_stats, ["context", "key"], "full")
    context_stats = joined.select("context", "key", *_CONTEXT_STAT_COLUMNS).fillna(0)
    return context_stats.withColumn("uses", F.col("cuts") + F.col("joins"))


def _fit_context_scorer(
    sentences: DataFrame, id_col: str, context_stats: DataFrame
) -> tuple[Column, float]:
    """Fit on all labelled gaps and return a score expression for ``_compute_context_stats`` rows, and the bias."""
    num_positive, num_negative = context_stats.agg(
        F.sum("cuts"), F.sum("joins")
    ).first()
    if not (num_positive and num_negative):
        return F.lit(0.0), 1.0 if num_positive else -1.0
    table = ContextTable(context_stats.filter("uses > 0"), _CONTEXT_STAT_COLUMNS)
    lookup = table.reader()

    def get_gap_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            gaps, stats = lookup(encode_texts(batch["clean"])[0], batch["rare"])
            columns = (
                pa.StructArray.from_arrays(list(values.T), _CONTEXT_STAT_COLUMNS)
                for values in stats
            )
            yield pa.record_batch(
                {
                    "label": _compute_gap_labels(batch, gaps),
                    **dict(zip(CONTEXTS, columns)),
                }
            )

    fields = ", ".join(f"{name}: double" for name in _CONTEXT_STAT_COLUMNS)
    schema = ", ".join(
        ["label long", *(f"{name} struct<{fields}>" for name in CONTEXTS)]
    )
    gaps = materialize_in_stable_order(
        table.with_rare(sentences, id_col), id_col
    ).mapInArrow(get_gap_stats, schema)
    # Subtract each gap's own label from its counts (leave-one-out) to avoid target leakage.
    label = F.col("label")
    features = F.array(
        *(
            feature
            for name in CONTEXTS
            for feature in _build_context_features(F.col(name), label, 1 - label)
        )
    )
    examples = gaps.select("label", array_to_vector(features).alias("features"))

    model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(examples)
    weights = _build_context_map(
        model.coefficients.toArray().reshape(len(CONTEXTS), -1).tolist()
    )[F.col("context")]
    terms = (
        weights[index] * feature
        for index, feature in enumerate(
            _build_context_features(F.struct(*_CONTEXT_STAT_COLUMNS))
        )
    )
    return sum(terms), model.intercept


def _build_context_map(values: list) -> Column:
    """Build a map column from context names to ``values``, given in ``CONTEXTS`` order."""
    return F.map_from_arrays(F.lit(list(CONTEXTS)), F.lit(values))


def _build_context_features(
    stats: Column, held_out_cuts: Column | int = 0, held_out_joins: Column | int = 0
) -> list[Column]:
    """Build the feature columns for one context. All features are 0 for an unseen context."""
    freq, left_entropy, right_entropy, cuts, joins = (
        F.zeroifnull(stats[name]) for name in _CONTEXT_STAT_COLUMNS
    )
    return [
        F.signum(freq),
        F.log1p(freq),
        left_entropy,
        right_entropy,
        F.log1p(2 * (cuts - held_out_cuts)),
        F.log1p(2 * (joins - held_out_joins)),
    ]
