"""Language identification for multilingual documents.

A document is modelled as a sequence of short segments, each drawn from one language. Byte n-grams
give every segment a likelihood under each language, expectation-maximisation (EM) estimates the
mixture proportions, and a per-language penalty selects the number of languages (based on Lui,
Lau and Baldwin, 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lexmine.llm.arrays import (
    Batches,
    as_bytes,
    map_batches,
    sizes_to_offsets,
    pieces,
    concat_ranges,
    slice_by_bytes,
)
from lexmine.llm.rows import field, sanitize_utf8, unwrap_rows, wrap_rows
from lexmine.session import ship_package

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_PART = 1 << 11
_GRAM_BYTES = (2, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SORT_CHUNK_BYTES = 4 << 20
_MAX_BUFFERED_LANGUAGES = 32
_SEGMENT_BYTES = 24
_ITERATIONS = 10
# Interpolation weight of the average model, so that unseen n-grams do not favour any language.
_SMOOTHING = 0.05
# Overlapping n-grams are correlated, so their log-likelihoods are divided by this factor.
_OVERLAP = 3
# Lower bound on a segment's likelihood under any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-6

_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their n-gram bucket log-likelihoods, one row (1 MB) per language."""

    languages: list[str]
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model from per-language n-gram counts over the full texts, skipping rows with no label or no letters.

    Duplicate rows are all counted and other columns are ignored. Empty input yields a model with no languages.

    Raises:
        ValueError: If the number of languages exceeds ``max_languages``, which bounds the model size.
    """
    labelled = docs.select(
        F.col(lang_col).alias("lang"), sanitize_utf8(text_col).alias("text")
    ).filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket long, count long"
    )
    counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    parts = counts.withColumn(
        "part", F.expr(f"bucket DIV {_BUCKETS_PER_PART}")
    ).groupBy("lang", "part")
    return _build_model(
        parts.applyInArrow(
            _pack_bucket_counts, "lang string, part long, counts binary"
        ).collect()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 2.0
) -> DataFrame:
    """Add ``languages`` (with their shares of the full text), ``lang_pred`` (the dominant language) and ``score``.

    The score, from 0 to 1, is the dominant language's share times the confidence in the selected
    language set. Ties are broken by language name. The prediction is ``und`` with a score of 0 if
    the text is null or has no letters, or if the model has no languages. Rows are scored
    independently, so duplicates get identical results, and empty input yields empty output. The
    three output columns overwrite existing columns of the same name; all others are preserved.

    Args:
        penalty: Log-likelihood gain required for each additional language, as a multiple of the
            logarithm of the number of segments.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(texts[chunk], broadcast_model.value, penalty)
                for chunk in slice_by_bytes(texts)
            ]
        )

    # Marked nondeterministic so that filtering on the result does not evaluate the UDF twice.
    predict_udf = F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()
    rows = wrap_rows(docs).withColumn(
        "verdict", predict_udf(sanitize_utf8(field(text_col)))
    )
    return unwrap_rows(
        rows,
        {name: F.col("verdict")[name] for name in ("lang_pred", "score", "languages")},
    )


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every letter byte for each n-gram length, and each text's offsets into them.

    Text is lowercased and non-letter ASCII bytes become spaces. Each n-gram starts one byte before
    its letter, so it captures word boundaries.
    """
    normalised = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    ).cast(pa.string())
    data, offsets = as_bytes(
        pc.binary_join_element_wise(" ", normalised.fill_null(""), "   ", "")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(is_letter, data, np.uint8(0x20))
    positions = np.flatnonzero(is_letter)
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[positions - 1]
    ngrams = (four_grams & np.uint32((1 << 8 * size) - 1) for size in _GRAM_BYTES)
    buckets = [
        (ngram * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        for ngram in ngrams
    ]
    return buckets, np.searchsorted(positions, offsets)


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams, buffering the first languages seen (usually the common ones) per task and flushing the rest."""
    counts: dict[str, np.ndarray] = {}
    for batch in pieces(batches, piece_bytes=_SORT_CHUNK_BYTES):
        for language in batch["lang"].unique().to_pylist():
            for chunk in pieces([batch.filter(pc.equal(batch["lang"], language))]):
                chunk_counts = np.bincount(
                    np.concatenate(_hash_ngrams(chunk["text"])[0]),
                    minlength=_NUM_BUCKETS,
                )
                counts[language] = counts.get(language, 0) + chunk_counts
            if len(counts) > _MAX_BUFFERED_LANGUAGES:
                yield _nonzero_buckets_to_batch(language, counts.pop(language))
    yield from map(_nonzero_buckets_to_batch, counts, counts.values())


def _nonzero_buckets_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "count": counts[buckets],
        }
    )


def _pack_bucket_counts(counts: pa.Table) -> pa.Table:
    """Pack the aggregated ``counts`` of one (lang, part) group, at most one row per bucket, into one binary value."""
    dense = np.bincount(
        counts["bucket"].to_numpy() % _BUCKETS_PER_PART,
        counts["count"].to_numpy(),
        _BUCKETS_PER_PART,
    )
    return counts.select(["lang", "part"])[:1].append_column(
        "counts", pa.array([dense.astype("<f4").tobytes()])
    )


def _build_model(parts: list[Row]) -> LanguageModel:
    """Build a smoothed model from the packed counts. Parts in which a language has no n-grams are absent."""
    languages = sorted({row.lang for row in parts})
    probs = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    for language, part, counts in parts:
        probs[languages.index(language)].reshape(-1, _BUCKETS_PER_PART)[part] = (
            np.frombuffer(counts, "<f4")
        )
    if languages:
        probs /= probs.sum(axis=1, keepdims=True)
        probs = (1 - _SMOOTHING) * probs + _SMOOTHING * (
            probs.mean(axis=0) + 1 / _NUM_BUCKETS
        ) / 2
    return LanguageModel(languages, np.log(probs) / _OVERLAP)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    buckets, offsets = _hash_ngrams(texts)
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    scorable = np.flatnonzero(segment_counts) if model.languages else np.arange(0)
    shares = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    dominant = np.full(len(texts), len(model.languages))
    if len(scorable):
        starts = concat_ranges(offsets[:-1], segment_counts, _SEGMENT_BYTES)
        log_probs = np.stack(
            [
                np.add.reduceat(sum(row[ids] for ids in buckets), starts)
                for row in model.log_likelihoods
            ]
        )
        likelihoods = np.maximum(
            np.exp(log_probs - log_probs.max(axis=0), dtype=np.float64), _MIN_LIKELIHOOD
        )
        proportions, confidence = _Segments(
            likelihoods, segment_counts[scorable]
        ).best_mixtures(penalty)
        shares[scorable], dominant[scorable] = proportions.T, proportions.argmax(axis=0)
        scores[scorable] = np.minimum(proportions.max(axis=0) * confidence, 1)

    labels = pa.array([*model.languages, UNDETERMINED])
    detected = pa.StructArray.from_arrays(
        [labels.take(np.nonzero(shares)[1]), shares[shares > 0]], ["lang", "share"]
    )
    mixtures = pa.ListArray.from_arrays(
        sizes_to_offsets(np.count_nonzero(shares, axis=1)), detected, _MIXTURE_TYPE
    )
    return pa.record_batch(
        {"lang_pred": labels.take(dominant), "score": scores, "languages": mixtures}
    ).to_struct_array()


class _Segments:
    """Segment likelihoods for a document batch. Arrays have a row per language and a column per segment or document."""

    def __init__(self, likelihoods: np.ndarray, counts: np.ndarray) -> None:
        self.likelihoods = likelihoods
        self.counts = counts
        self.starts = sizes_to_offsets(counts)[:-1]

    def best_mixtures(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's proportions over its best language set, and the confidence in that set.

        Languages are added in descending order of their proportion in the full mixture. That mixture's
        likelihood is an upper bound for any set, so the search stops when no larger set can offset its penalty.
        """
        full_mixture, upper_bound = self._fit(
            np.ones((len(self.likelihoods), len(self.counts)), bool)
        )
        ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
        cost = penalty * np.log1p(self.counts)
        monolingual_scores = self._by_document(np.log(self.likelihoods))
        best_mixture = (ranks == 0).astype(float)
        best_score = (monolingual_scores * (ranks == 0)).sum(axis=0)
        for n_extra in range(1, len(self.likelihoods)):
            can_improve = upper_bound - n_extra * cost > best_score
            if not can_improve.any():
                break
            candidates = _Segments(
                self.likelihoods[:, np.repeat(can_improve, self.counts)],
                self.counts[can_improve],
            )
            proportions, score = candidates._fit(ranks[:, can_improve] <= n_extra)
            score -= n_extra * cost[can_improve]
            is_better = score > best_score[can_improve]
            improved = np.flatnonzero(can_improve)[is_better]
            best_mixture[:, improved], best_score[improved] = (
                proportions[:, is_better],
                score[is_better],
            )
        odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
        return best_mixture, (odds * (best_mixture > 0)).sum(axis=0) / odds.sum(axis=0)

    def _fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return the proportions and their log-likelihood."""
        proportions = allowed / allowed.sum(axis=0)
        for _ in range(_ITERATIONS):
            joint = self._joint(proportions)
            proportions = self._by_document(joint / joint.sum(axis=0)) / self.counts
        return proportions, self._by_document(
            np.log(self._joint(proportions).sum(axis=0))
        )

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return np.repeat(proportions, self.counts, axis=1) * self.likelihoods

    def _by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)
