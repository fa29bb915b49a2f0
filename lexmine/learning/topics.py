"""Topic modelling for the words in a lexicon.

The model is a mixture of unigrams (Nigam et al., 2000), fitted by expectation-maximisation (EM). It
is stored as a table with one row per word. Each iteration is a join and two aggregations over all words
and records, so neither has to fit on one machine. If the model is small enough to broadcast, the join
is skipped: each task runs both aggregations on its own records and emits one row per word.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import with_row_number
from lexmine.operators.partitioning import cores
from lexmine.session import materialize, ship_package

# Interpolation weight of the corpus-wide word frequencies in each topic, which prevents zero probabilities.
_SMOOTHING = 0.1
# A record's words are not independent, so their log-likelihood is scaled by _CONFIDENCE / sqrt(word count).
_CONFIDENCE = 2.0
# Sums are rounded to this many decimals so that results do not depend on floating-point summation order.
_DECIMALS = 6


def assign_word_topics(
    occurrences: DataFrame, id_col: str, topics: int = 16, iterations: int = 10
) -> DataFrame:
    """Assign each ``word`` in ``occurrences`` to the dominant ``topic`` of the records that contain it.

    The model gives each record a topic distribution, and these are summed over each word's records.
    ``weight`` is the expected number of those records in the assigned topic, and ``share`` is their fraction.
    ``position`` ranks a topic's words by ``weight * share``, so that the top words are
    both frequent in the topic and specific to it.
    """
    if topics < 1:
        raise ValueError(f"there must be at least 1 topic, got {topics}")
    bags = occurrences.groupBy(F.col(id_col).alias("record"))
    bags = materialize(
        bags.agg(F.array_distinct(F.collect_list("word")).alias("words"))
    )
    record_words = bags.select("record", F.explode("words").alias("word"))

    def map_topics(func: Callable[[int], Column]) -> Column:
        return F.array(*map(func, range(topics)))

    def sum_by_word(posteriors: DataFrame) -> DataFrame:
        sums = map_topics(lambda topic: F.round(F.sum(F.col("mix")[topic]), _DECIMALS))
        record_count = (
            F.sum("records") if "records" in posteriors.columns else F.count("*")
        )
        return materialize(
            posteriors.groupBy("word").agg(
                sums.alias("sums"), record_count.alias("records")
            )
        )

    def run_em_step(model: Lookup) -> Lookup:
        (totals,) = model.table.agg(
            map_topics(lambda topic: F.sum(F.col("sums")[topic]))
        ).first()
        sizes = [1 + round(total or 0) for total in totals]
        background = _SMOOTHING * F.col("records") / sum(sizes)
        log_probs = map_topics(
            lambda topic: F.ln(
                (1 - _SMOOTHING) * F.col("sums")[topic] / sizes[topic] + background
            )
        )
        if encoded:
            return model.derive(
                sum_by_word(
                    encoded.mixes(
                        model.table.select("word", log_probs.alias("logs")), topics
                    )
                )
            )
        records = (
            model.derive(model.table.select("word", log_probs.alias("logs")))
            .join(record_words, ["word"])
            .groupBy("record")
        )
        scores = map_topics(
            lambda topic: _CONFIDENCE
            * F.sum(F.col("logs")[topic])
            / F.sqrt(F.count("*"))
        )
        posteriors = _softmax(
            records.agg(scores.alias("mix"), F.collect_list("word").alias("words"))
        )
        return model.derive(
            sum_by_word(posteriors.select(F.explode("words").alias("word"), "mix"))
        )

    random_init = map_topics(
        lambda topic: (F.pmod(F.xxhash64("record"), F.lit(topics)) == topic).cast(
            "double"
        )
    )
    model = Lookup.of_stored(sum_by_word(record_words.withColumn("mix", random_init)))
    encoded = _EncodedBagsOfWords(bags, model.table) if model.small else None
    for _ in range(iterations):
        model = run_em_step(model)

    weight = F.array_max("sums")
    topic = F.array_position("sums", weight).cast("int")
    share = weight / F.col("records")
    assignments = model.table.select(
        topic.alias("topic"), "word", weight.alias("weight"), share.alias("share")
    )
    return with_row_number(
        assignments,
        [(F.col("weight") * F.col("share")).desc(), "word"],
        within=["topic"],
    )


class _EncodedBagsOfWords:
    """Each record's ``words``, dictionary-encoded against a small sorted lexicon and stored in multi-record blocks."""

    def __init__(self, bags: DataFrame, lexicon: DataFrame) -> None:
        ship_package(bags.sparkSession)
        self._context = bags.sparkSession.sparkContext
        self._words = words_bc = self._context.broadcast(
            lexicon.select("word").toArrow()["word"].combine_chunks().sort()
        )

        def encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for word_lists in (batch["words"] for batch in batches):
                columns = {
                    "sizes": word_lists.value_lengths(),
                    "ranks": pc.index_in(word_lists.flatten(), words_bc.value),
                }
                yield pa.record_batch(
                    {
                        name: [np.asarray(column, "<i4").tobytes()]
                        for name, column in columns.items()
                    }
                )

        bags = bags.select("words").filter(F.size("words") > 0)
        self._blocks = materialize(
            bags.mapInArrow(encode_bags, "sizes binary, ranks binary")
        ).coalesce(cores(bags))

    def mixes(self, model: DataFrame, topics: int) -> DataFrame:
        """Return the record count (``records``) and summed topic posteriors (``mix``) per task and ``word``.

        The model's ``logs`` column holds each word's log-probability under each topic.
        """
        log_probs = (
            model.toArrow()
            .sort_by("word")["logs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        words_bc = self._words
        log_probs_bc = self._context.broadcast(log_probs.reshape(-1, topics).T.copy())

        def sum_posteriors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(log_probs_bc.value)
            counts = np.zeros(len(words_bc.value), np.int64)
            for block in (block for batch in batches for block in zip(*batch.columns)):
                sizes, word_ids = (
                    np.frombuffer(packed.as_buffer(), "<i4").astype(np.intp)
                    for packed in block
                )
                scores = np.stack(
                    [
                        np.add.reduceat(row[word_ids], sizes.cumsum() - sizes)
                        for row in log_probs_bc.value
                    ]
                )
                scores = _CONFIDENCE * scores / np.sqrt(sizes)
                exp_scores = np.exp(scores - scores.max(axis=0))
                for topic, posteriors in enumerate(exp_scores / exp_scores.sum(axis=0)):
                    np.add.at(sums[topic], word_ids, np.repeat(posteriors, sizes))
                np.add.at(counts, word_ids, 1)
            word_sums = pa.ListArray.from_arrays(
                topics * np.arange(len(counts) + 1), sums.T.ravel()
            )
            yield pa.record_batch(
                {"word": words_bc.value, "mix": word_sums, "records": counts}
            ).filter(counts > 0)

        return self._blocks.mapInArrow(
            sum_posteriors, "word string, mix array<double>, records long"
        )


def _softmax(records: DataFrame) -> DataFrame:
    """Convert each record's ``mix`` from log-likelihoods to probabilities."""
    with_max = records.withColumn("peak", F.array_max("mix"))
    exp_scores = with_max.withColumn(
        "mix", F.transform("mix", lambda score: F.exp(score - F.col("peak")))
    )
    with_total = exp_scores.withColumn(
        "total", F.aggregate("mix", F.lit(0.0), lambda acc, value: acc + value)
    )
    return with_total.withColumn(
        "mix", F.transform("mix", lambda value: value / F.col("total"))
    )
