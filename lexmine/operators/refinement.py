"""Refine a lexicon by iteratively re-segmenting the corpus with it."""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions import lattice
from lexmine.functions.batches import split_batches
from lexmine.functions.trie import Trie
from lexmine.operators.joins import Lookup, total
from lexmine.operators.matching import Matcher, attach_matches
from lexmine.operators.partitioning import cores, repartition_by_keys
from lexmine.operators.segmentation import tokenize, with_words
from lexmine.session import materialize, materialize_table, ship_package
from lexmine.settings import DEFAULT, Settings

_PAIR_COLUMNS = ("left_token", "right_token")


def refine_lexicon(
    records: DataFrame, id_col: str, matcher: Matcher, min_uses: int
) -> DataFrame:
    """Segment by longest match and drop words used fewer than ``min_uses`` times, repeating until convergence.

    Returns the matcher's lexicon with ``dropped_round`` (null for retained words) and ``uses``, the
    word's count in the last segmentation round that included it.

    A record's segmentation changes only if it used a dropped word, and dropped words are rare. Only the
    first round segments every record; later rounds re-segment the affected ones and apply count deltas.
    """

    def get_usage_deltas(segmented: DataFrame, sign: int) -> DataFrame:
        return segmented.select(
            F.explode_outer("words").alias("word"), F.lit(sign).alias("change")
        )

    record_id = F.monotonically_increasing_id().alias("record")
    segmentations = materialize(
        with_words(records, id_col, matcher).select(record_id, "clean", "words")
    )
    retained = matcher.lexicon.table.withColumn("uses", F.lit(0))
    deltas = get_usage_deltas(segmentations, 1)
    dropped_by_round = []
    for round_no in itertools.count(1):
        net_deltas = (
            deltas.groupBy("word")
            .agg(F.sum("change").alias("change"))
            .hint("shuffle_hash")
        )
        usage_counts = retained.join(net_deltas, "word", "left").withColumn(
            "uses", F.col("uses") + F.zeroifnull("change")
        )
        usage_counts = materialize_table(usage_counts.drop("change"))
        dropped = usage_counts.filter(F.col("uses") < min_uses)
        retained = usage_counts.filter(F.col("uses") >= min_uses)
        if dropped.isEmpty():
            return reduce(
                DataFrame.union,
                dropped_by_round,
                usage_counts.withColumn("dropped_round", F.lit(None).cast("int")),
            )
        dropped_by_round.append(dropped.withColumn("dropped_round", F.lit(round_no)))

        occurrences = segmentations.select(
            "record", "clean", F.explode("words").alias("word")
        )
        affected_records = (
            matcher.lexicon.derive(dropped.filter("uses > 0"))
            .join(occurrences, ["word"], "semi")
            .drop("word")
        )
        before = materialize(
            with_words(
                repartition_by_keys(affected_records, "record").distinct(),
                "record",
                matcher,
            )
        )
        matcher = Matcher(retained.select("word"), matcher.max_len)
        after = materialize(with_words(before.drop("words"), "record", matcher))
        segmentations = segmentations.unionByName(after)
        deltas = get_usage_deltas(after, 1).union(get_usage_deltas(before, -1))


def fit_word_probabilities(
    records: DataFrame, id_col: str, matcher: Matcher, iterations: int = 5
) -> DataFrame:
    """Fit a unigram model by expectation-maximisation and return each ``token`` with its ``probability``.

    The vocabulary is every character plus the matcher's words, which must have their raw ``freq``. Each
    iteration weights every segmentation of every record by the current model and applies add-one
    smoothing to the expected token counts.
    """
    spans = _count_distinct_spans(records, id_col, matcher)
    characters = spans.select(
        "stretch", "copies", F.posexplode(F.split("clean", "")).alias("offset", "word")
    )
    raw_counts = matcher.lexicon.table.select("word", "freq").union(
        characters.select("word", "copies")
    )
    model = Lookup.of(
        raw_counts.groupBy("word").agg(F.sum("freq").cast("double").alias("mass"))
    )
    if not model.small:
        occurrences = materialize(
            matcher.occurrences_in(spans).select("stretch", "offset", "size", "word")
        )
        tokens = occurrences.unionByName(
            characters.drop("copies").withColumn("size", F.lit(1))
        )

    for _ in range(iterations):
        expected_counts = (
            _expected_counts_by_broadcast(spans, model)
            if model.small
            else _expected_counts_by_join(spans, tokens, model)
        )
        smoothed_counts = expected_counts.union(
            model.table.withColumn("mass", F.lit(1.0))
        )
        model = model.derive(
            materialize(
                smoothed_counts.groupBy("word").agg(F.sum("mass").alias("mass"))
            )
        )

    probability = F.col("mass") / total(model.table, "mass")
    return model.table.select(
        F.col("word").alias("token"), probability.alias("probability")
    )


def find_compound_phrases(
    records: DataFrame,
    id_col: str,
    matcher: Matcher,
    settings: Settings = DEFAULT,
    iterations: int = 3,
) -> DataFrame:
    """Iteratively merge adjacent tokens that meet the count and cohesion thresholds.

    Returns each iteration's qualifying pairs: ``round_no``, ``left_token``, ``right_token``,
    ``freq`` and ``cohesion``.
    """
    tokenized = tokenize(records, id_col, matcher)
    compounds_by_round = []
    for round_no in range(1, iterations + 1):
        tokenized = materialize(tokenized)
        bigrams = tokenized.select(
            id_col, "tokens", F.posexplode("tokens").alias("offset", "left_token")
        )
        bigrams = bigrams.withColumn(
            "right_token", F.get("tokens", F.col("offset") + 1)
        ).drop("tokens")
        compounds = Lookup.of(_filter_qualifying_pairs(bigrams, settings))
        compounds_by_round.append(
            compounds.table.select(F.lit(round_no).alias("round_no"), "*")
        )

        mergeable_pairs = compounds.join(bigrams, _PAIR_COLUMNS, "semi").withColumn(
            "size", F.lit(2)
        )
        matched = attach_matches(tokenized, mergeable_pairs, id_col)
        tokenized = matched.select(
            id_col, lattice.merge_matched_tokens("tokens", "matches").alias("tokens")
        )
    return reduce(DataFrame.union, compounds_by_round)


def _filter_qualifying_pairs(bigrams: DataFrame, settings: Settings) -> DataFrame:
    """Return the token pairs that meet the count and cohesion thresholds.

    Args:
        bigrams: One row per token occurrence as ``left_token``, with the next token or null as ``right_token``.
    """
    token_counts = Lookup.of(
        bigrams.groupBy("left_token").agg(F.count("*").alias("left_count"))
    )
    pairs = bigrams.dropna().groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("freq"))
    pairs = token_counts.join(
        pairs.filter(F.col("freq") >= settings.min_count), ["left_token"]
    )
    pairs = token_counts.renamed(
        left_token="right_token", left_count="right_count"
    ).join(pairs, ["right_token"])
    count_product = F.col("left_count").cast("double") * F.col("right_count")
    cohesion = (
        F.col("freq") * float(total(token_counts.table, "left_count")) / count_product
    )
    return pairs.filter(cohesion >= settings.min_cohesion).select(
        *_PAIR_COLUMNS, "freq", cohesion.alias("cohesion")
    )


def _expected_counts_by_broadcast(spans: DataFrame, model: Lookup) -> DataFrame:
    """Compute the expected count (``mass``) of each ``word``, summed per task, for a broadcastable model."""
    words, mass = (
        column.combine_chunks()
        for column in model.table.select("word", "mass").toArrow().columns
    )
    word_metadata = {
        "number": pa.array(np.arange(len(words))),
        "cost": pa.array(np.log(np.sum(mass.to_numpy()) / mass)),
    }
    broadcast_model = spans.sparkSession.sparkContext.broadcast(
        (words, Trie(words, word_metadata))
    )
    ship_package(spans.sparkSession)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words, trie = broadcast_model.value
        expected_counts = np.zeros(len(words))
        for batch in split_batches(batches):
            matches = trie.matches(batch["clean"])
            marginals = lattice.compute_match_marginals(
                batch["clean"], matches
            ).values.to_numpy()
            span_counts = np.repeat(batch["copies"].to_numpy(), matches.value_lengths())
            np.add.at(
                expected_counts,
                matches.values.field("number").to_numpy(),
                marginals * span_counts,
            )
        yield pa.record_batch({"word": words, "mass": expected_counts})

    return (
        spans.select("clean", "copies")
        .coalesce(cores(spans))
        .mapInArrow(compute_expected_counts, "word string, mass double")
    )


def _expected_counts_by_join(
    spans: DataFrame, tokens: DataFrame, model: Lookup
) -> DataFrame:
    """Compute the expected count (``mass``) of each ``word`` occurrence in ``tokens``, for a model of any size."""
    tokens_with_cost = model.join(tokens, ["word"]).withColumn(
        "cost", F.ln(total(model.table, "mass") / F.col("mass"))
    )

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = pa.concat_arrays([batch["matches"]])
            marginals = lattice.compute_match_marginals(
                batch["clean"], matches
            ).values.to_numpy()
            span_counts = np.repeat(batch["copies"].to_numpy(), matches.value_lengths())
            yield pa.record_batch(
                {
                    "word": matches.flatten().field("word"),
                    "mass": marginals * span_counts,
                }
            )

    ship_package(spans.sparkSession)
    return attach_matches(
        spans, tokens_with_cost, "stretch", "word", "cost"
    ).mapInArrow(compute_expected_counts, "word string, mass double")


def _count_distinct_spans(
    records: DataFrame, id_col: str, matcher: Matcher
) -> DataFrame:
    """Split the corpus into spans and deduplicate them, storing each span's occurrence count in ``copies``.

    Spans are short and repeat far more often than records, so iterating over them costs a
    fraction of a full pass over the text.
    """
    record_spans = matcher.scan(
        records, id_col, "stretches", lattice.stretches, "array<string>"
    )
    span_counts = (
        record_spans.select(F.explode_outer("stretches").alias("clean"))
        .groupBy("clean")
        .count()
        .dropna()
    )
    return materialize(
        span_counts.select(
            F.monotonically_increasing_id().alias("stretch"),
            "clean",
            F.col("count").alias("copies"),
        )
    )
