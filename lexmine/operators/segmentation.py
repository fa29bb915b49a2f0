"""Word segmentation. Input records have a unique ID and their cleaned text in ``clean``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions import lattice
from lexmine.functions.text import clean
from lexmine.operators.joins import total
from lexmine.operators.lexicon import filter_valid_entries, get_valid_words
from lexmine.operators.matching import Matcher
from lexmine.session import materialize


def tokenize(records: DataFrame, id_col: str, matcher: Matcher) -> DataFrame:
    """Replace ``clean`` with ``tokens`` using forward maximum matching, falling back to single characters."""
    return matcher.scan(
        records, id_col, "tokens", lattice.longest_match_tokens, "array<string>"
    ).drop("clean")


def with_words(records: DataFrame, id_col: str, matcher: Matcher) -> DataFrame:
    """Add a ``words`` column with each record's tokens, excluding single characters."""
    return matcher.scan(
        records, id_col, "words", lattice.longest_match_words, "array<string>"
    )


def build_word_sequences(
    records: DataFrame, id_col: str, matcher: Matcher
) -> DataFrame:
    """Replace ``clean`` with ``words`` and materialize the result."""
    return materialize(with_words(records, id_col, matcher).drop("clean"))


def segment_longest_match(
    records: DataFrame, id_col: str, matcher: Matcher
) -> DataFrame:
    """Return each record's space-separated tokens as ``segmented`` and its token count as ``tokens``."""
    return tokenize(records, id_col, matcher).select(
        id_col,
        F.array_join("tokens", " ").alias("segmented"),
        F.size("tokens").cast("long").alias("tokens"),
    )


def segment_best_path(
    records: DataFrame, id_col: str, dictionary: DataFrame, max_len: int
) -> DataFrame:
    """Return each record's most probable segmentation as ``segmented``, with its ``cost``.

    The dictionary needs ``word`` and ``weight`` columns. A token costs ``ln(T / weight)``, where
    ``T`` is the sum of all weights plus one. Out-of-vocabulary characters and entries without
    a positive weight get a weight of 1.
    """
    weight = F.greatest(F.max("weight"), F.lit(1)).cast("double")
    entries = materialize(
        filter_valid_entries(dictionary, max_len, min_len=1)
        .groupBy("word")
        .agg(weight.alias("weight"))
    )
    total_weight = 1 + total(entries, "weight")
    costs = entries.select("word", F.ln(total_weight / F.col("weight")).alias("cost"))
    # Safe to collect: at most one row for each of the 20,964 word characters.
    character_costs = dict(costs.filter(F.length("word") == 1).collect())

    matched = Matcher(costs.filter(F.length("word") > 1), max_len).with_matches(
        records, id_col, "cost"
    )
    segmented = matched.select(
        id_col,
        lattice.min_cost_segmentation(
            "clean", "matches", character_costs, math.log(total_weight)
        ).alias("cut"),
    )
    return segmented.select(
        id_col, F.array_join("cut.tokens", " ").alias("segmented"), "cut.cost"
    )


def compute_lexicon_coverage(
    records: DataFrame,
    id_col: str,
    group_col: str,
    dictionary: DataFrame,
    words: DataFrame,
    max_len: int,
) -> DataFrame:
    """Count how many of each group's ``chars`` are covered by a word match.

    ``covered_before`` uses only the dictionary; ``covered_after`` also includes ``words``.
    """
    entries = get_valid_words(dictionary, max_len).withColumn("listed", F.lit(True))
    combined_lexicon = (
        entries.union(words.select("word", F.lit(False)))
        .groupBy("word")
        .agg(F.bool_or("listed").alias("listed"))
    )

    def count_covered_chars(matches: Column) -> Column:
        return F.length("clean") - F.length(
            F.array_join(lattice.find_unmatched_runs("clean", matches), "")
        )

    counts = {
        "chars": F.length("clean"),
        "covered_before": count_covered_chars(
            F.filter("matches", lambda match: match["listed"])
        ),
        "covered_after": count_covered_chars(F.col("matches")),
    }
    record_coverage = (
        Matcher(combined_lexicon, max_len)
        .with_matches(records, id_col, "listed")
        .withColumns(counts)
    )
    return record_coverage.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def extract_unknown_fragments(
    records: DataFrame, id_col: str, matcher: Matcher
) -> DataFrame:
    """Explode ``clean`` into one row per ``fragment``: a maximal unmatched run of valid word length."""
    runs = lattice.find_unmatched_runs("clean", "matches")
    fragments = (
        matcher.with_matches(records, id_col)
        .withColumn("fragment", F.explode(runs))
        .drop("clean", "matches")
    )
    return fragments.filter(F.length("fragment").between(2, matcher.max_len))


def clean_gold_sentences(sentences: DataFrame) -> DataFrame:
    """Clean the gold-standard tokens in ``pieces``, drop empty ones and concatenate the rest into ``clean``."""
    gold_tokens = F.array_remove(
        F.transform(F.coalesce("pieces", F.array()), clean), ""
    )
    return sentences.withColumn("pieces", gold_tokens).withColumn(
        "clean", F.array_join("pieces", "")
    )


def evaluate_segmentation(
    sentences: DataFrame, id_col: str, group_col: str, matcher: Matcher
) -> DataFrame:
    """Evaluate longest-match tokenization against the gold-standard tokens in ``pieces``.

    Returns the gold (``marked``), ``predicted`` and ``correct`` token counts and the ``f1`` score per group.
    """
    tokenized = tokenize(clean_gold_sentences(sentences), id_col, matcher)
    matching_spans = F.array_intersect(
        lattice.token_spans("pieces"), lattice.token_spans("tokens")
    )
    counts = {
        "marked": F.size("pieces"),
        "predicted": F.size("tokens"),
        "correct": F.size(matching_spans),
    }
    totals = (
        tokenized.withColumns(counts)
        .groupBy(group_col)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    return totals.withColumn(
        "f1", F.try_divide(2 * F.col("correct"), F.col("marked") + F.col("predicted"))
    )
