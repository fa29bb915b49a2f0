"""End-to-end word discovery pipelines.

Each pipeline takes raw records, the name of the text column and, if records are concatenated,
a sort order without ties. They differ in how they split the corpus into independently scored texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions.text import clean_keeping_wide, normalize_case_and_width, phrases
from lexmine.functions.units import ENCODING, slice_units, to_text, to_units
from lexmine.operators.corpus import locate, locate_in_shards, shard_by_group
from lexmine.operators.lexicon import most_frequent_value, merge_word_counts, rank_words
from lexmine.operators.matching import Matcher
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.operators.ordering import Order
from lexmine.operators.passages import (
    build_single_shard_passages,
    positions,
    build_passages,
)
from lexmine.operators.scores import shard_words
from lexmine.session import materialize
from lexmine.settings import DEFAULT, Settings


def judge(text: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Apply the frequency, cohesion and freedom filters to each shard of passages or located records.

    See ``shard_words`` for the output columns.
    """
    return shard_words(frequent_ngrams(text, settings), settings)


def discover_words(
    docs: DataFrame, text_col: str, order_by: Order, settings: Settings = DEFAULT
) -> DataFrame:
    """Discover words per shard of ``settings.shard_bytes`` and rank them by total count in the accepting shards.

    Returns ``word``, ``freq`` and ``position``.
    """
    located = locate_in_shards(docs, text_col, order_by, settings.shard_bytes)
    return rank_words(merge_word_counts(judge(located, settings)).drop("shards"))


def discover_words_global(
    docs: DataFrame, text_col: str, order_by: Order, settings: Settings = DEFAULT
) -> DataFrame:
    """Discover words in the whole corpus as one text, including words too rare in any single shard.

    Returns ``word``, ``freq``, ``cohesion``, ``freedom`` and ``position``.
    """
    return rank_words(
        judge(locate(docs, text_col, order_by), settings).select(
            "word", "freq", "cohesion", "freedom"
        )
    )


def discover_words_by_group(
    docs: DataFrame,
    text_col: str,
    order_by: Order,
    group_col: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Build a ranked lexicon for each group of records, regardless of its size. Null forms its own group.

    Returns the group column, ``word``, ``freq`` and ``position``.
    """
    sharded, groups = shard_by_group(docs, group_col)
    words = judge(locate(sharded, text_col, order_by), settings)
    ranked = rank_words(words.select("shard_id", "word", "freq"), within=["shard_id"])
    return groups.join(ranked, ["shard_id"]).select(
        group_col, "word", "freq", "position"
    )


def discover_words_within_phrases(
    docs: DataFrame, text_col: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Discover words that do not span punctuation or record boundaries.

    A phrase boundary should contribute maximum entropy to the freedom score, so each one counts as a
    distinct neighbour. Returns ``word``, ``freq``, ``cohesion`` and ``freedom``.
    """
    records = docs.select(F.explode(phrases(text_col)).alias("clean"))
    frequent = frequent_ngrams(
        build_single_shard_passages(records, settings.max_len),
        settings,
        distinct_edges=True,
    )
    return shard_words(frequent, settings).select("word", "freq", "cohesion", "freedom")


def discover_words_folded(
    docs: DataFrame, text_col: str, order_by: Order, settings: Settings = DEFAULT
) -> DataFrame:
    """Discover words in the whole corpus after normalizing letter case and character width.

    Returns the normalized ``word``, its ``freq``, its number of ``spellings`` and the ``usual_spelling``.
    """
    original = build_passages(
        locate(docs, text_col, order_by, clean_keeping_wide), settings.max_len
    )
    normalized = original.withColumns(
        {
            "written": F.col("units"),
            "units": to_units(normalize_case_and_width(F.decode("units", ENCODING))),
        }
    )
    normalized = materialize(normalized)
    matcher = Matcher(judge(normalized, settings).select("word"), settings.max_len)

    char_positions = positions(normalized).withColumn(
        "written", slice_units("written", F.col("at"), settings.max_len)
    )
    spellings = matcher.occurrences_at(char_positions).groupBy(
        "word", slice_units("written", 0, F.col("size")).alias("spelling")
    )
    return (
        spellings.agg(F.count("*").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum("uses").alias("freq"),
            F.count("*").alias("spellings"),
            most_frequent_value(to_text("spelling"), "uses").alias("usual_spelling"),
        )
    )


def discover_words_recounted(
    docs: DataFrame, text_col: str, order_by: Order, settings: Settings = DEFAULT
) -> DataFrame:
    """Discover words per shard, then recount each accepted word in all shards, including those that rejected it.

    Returns ``word``, the total ``freq``, ``accepted_freq``, ``accepted_shards`` and ``present_shards``.
    """
    passages = build_passages(
        locate_in_shards(docs, text_col, order_by, settings.shard_bytes),
        settings.max_len,
    )
    accepted = merge_word_counts(judge(passages, settings)).toDF(
        "word", "accepted_freq", "accepted_shards"
    )
    occurrences = Matcher(accepted, settings.max_len).occurrences(passages)
    recounted = occurrences.groupBy(accepted.columns).agg(
        F.count("*").alias("freq"), F.count_distinct("shard_id").alias("present_shards")
    )
    return recounted.select(
        "word", "freq", "accepted_freq", "accepted_shards", "present_shards"
    )
