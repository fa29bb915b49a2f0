"""Merging and ranking lexicons: tables of ``word`` and ``freq``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmine.functions.text import is_clean
from lexmine.operators.ordering import running_totals, with_row_number


def frequency_order(freq_col: str = "freq") -> list[Column]:
    """Return the standard lexicon sort order: descending frequency, with ties broken by code point."""
    return [F.desc(freq_col), F.asc("word")]


def most_frequent_value(value: Column | str, freq_col: str) -> Column:
    """Return an aggregate expression for the value with the highest count, taking the lowest value on ties."""
    return F.min(
        F.named_struct(F.lit("rarity"), -F.col(freq_col), F.lit("value"), value)
    )["value"]


def merge_word_counts(shard_words: DataFrame) -> DataFrame:
    """Sum each word's ``freq`` and count the ``shards`` that accepted it."""
    return shard_words.groupBy("word").agg(
        F.sum("freq").alias("freq"), F.count("*").alias("shards")
    )


def rank_words(words: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, each word's 1-based frequency rank in its lexicon."""
    return with_row_number(words, frequency_order(), within)


def rank_with_cumulative_share(words: DataFrame) -> DataFrame:
    """Add ``position`` and ``running_share``, the cumulative share of total frequency including the current word."""
    totals = running_totals(
        words, frequency_order(), {"words": F.lit(1), "freq": F.col("freq")}
    )
    share = (F.col("freq_before") + F.col("freq")) / F.col("freq_total")
    return totals.select(
        *words.columns,
        (F.col("words_before") + 1).alias("position"),
        share.alias("running_share")
    )


def top_words(words: DataFrame, k: int = 1000) -> DataFrame:
    """Return the top ``k`` words with their ``position``, avoiding a full sort."""
    top = words.orderBy(frequency_order()).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(frequency_order())).cast("long")
    )


def filter_valid_entries(
    dictionary: DataFrame, max_len: int, min_len: int = 2
) -> DataFrame:
    """Keep dictionary rows whose ``word`` can occur in cleaned text and is within the length bounds."""
    return dictionary.filter(
        is_clean("word") & F.length("word").between(min_len, max_len)
    )


def get_valid_words(dictionary: DataFrame, max_len: int) -> DataFrame:
    """Return the distinct words that pass ``filter_valid_entries``."""
    return filter_valid_entries(dictionary, max_len).select("word").distinct()


def with_dictionary_flag(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the word has an exact match in the dictionary."""
    entries = dictionary.select("word", F.lit(True).alias("listed")).distinct()
    return words.join(entries, "word", "left").fillna({"listed": False})
