"""Type-ahead suggestions from a lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.operators.lexicon import frequency_order
from lexmine.operators.ordering import top_per_group
from lexmine.session import materialize


def build_word_completions(words: DataFrame, k: int = 10) -> DataFrame:
    """Build a prefix index of the ``k`` most frequent words that start with each ``prefix``.

    Returns ``prefix``, ``word``, its 1-based ``position``, its ``freq`` and the total number of ``matches``,
    including those outside the top ``k``. A word is a prefix of itself. The top-k limit and partial
    counts are computed before the shuffle, so very common prefixes do not cause skew.
    """
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("word")), lambda length: F.left("word", length)
    )
    entries = materialize(words.select("word", "freq")).withColumn(
        "prefix", F.explode(prefixes)
    )
    counts = entries.groupBy("prefix").agg(F.count("*").alias("matches"))
    top_words = top_per_group(entries, ["prefix"], frequency_order(), k).join(
        counts, "prefix"
    )
    return top_words.select("prefix", "word", "position", "freq", "matches")


def suggest(completions: DataFrame, prefix: str) -> list[str]:
    """Return the suggestions for ``prefix`` in rank order. Reads one row group if the table is sorted by prefix."""
    return [
        row.word
        for row in completions.filter(F.col("prefix") == prefix)
        .orderBy("position")
        .collect()
    ]
