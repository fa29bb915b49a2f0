"""Find words related by spelling, joining on each word's generated variants to avoid all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmine.operators.graph import connected_components
from lexmine.operators.joins import Lookup
from lexmine.operators.lexicon import most_frequent_value, rank_words
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.session import materialize, materialize_table

# Matches any single character; never appears in a word.
_WILDCARD = "?"


def find_containing_words(lexicon: Lookup) -> DataFrame:
    """Pair each ``word`` with every longer word that contains it, as ``container`` and ``container_freq``."""
    containers = lexicon.table.filter(F.length("word") > 2).selectExpr(
        "word AS container", "freq AS container_freq"
    )
    length = F.length("container")

    def get_substrings(size):
        return F.transform(
            F.sequence(F.lit(1), length - size + 1),
            lambda pos: F.substring("container", pos, size),
        )

    substrings = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(2), length - 1), get_substrings))
    )
    return lexicon.join(
        containers.withColumn("word", F.explode(substrings)), ["word"], "semi"
    )


def group_word_families(words: DataFrame) -> DataFrame:
    """Group words into families, the connected components of the substring containment graph.

    Returns each ``word`` with its family's most frequent word as ``head``, ``family_size`` and ``family_freq``.
    """
    lexicon = Lookup.of(words.select("word", "freq"))
    components = connected_components(
        find_containing_words(lexicon).selectExpr(
            "word AS word_a", "container AS word_b"
        )
    )
    members = lexicon.table.join(components, "word", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "word"))
    )
    families = members.groupBy("component").agg(
        most_frequent_value("word", "freq").alias("head"),
        F.count("*").alias("family_size"),
        F.sum("freq").alias("family_freq"),
    )
    return (
        Lookup.of(families)
        .join(members, ["component"])
        .select("word", "head", "family_size", "family_freq")
    )


def find_spelling_variants(words: DataFrame, min_len: int = 3) -> DataFrame:
    """Map each word to the most frequent word at edit distance 1, if that word has a higher frequency.

    Each word is indexed by its full spelling and by every pattern with one character masked. Only the
    top-ranked word is kept per pattern, so hot keys add no extra cost. Patterns are represented by hashes
    and words by their ranks, so the work is linear in word length; each candidate match is then
    verified against the actual words. Returns ``word``, ``freq``, ``standard`` and ``standard_freq``.
    """
    ranked = Lookup.of(
        rank_words(
            materialize(
                words.select("word", "freq").filter(F.length("word") >= min_len)
            )
        )
    )
    patterns = materialize_table(_hash_edit_patterns(ranked.table))

    def explode_patterns(*pattern_cols: str) -> DataFrame:
        return patterns.select(
            "position", F.explode(F.array(*pattern_cols)).alias("pattern")
        ).dropna()

    best_ranks = Lookup.of(
        explode_patterns("masked", "whole")
        .groupBy("pattern")
        .agg(F.min("position").alias("better"))
    )
    rank_pairs = best_ranks.join(
        explode_patterns("masked", "widened", "shortened"), ["pattern"]
    ).filter("better < position")
    canonical_words = ranked.renamed(
        position="better", word="standard", freq="standard_freq"
    )
    word_pairs = canonical_words.join(
        ranked.join(rank_pairs.select("position", "better").distinct(), ["position"]),
        ["better"],
    )
    verified_pairs = word_pairs.filter(
        (F.col("standard_freq") > F.col("freq"))
        & (F.levenshtein("word", "standard", 1) == 1)
    )
    return verified_pairs.groupBy("word", "freq").agg(
        F.min_by("standard", "better").alias("standard"),
        F.max("standard_freq").alias("standard_freq"),
    )


def _hash_edit_patterns(ranked: DataFrame) -> DataFrame:
    """Hash the single-edit patterns at each character index of a word, including the end of the word.

    The patterns are ``masked`` (character replaced by a wildcard), ``widened`` (wildcard inserted before it)
    and ``shortened`` (character deleted), plus the ``whole`` word at the end. A string's hash is the
    XOR of its (character, index) hashes, so each pattern is derived from running prefix and suffix XORs.
    """
    characters = F.posexplode(F.array_append(F.split("word", ""), F.lit(None))).alias(
        "place", "character"
    )
    char_idx = F.col("place")
    has_char = F.col("character").isNotNull()

    def hash_char(shift: int) -> Column:
        return F.when(has_char, F.xxhash64("character", char_idx + shift)).otherwise(0)

    def running_xor(order: Column, shift: int) -> Column:
        preceding_window = (
            Window.partitionBy("position")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.bit_xor(hash_char(shift)).over(preceding_window))

    prefix_hash = running_xor(char_idx.asc(), 0)
    wildcard_hash = F.xxhash64(F.lit(_WILDCARD), char_idx)
    context_hashes = {
        shift: prefix_hash.bitwiseXOR(running_xor(char_idx.desc(), shift))
        for shift in (-1, 0, 1)
    }
    exploded = repartition_by_keys(ranked, "position").select("position", characters)
    return exploded.select(
        "position",
        F.when(has_char, context_hashes[0].bitwiseXOR(wildcard_hash)).alias("masked"),
        context_hashes[1]
        .bitwiseXOR(wildcard_hash)
        .bitwiseXOR(hash_char(1))
        .alias("widened"),
        F.when(has_char, context_hashes[-1]).alias("shortened"),
        F.when(~has_char, prefix_hash).alias("whole"),
    )
