"""Score and filter candidate words by cohesion and freedom (minimum neighbour entropy)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.units import to_text, code_to_unit
from lexmine.operators.joins import Lookup, bitmap_semi_join
from lexmine.operators.partitioning import repartition_for_row_count
from lexmine.session import materialize
from lexmine.settings import Settings

PROFILE_FEATURES = 1 << 17

# Up to this many frequent n-grams, joining on every prefix and suffix is cheaper than sorting twice.
MAX_JOINED_STRINGS = 50_000

# N-grams that share a first character are spread over salt buckets, one per this many characters in their shard.
_CHARACTERS_PER_GROUP = 20_000_000

# Affixes are hashed into this many buckets, so the bitmap can be broadcast regardless of the number of affixes.
_AFFIX_HASH_BUCKETS = 1 << 26


def freedom() -> Column:
    """Return the smaller of a row's left and right neighbour entropies."""
    return F.least("left_entropy", "right_entropy")


def add_cohesion_scores(
    frequent: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Add ``cohesion`` to n-grams of two or more characters.

    Cohesion is the minimum of ``f(a + b) * N / (f(a) * f(b))`` over all splits. Every prefix and suffix of a
    frequent n-gram is also frequent, so ``frequent`` contains all the required counts.

    Args:
        frequent: The result of ``frequent_ngrams``.
        candidates: The rows of ``frequent`` to score. Defaults to all rows.
    """
    score_all = candidates is None
    candidates = (frequent if score_all else candidates).filter(F.length("gram") > 1)
    num_ngrams = frequent.count()
    if num_ngrams <= MAX_JOINED_STRINGS:
        counts = Lookup.of_stored(
            frequent.selectExpr("shard_id", "gram AS part", "freq AS part_freq")
        )
        if counts.small:
            return _cohesion_by_joining(candidates, counts)
    affixes = frequent.select("shard_id", "gram", "freq")
    affixes = (
        affixes.filter(F.length("gram") < 2)
        if score_all
        else _filter_candidate_affixes(affixes, candidates)
    )
    return _cohesion_by_sorting(candidates, affixes, num_ngrams)


def _filter_candidate_affixes(ngrams: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep n-grams that are a proper prefix or suffix of a candidate, including the empty string.

    Hash collisions may produce a few false positives.
    """
    affix_sizes = F.sequence(F.lit(0), F.length("gram") - 1)
    size = F.col("size")
    exploded = candidates.select(
        "shard_id", "gram", F.explode(affix_sizes).alias("size")
    )
    affixes = exploded.select(
        "shard_id",
        F.explode(F.array(F.left("gram", size), F.right("gram", size))).alias("gram"),
    )
    return materialize(
        bitmap_semi_join(
            ngrams,
            affixes,
            F.pmod(F.xxhash64("shard_id", "gram"), F.lit(_AFFIX_HASH_BUCKETS)),
        )
    )


def _cohesion_by_sorting(
    candidates: DataFrame, affixes: DataFrame, num_ngrams: int
) -> DataFrame:
    """Compute cohesion using two sorts to collect each candidate's prefix and suffix counts.

    An n-gram sorts after all its prefixes and, when reversed, after all its reversed suffixes.
    Every prefix and suffix must be present in ``candidates`` or ``affixes``.
    """
    shard_lengths = Lookup.of(
        affixes.filter(F.col("gram") == "").selectExpr("shard_id", "freq AS _length")
    )
    num_salts = F.ceil(F.col("_length") / _CHARACTERS_PER_GROUP)
    size = F.length("gram")
    hashed_salt = F.array(F.pmod(F.xxhash64(F.substring("gram", 2, 1)), num_salts))
    salt = F.explode(
        F.when(size > 1, hashed_salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
    )
    scored = candidates.withColumn("_wanted", F.lit(True))
    affixes = affixes.filter(size > 0)
    for counts_col in ("_heads", "_tails"):
        ngrams = shard_lengths.join(
            scored.unionByName(affixes, allowMissingColumns=True), ["shard_id"]
        )
        ngrams = ngrams.withColumn("_group", salt).drop("_length")
        ngrams = repartition_for_row_count(
            ngrams, num_ngrams, "shard_id", F.substring("gram", 1, 1), "_group"
        )
        ngrams = ngrams.sortWithinPartitions("shard_id", "gram").withColumn(
            counts_col, _prefix_counts()
        )
        scored = (
            ngrams.filter("_wanted")
            .drop("_group")
            .withColumn("gram", F.reverse("gram"))
        )
        affixes = affixes.withColumn("gram", F.reverse("gram"))
    max_product = F.array_max(
        F.zip_with(
            "_heads",
            F.reverse("_tails"),
            lambda prefix_freq, suffix_freq: prefix_freq.cast("double") * suffix_freq,
        )
    )
    cohesion = F.col("freq") * F.col("_length").cast("double") / max_product
    return shard_lengths.join(scored, ["shard_id"]).select(
        *candidates.columns, cohesion.alias("cohesion")
    )


def _prefix_counts() -> Column:
    """Return the prefix counts of each ``_wanted`` n-gram.

    Requires sorted input: each count is the ``freq`` of the most recent n-gram of that prefix's length.
    """

    def collect_prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_freq_by_size = {}
        for batch in batches:
            sizes, freq, num_prefixes = (
                column.to_numpy() for column in batch.flatten()
            )
            offsets = np.append(0, num_prefixes.cumsum())
            counts = np.zeros(offsets[-1], np.int64)
            for size in range(1, sizes.max(initial=0) + 1):
                prefix_freqs = np.append(
                    last_freq_by_size.get(size, 0), freq[sizes == size]
                )
                longer_idx = np.flatnonzero(num_prefixes >= size)
                counts[offsets[longer_idx] + size - 1], last_freq_by_size[size] = (
                    prefix_freqs[np.cumsum(sizes == size)[longer_idx]],
                    prefix_freqs[-1],
                )
            yield pa.ListArray.from_arrays(offsets, counts)

    size = F.length("gram")
    udf_input = F.struct(
        size.alias("size"),
        "freq",
        F.when(F.col("_wanted"), size - 1).otherwise(0).alias("parts"),
    )
    return F.arrow_udf(collect_prefix_counts, "array<long>").asNondeterministic()(
        udf_input
    )


def _cohesion_by_joining(candidates: DataFrame, counts: Lookup) -> DataFrame:
    # For a split after k characters, side -k is the prefix and side k is the suffix.
    # Side 0 is the empty string, whose count is N.
    side = F.col("side")
    affixes = candidates.withColumn(
        "side", F.explode(F.sequence(1 - F.length("gram"), F.length("gram") - 1))
    )
    affixes = affixes.withColumn(
        "part",
        F.when(side > 0, F.substr("gram", side + 1)).otherwise(F.left("gram", -side)),
    )
    splits = counts.join(affixes, ["shard_id", "part"]).groupBy(
        *candidates.columns, F.abs(side).alias("cut")
    )
    products = splits.agg(F.product("part_freq").alias("product"))

    shard_length = F.max(F.when(F.col("cut") == 0, F.col("product")))
    max_product = F.max(F.when(F.col("cut") > 0, F.col("product")))
    return products.groupBy(candidates.columns).agg(
        (F.col("freq") * shard_length / max_product).alias("cohesion")
    )


def filter_cohesive_candidates(scored: DataFrame, min_cohesion: float) -> DataFrame:
    """Keep the scored n-grams that meet the cohesion threshold."""
    return scored.filter(F.col("cohesion") >= min_cohesion)


def build_neighbor_profiles(profiled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates' profiles from ``profiled_ngrams`` as ``shard_id``, ``gram``, ``feature`` and ``cnt``.

    A feature is an index below ``PROFILE_FEATURES`` that encodes a side and a neighbour.

    Args:
        candidates: The ``shard_id`` and ``gram`` of n-grams with two or more characters. Large candidate sets
            should include ``string_id`` from ``profiled``, which allows filtering without shuffling the profiles.
    """
    join_keys = ["shard_id", "gram"]
    ngrams = profiled.filter(F.length("gram") > 1)
    if "string_id" in candidates.columns:
        matched = bitmap_semi_join(ngrams, candidates, F.col("string_id"))
    else:
        matched = Lookup.of(candidates.select(join_keys)).join(
            ngrams, join_keys, "semi"
        )
    return matched.select(*join_keys, F.inline("profile"))


def build_word_profiles(profiled: DataFrame, settings: Settings) -> DataFrame:
    """Return sparse vectors (``word``, ``feature``, ``cnt``) for the words in one text's ``profiled_ngrams``."""
    words = shard_words(profiled.drop("profile"), settings).withColumnRenamed(
        "word", "gram"
    )
    return build_neighbor_profiles(profiled, words).selectExpr(
        "gram AS word", "feature", "cnt"
    )


def count_neighbors(profiled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the characters adjacent to each candidate (``shard_id``, ``gram``) in ``profiled_ngrams``.

    Adds ``side`` (``L`` or ``R``), ``neighbor`` (empty at a text boundary) and ``cnt``.
    """
    side = F.when(F.col("feature") % 2 == 0, "L").otherwise("R").alias("side")
    neighbor = to_text(code_to_unit(F.shiftright("feature", 1))).alias("neighbor")
    return build_neighbor_profiles(profiled, candidates).select(
        "shard_id", "gram", side, neighbor, "cnt"
    )


def compute_neighbor_entropies(
    neighbors: DataFrame,
    all_distinct: Column | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``count_neighbors`` output into each n-gram's ``freq``, ``left_entropy`` and ``right_entropy``.

    Args:
        all_distinct: Flags rows that represent ``cnt`` distinct neighbours rather than one repeated neighbour.
        extra_aggs: Additional aggregate expressions to compute per n-gram.
    """
    count_per_neighbor = (
        F.col("cnt")
        if all_distinct is None
        else F.when(all_distinct, 1).otherwise(F.col("cnt"))
    )

    def when_side(side: str, value: Column) -> Column:
        return F.when(F.col("side") == side, value)

    def entropy(side: str) -> Column:
        freq = F.sum(when_side(side, F.col("cnt")))
        mean_log_count = (
            F.sum(when_side(side, F.col("cnt") * F.ln(count_per_neighbor))) / freq
        )
        return F.when(
            F.max(when_side(side, count_per_neighbor)) == freq, 0.0
        ).otherwise(F.ln(freq) - mean_log_count)

    return neighbors.groupBy("shard_id", "gram").agg(
        F.sum(when_side("L", F.col("cnt"))).alias("freq"),
        entropy("L").alias("left_entropy"),
        entropy("R").alias("right_entropy"),
        *extra_aggs,
    )


def shard_words(frequent: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``frequent_ngrams`` that qualify as words in each shard, with all their scores.

    The freedom filter runs first because it needs no join and leaves few n-grams to score for cohesion.
    """
    scored = add_cohesion_scores(
        frequent, frequent.filter(freedom() > settings.min_freedom)
    )
    return filter_cohesive_candidates(scored, settings.min_cohesion).select(
        "shard_id",
        F.col("gram").alias("word"),
        "freq",
        "cohesion",
        "left_entropy",
        "right_entropy",
        freedom().alias("freedom"),
    )
