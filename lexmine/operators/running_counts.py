"""Incrementally update ``frequent_ngrams`` as window counts accumulate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions.units import to_text, to_units
from lexmine.operators.joins import Lookup, get_broadcast_limit
from lexmine.operators.ngrams import cumulative_ngrams, window_ngrams
from lexmine.operators.scores import compute_neighbor_entropies
from lexmine.session import materialize
from lexmine.settings import Settings

# When new windows are below this fraction of the total, recounting their n-grams is cheaper than a full merge.
MERGED_SHARE = 1 / 16

# Approximate size of a broadcast n-gram. Used to avoid a large, wasted shuffle deduplicating more than can fit.
_STRING_BYTES = 32


def update_cumulative_ngrams(
    counts: DataFrame,
    new_counts: DataFrame,
    previous_ngrams: DataFrame,
    shard_ids: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Compute ``cumulative_ngrams`` for ``counts``, skipping the full merge when few rows are new.

    Only n-grams in the new windows can have changed. If they can be broadcast, they are
    recounted with a plain scan, and the existing rows are reused for all other n-grams.

    Args:
        new_counts: The rows of ``counts`` that are new.
        previous_ngrams: The ``frequent_ngrams`` of all other rows treated as one text, without ``shard_id``.
    """
    if new_counts.count() < min(
        MERGED_SHARE * counts.count(),
        get_broadcast_limit(new_counts) / _STRING_BYTES / settings.max_len,
    ):
        affected_ngrams = Lookup.of(
            window_ngrams(new_counts, settings.max_len).select("units").distinct()
        )
        if affected_ngrams.small:
            unchanged = affected_ngrams.join(
                previous_ngrams.withColumn("units", to_units("gram")), ["units"], "anti"
            ).drop("units")
            updated = _recompute_ngram_stats(
                affected_ngrams, counts, shard_ids, settings
            )
            return updated.unionByName(
                unchanged.withColumn("shard_id", F.explode(F.lit(list(shard_ids))))
            )
    return cumulative_ngrams(counts, shard_ids, settings)


def _recompute_ngram_stats(
    ngrams: Lookup, counts: DataFrame, shard_ids: Sequence[int], settings: Settings
) -> DataFrame:
    """Recompute cumulative statistics up to each shard for the given n-grams that meet the minimum count.

    Most n-grams are rare, so the first scan only counts and the second aggregates neighbours for the frequent ones.
    Neighbours are not distinguished for n-grams too short to be words.
    """
    all_ngrams = window_ngrams(counts, settings.max_len)
    is_frequent = F.col("freq") >= settings.min_count
    totals = (
        ngrams.join(all_ngrams, ["units"], "semi")
        .groupBy("units")
        .agg(F.sum("weight").alias("freq"))
    )
    occurrences = ngrams.derive(totals.filter(is_frequent).select("units")).join(
        all_ngrams, ["units"], "semi"
    )

    left_neighbor, right_neighbor = (
        F.when(F.col("size") > 1, F.col(side)) for side in ("before", "after")
    )
    sides = F.stack(
        F.lit(2), F.lit("L"), left_neighbor, F.lit("R"), right_neighbor
    ).alias("side", "neighbor")
    target_shards = F.filter(
        F.lit(list(shard_ids)).cast("array<long>"),
        lambda target_id: target_id >= F.col("shard_id"),
    )
    neighbors = occurrences.withColumn("shard_id", F.explode(target_shards)).select(
        "shard_id", "units", "weight", sides
    )
    neighbors = neighbors.groupBy("shard_id", "units", "side", "neighbor").agg(
        F.sum("weight").alias("cnt")
    )
    return materialize(
        compute_neighbor_entropies(
            neighbors.withColumn("gram", to_text("units"))
        ).filter(is_frequent)
    )
