"""Counting character n-grams.

A ``text`` argument holds either passages, with margins of at least the maximum n-gram length, or
records with shard offsets, which are concatenated before counting.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexmine.functions.tally import RARE, NGRAM_STATS_SCHEMA, NgramAggregator
from lexmine.functions.text import BOUNDARY_MARKER
from lexmine.functions.units import ENCODING, slice_units, to_text
from lexmine.functions.windows import WINDOW_SCHEMA, WindowBatch, max_windows_per_task
from lexmine.operators.joins import Lookup, total
from lexmine.operators.partitioning import cores
from lexmine.operators.passages import substring_at_offset, positions, build_passages
from lexmine.operators.scores import compute_neighbor_entropies
from lexmine.operators.window_ranges import (
    map_whole_shards,
    map_window_ranges,
    build_prefix_filter,
)
from lexmine.session import materialize, materialize_table, ship_package
from lexmine.settings import Settings
from lexmine.sources.sorted_files import map_key_ranges

# Larger inputs get more tasks rather than larger ones, to avoid spilling.
MIN_WINDOWS_PER_TASK = 40_000

# Maximum length of a shard processed by a single task.
MAX_UNSPLIT_SHARD_SIZE = 4_500_000

_PREFIX_SIZE = 8
_NGRAM_STATS_SPARK_SCHEMA = from_arrow_schema(NGRAM_STATS_SCHEMA)
_COMPACT_PARQUET_OPTIONS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def ngrams(passages: DataFrame, min_len: int, max_len: int) -> DataFrame:
    """Return ``gram`` and ``gram_len`` for each occurrence of an n-gram of ``min_len`` to ``max_len`` characters."""
    rows = (
        positions(passages)
        .withColumn("ahead", to_text(substring_at_offset(0, max_len)))
        .drop("units", "at")
    )
    available_len = F.length("ahead")
    rows = rows.withColumn(
        "gram_len",
        F.explode(
            F.when(available_len >= min_len, F.sequence(F.lit(min_len), available_len))
        ),
    )
    return rows.withColumn("gram", F.left("ahead", "gram_len")).drop("ahead")


def ngram_counts(text: DataFrame, max_len: int) -> DataFrame:
    """Return ``shard_id``, ``gram`` and ``freq`` for all n-grams up to length ``max_len``, with no minimum count."""
    aggregator = NgramAggregator(max_len, min_count=1, neighbors=False)
    counts = _finalize_statistics(_aggregate_ngrams(text, aggregator), aggregator)
    return counts.where(F.col("gram") != "").select("shard_id", "gram", "freq")


def sorted_ngram_counts(passages: DataFrame, max_len: int) -> DataFrame:
    """Count n-grams in materialized passages, sorted by ``gram``, summing ``weight`` (default 1) into ``freq``.

    No intermediate results are materialized. The few n-grams that span multiple ranges have a row in each.
    """
    text = passages.withColumn("shard_id", F.lit(0))
    num_ranges = _task_count(passages, total(passages, "size"), max_len)
    return map_window_ranges(
        text, max_len, num_ranges, WindowBatch.strings, "gram string, freq long"
    )


def frequent_ngrams(
    text: DataFrame, settings: Settings, distinct_edges: bool = False
) -> DataFrame:
    """Return each shard's n-grams that meet the minimum count, with the statistics downstream filters need.

    The materialized result has ``shard_id``, ``gram``, ``freq``, ``left_entropy`` and ``right_entropy``.
    It includes the empty string, which starts at every position, so its count is the shard length.

    Grouping by n-gram would shuffle ``max_len`` rows per character, mostly for n-grams that occur
    once, and would need a second pass for the neighbors. Sorting one window per character groups
    the occurrences of all lengths in a single pass.

    Args:
        distinct_edges: Count each boundary occurrence as a distinct neighbor instead of one shared neighbor.
    """
    aggregator = NgramAggregator(
        settings.max_len, settings.min_count, distinct_edges=distinct_edges
    )
    if settings.max_len <= 2 * _PREFIX_SIZE:
        return _finalize_statistics(_aggregate_ngrams(text, aggregator), aggregator)
    # A long n-gram is frequent only if its prefix is, so prune all other wide windows before the shuffle.
    short_ngrams = frequent_ngrams(
        text, replace(settings, max_len=_PREFIX_SIZE), distinct_edges
    )
    prefix_filter = build_prefix_filter(
        short_ngrams.where(F.length("gram") == _PREFIX_SIZE).select("gram"),
        _PREFIX_SIZE,
    )
    return short_ngrams.unionByName(
        _finalize_statistics(
            _aggregate_ngrams(text, aggregator, prefix_filter), aggregator
        ).where(F.length("gram") > _PREFIX_SIZE)
    )


def profiled_ngrams(text: DataFrame, settings: Settings) -> DataFrame:
    """Return ``frequent_ngrams`` with a ``profile`` holding the ``cnt`` of each ``feature`` (side and neighbor).

    The aggregator already computes these counts, so no second pass or join with the text is needed.
    Each row also has a ``string_id``, which is unique and meaningful only within this result.
    """
    aggregator = NgramAggregator(settings.max_len, settings.min_count, profiles=True)
    return _finalize_statistics(_aggregate_ngrams(text, aggregator), aggregator)


def frequent_ngrams_with_rare_counts(
    text: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Compute ``frequent_ngrams`` and the number of n-grams below the minimum count in a single pass.

    Rare n-grams are summarized rather than materialized. In each row of the second result,
    ``strings`` counts distinct n-grams with the same length and script as ``gram``.
    """
    aggregator = NgramAggregator(settings.max_len, settings.min_count, census=True)
    counts = _aggregate_ngrams(text, aggregator)
    merged = materialize(_merge_partial_counts(counts, aggregator))
    is_frequent = F.col("freq") >= settings.min_count
    rare_counts = counts.where(F.col("side") == RARE).selectExpr(
        "shard_id", "gram", "freq AS strings"
    )
    rare_counts = rare_counts.union(
        merged.where(~is_frequent).select("shard_id", "gram", F.lit(1))
    )
    return (
        _select_complete_counts(counts, aggregator).unionByName(
            merged.where(is_frequent)
        ),
        rare_counts,
    )


def window_counts(passages: DataFrame, max_len: int) -> DataFrame:
    """Return the ``weight`` of each distinct ``window`` per shard, sorted by window.

    Unlike entropies, these counts are additive. All word discovery statistics can be derived from
    them, so incremental jobs persist them instead of the text.
    """
    passages = materialize(passages)
    num_ranges = _task_count(passages, total(passages, "size"), max_len)
    return map_window_ranges(
        passages, max_len, num_ranges, WindowBatch.batches, WINDOW_SCHEMA
    )


def window_ngrams(counts: DataFrame, max_len: int) -> DataFrame:
    """Explode each ``window_counts`` row into one row per window prefix, including the empty prefix.

    Adds the prefix as ``units`` and its neighboring characters as ``before`` and ``after``, all encoded as units.
    """
    rows = counts.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(max_len))))
    size = F.col("size")
    in_text = (size == 0) | (
        slice_units("window", size - 1, 1) != F.lit(BOUNDARY_MARKER.encode(ENCODING))
    )
    slices = {"units": (0, size), "before": (max_len + 1, 1), "after": (size, 1)}
    return rows.where(in_text).withColumns(
        {name: slice_units("window", *args) for name, args in slices.items()}
    )


def cumulative_ngrams(
    counts: DataFrame, shard_ids: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute ``frequent_ngrams`` from persisted ``window_counts``; each of ``shard_ids`` includes all lower shards.

    The counts are merged directly from their files without a shuffle. The files should be sorted by window.
    """
    ship_package(counts.sparkSession)
    aggregator = NgramAggregator(
        settings.max_len, settings.min_count, cumulative=shard_ids
    )

    def aggregate_range(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows):
            yield from aggregator(
                WindowBatch.of_rows(rows, aggregator.max_len).merged().batches()
            )

    # Double the row count because each task holds both its input windows and a sorted copy.
    num_ranges = _task_count(counts, 2 * counts.count(), settings.max_len)
    return _finalize_statistics(
        _materialize_counts(
            map_key_ranges(
                [counts],
                "window",
                num_ranges,
                aggregate_range,
                _NGRAM_STATS_SPARK_SCHEMA,
            )
        ),
        aggregator,
    )


def _aggregate_ngrams(
    text: DataFrame,
    aggregator: NgramAggregator,
    window_filter: Callable[[WindowBatch], WindowBatch] = lambda windows: windows,
) -> DataFrame:
    """Compute and materialize n-gram counts, with each task processing a contiguous window range per shard.

    Shards that are small relative to the per-core input are shuffled once as text, then concatenated and
    split into windows. For larger shards, the windows that pass ``window_filter`` are range-partitioned.
    """
    is_passages = "units" in text.columns
    max_len = aggregator.max_len
    text = text.select(
        "shard_id", *(("size", "units") if is_passages else ("start", "clean"))
    )
    lengths = text.groupBy("shard_id").agg(
        F.sum("size" if is_passages else F.length("clean")).alias("length")
    )
    total_chars, min_shard_len, max_shard_len = (
        lengths.agg(F.sum("length"), F.min("length"), F.max("length")).fillna(0).first()
    )
    split_threshold = min(
        total_chars // cores(text) // 2,
        MAX_UNSPLIT_SHARD_SIZE,
        2 * max_windows_per_task(max_len),
    )

    def aggregate_windows(windows: WindowBatch) -> Iterator[pa.RecordBatch]:
        return aggregator(windows.by_shard().batches())

    def aggregate_small_shards(shards: DataFrame, num_chars: int) -> DataFrame:
        partitioned = shards.repartitionByRange(
            _task_count(text, num_chars, max_len), "shard_id"
        )
        return map_whole_shards(
            partitioned, max_len, aggregate_windows, _NGRAM_STATS_SPARK_SCHEMA
        )

    def aggregate_large_shards(shards: DataFrame, num_chars: int) -> DataFrame:
        passages = shards if is_passages else build_passages(shards, max_len)
        return map_window_ranges(
            passages,
            max_len,
            _task_count(text, num_chars, max_len),
            aggregate_windows,
            _NGRAM_STATS_SPARK_SCHEMA,
            window_filter,
        )

    if max_shard_len <= split_threshold:
        return _materialize_counts(
            aggregate_small_shards(text, total_chars), aggregator.profiles
        )
    if min_shard_len > split_threshold:
        return _materialize_counts(
            aggregate_large_shards(text, total_chars), aggregator.profiles
        )
    large_shards = Lookup.of(lengths.where(F.col("length") > split_threshold))
    large_shard_chars = total(large_shards.table, "length")
    small_shard_counts = aggregate_small_shards(
        large_shards.join(text, ["shard_id"], "anti"), total_chars - large_shard_chars
    )
    return _materialize_counts(
        small_shard_counts.unionByName(
            aggregate_large_shards(
                large_shards.join(text, ["shard_id"], "semi"), large_shard_chars
            )
        ),
        aggregator.profiles,
    )


def _task_count(rows: DataFrame, num_windows: int, max_len: int) -> int:
    tasks_per_core = math.ceil(
        num_windows / max_windows_per_task(max_len) / cores(rows)
    )
    return max(
        1, min(tasks_per_core * cores(rows), num_windows // MIN_WINDOWS_PER_TASK)
    )


def _materialize_counts(counts: DataFrame, add_ids: bool = False) -> DataFrame:
    if add_ids:
        counts = counts.withColumn("string_id", F.monotonically_increasing_id())
    return materialize_table(
        counts.withColumn("gram", to_text("gram")), _COMPACT_PARQUET_OPTIONS
    )


def _finalize_statistics(counts: DataFrame, aggregator: NgramAggregator) -> DataFrame:
    merged = _merge_partial_counts(counts, aggregator).where(
        F.col("freq") >= aggregator.min_count
    )
    if aggregator.profiles:
        merged = merged.withColumn("string_id", -1 - F.monotonically_increasing_id())
    return _select_complete_counts(counts, aggregator).unionByName(materialize(merged))


def _select_complete_counts(
    counts: DataFrame, aggregator: NgramAggregator
) -> DataFrame:
    complete = counts.where(F.col("side").isNull()).drop("side", "neighbor")
    return complete if aggregator.profiles else complete.drop("profile")


def _merge_partial_counts(counts: DataFrame, aggregator: NgramAggregator) -> DataFrame:
    """Merge the partial counts of n-grams that span multiple window batches."""
    partial = counts.where(F.col("side").isin("L", "R"))
    neighbors = partial.groupBy("shard_id", "gram", "side", "neighbor").agg(
        F.sum("freq").alias("cnt")
    )
    feature = (
        (2 * F.col("neighbor") + (F.col("side") == "R").cast("int"))
        .cast("int")
        .alias("feature")
    )
    profile_aggs = (
        [F.collect_list(F.struct(feature, "cnt")).alias("profile")]
        if aggregator.profiles
        else []
    )
    return compute_neighbor_entropies(
        neighbors,
        (
            (F.col("neighbor") == ord(BOUNDARY_MARKER))
            if aggregator.distinct_edges
            else None
        ),
        profile_aggs,
    )
