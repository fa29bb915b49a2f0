"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmine.functions.dates import week_start
from lexmine.functions.units import to_text, unit_count
from lexmine.operators.matching import Matcher
from lexmine.operators.ngrams import ngrams
from lexmine.operators.partitioning import cores
from lexmine.operators.passages import build_record_passages
from lexmine.operators.preview import build_count_sketch
from lexmine.operators.scores import add_cohesion_scores, freedom
from lexmine.session import materialize, ship_package

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14


def estimate_distinct_ngram_growth(
    records: DataFrame, time_col: str, max_len: int
) -> DataFrame:
    """Return cumulative n-gram counts per ``week`` and ``gram_len``: exact ``occurrences`` and ``distinct_estimate``."""
    dated = records.select(week_start(time_col).alias("week"), "clean")
    weekly_sketches = (
        ngrams(build_record_passages(dated, max_len), 1, max_len)
        .groupBy("week", "gram_len")
        .agg(
            F.count("*").alias("count"),
            F.hll_sketch_agg("gram", HLL_BITS).alias("sketch"),
        )
    )
    week_length_grid = (
        dated.select("week")
        .distinct()
        .withColumn("gram_len", F.explode(F.sequence(F.lit(1), F.lit(max_len))))
    )
    # Window partitions stay small, with one row per week.
    cumulative_window = Window.partitionBy("gram_len").orderBy("week")
    return week_length_grid.join(weekly_sketches, ["week", "gram_len"], "left").select(
        "week",
        "gram_len",
        F.zeroifnull(F.sum("count").over(cumulative_window)).alias("occurrences"),
        F.zeroifnull(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window))
        ).alias("distinct_estimate"),
    )


def find_heavy_hitter_ngrams(
    records: DataFrame, max_len: int, one_in: int = 5000
) -> DataFrame:
    """Find n-grams that account for at least ``1 / one_in`` of the ``total`` occurrences of their length.

    The first pass counts into a fixed number of hash buckets. A heavy hitter's bucket must also reach the
    threshold, so the second pass counts only n-grams in those buckets. Despite its name, ``freq_estimate`` is exact.
    """
    ship_package(records.sparkSession)
    records = materialize(records.select("clean"))
    gram_lengths = range(2, max_len + 1)
    occurrence_counts = records.agg(
        *(F.sum(F.greatest(F.length("clean") - n + 1, F.lit(0))) for n in gram_lengths)
    ).first()
    totals = {n: count for n, count in zip(gram_lengths, occurrence_counts) if count}
    min_counts = {n: -(-count // one_in) for n, count in totals.items()}
    passages = (
        build_record_passages(records, max_len).select("units").coalesce(cores(records))
    )
    sketch = records.sparkSession.sparkContext.broadcast(
        build_count_sketch(passages, max_len)
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sketch.value.counts(batches, min_counts)

    candidates = passages.mapInArrow(
        count_candidates, "units binary, cnt long"
    ).groupBy("units")
    total = F.lit([totals.get(n, 0) for n in range(max_len + 1)]).cast("array<long>")[
        unit_count("units")
    ]
    candidate_counts = candidates.agg(
        to_text("units").alias("gram"),
        total.alias("total"),
        F.sum("cnt").alias("freq_estimate"),
    )
    return candidate_counts.drop("units").filter(
        F.col("freq_estimate") * one_in >= F.col("total")
    )


def estimate_score_quantiles(
    ngram_stats: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of freq, cohesion and freedom per ``gram_len`` from the output of ``frequent_ngrams``."""
    measures = {
        "freq": F.col("freq").cast("double"),
        "cohesion": F.col("cohesion"),
        "freedom": F.col("freedom"),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        add_cohesion_scores(
            ngram_stats.select("shard_id", "gram", "freq", freedom().alias("freedom"))
        )
        .groupBy(F.length("gram").alias("gram_len"))
        .agg(
            F.count("*").alias("strings"),
            *(
                F.percentile_approx(value, fractions).alias(name)
                for name, value in measures.items()
            ),
        )
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    unpivoted = summaries.unpivot(
        ["gram_len", "strings"], list(measures), "measure", "estimates"
    ).select("*", quantiles)
    return unpivoted.select("gram_len", "measure", "pct", "strings", "estimate")


def summarize_weekly_reach(records: DataFrame, matcher: Matcher) -> DataFrame:
    """Aggregate cleaned adverts by ``word`` and ``week``.

    Returns a ``records`` count and HyperLogLog sketches of the distinct ``ads`` and ``sellers``.
    """
    dated = records.select(
        "line_id",
        "ad_id",
        "seller_id",
        week_start("received_at").alias("week"),
        "clean",
    )
    word_records = (
        matcher.occurrences_in(dated)
        .select("word", "week", "line_id", "ad_id", "seller_id")
        .distinct()
    )
    return word_records.groupBy("word", "week").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("ad_id", HLL_BITS).alias("ads"),
        F.hll_sketch_agg("seller_id", HLL_BITS).alias("sellers"),
    )


def estimate_word_reach(summaries: DataFrame) -> DataFrame:
    """Merge the output of ``summarize_weekly_reach`` over any set of weeks.

    Returns ``records``, ``ads_estimate`` and ``sellers_estimate`` per word.
    """
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("ads", "sellers")
    )
    return summaries.groupBy("word").agg(F.sum("records").alias("records"), *estimates)
