"""Jobs for evaluating word discovery and tuning its settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators import diagnostics, segmentation
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.plans.inputs import (
    FEED_ORDER,
    dictionary,
    build_feed_matcher,
    load_feed_passages,
    load_feed_with_offsets,
    load_raw_adverts,
)
from lexmine.settings import DEFAULT
from lexmine.sources.tables import load


def shard_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's words that sharded discovery misses, adds or undercounts relative to global discovery."""
    return diagnostics.shard_loss_report(
        load_raw_adverts(spark, data_dir), "body", FEED_ORDER
    )


def shard_size_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (500_000, 1_000_000, DEFAULT.shard_bytes),
) -> DataFrame:
    """Compare the feed's lexicon across shard sizes."""
    return diagnostics.shard_size_sweep(
        load_raw_adverts(spark, data_dir), "body", FEED_ORDER, sizes
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's lexicon size and dictionary overlap over a grid of thresholds."""
    return diagnostics.threshold_sweep(
        load_feed_passages(spark, data_dir), dictionary(spark, data_dir)
    )


def gate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's n-grams that pass each successive filter."""
    return diagnostics.gate_funnel(load_feed_with_offsets(spark, data_dir))


def missed_word_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dictionary word is discovered in the feed and, if not, why."""
    return diagnostics.missed_word_diagnosis(
        load_feed_passages(spark, data_dir), dictionary(spark, data_dir)
    )


def spaced_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, the ground-truth words recovered from the documents after removing whitespace."""
    return diagnostics.spaced_text_recovery(
        load(spark, data_dir, "documents"), "text", ["doc_id"], "lang"
    )


def segmentation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate segmentation with the feed's lexicon against the gold sentences, per genre."""
    sentences = ensure_min_parallelism(
        load(spark, data_dir, "marked_sentences"), "sentence_id"
    )
    return segmentation.evaluate_segmentation(
        sentences, "sentence_id", "genre", build_feed_matcher(spark, data_dir)
    )
