"""Jobs that use approximate algorithms to reduce compute cost."""

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators import preview, similarity, sketches
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.plans.inputs import (
    load_cleaned_adverts,
    build_dictionary_matcher,
    load_feed_passages,
    build_feed_profiles,
)
from lexmine.settings import DEFAULT
from lexmine.sources.tables import resolve_output_dir, save


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's cumulative distinct n-gram count by week, for capacity planning."""
    return sketches.estimate_distinct_ngram_growth(
        load_cleaned_adverts(spark, data_dir, "received_at"),
        "received_at",
        DEFAULT.max_len,
    )


def approx_heavy_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's most frequent n-grams of each length without counting the rare ones."""
    return sketches.find_heavy_hitter_ngrams(
        load_cleaned_adverts(spark, data_dir), DEFAULT.max_len
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of frequency, cohesion and freedom for the feed's frequent n-grams."""
    return sketches.estimate_score_quantiles(
        frequent_ngrams(load_feed_passages(spark, data_dir), DEFAULT)
    )


def approx_word_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly usage sketches for each dictionary word and merge them to estimate its overall reach."""
    path = resolve_output_dir(spark, out_dir)
    adverts = load_cleaned_adverts(spark, data_dir, "ad_id", "seller_id", "received_at")
    return sketches.estimate_word_reach(
        save(
            sketches.summarize_weekly_reach(
                adverts, build_dictionary_matcher(spark, data_dir)
            ),
            path,
        )
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's 1,000 most frequent words without counting or scoring rarer n-grams."""
    return preview.preview_top_words(load_feed_passages(spark, data_dir))


def approx_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each word in the feed, based on adjacent characters."""
    return similarity.find_similar_words(build_feed_profiles(spark, data_dir))
