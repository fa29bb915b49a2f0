"""Jobs that segment adverts into words or use segmentation to refine a lexicon."""

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators import refinement, segmentation
from lexmine.plans.inputs import (
    load_cleaned_adverts,
    dictionary,
    build_dictionary_matcher,
    build_feed_matcher,
    load_feed_passages,
    discover_lexicon,
)
from lexmine.settings import DEFAULT


def segment_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each advert by greedy longest match against the feed's lexicon."""
    return segmentation.segment_longest_match(
        load_cleaned_adverts(spark, data_dir),
        "line_id",
        build_feed_matcher(spark, data_dir),
    )


def segment_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable segmentation of each advert, based on the dictionary weights."""
    adverts = load_cleaned_adverts(spark, data_dir)
    return segmentation.segment_best_path(
        adverts, "line_id", dictionary(spark, data_dir), DEFAULT.max_len
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dictionary's character coverage per category, before and after adding discovered words."""
    adverts = load_cleaned_adverts(spark, data_dir, "category")
    words = discover_lexicon(load_feed_passages(spark, data_dir))
    return segmentation.compute_lexicon_coverage(
        adverts,
        "line_id",
        "category",
        dictionary(spark, data_dir),
        words,
        DEFAULT.max_len,
    )


def refine_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's lexicon, flagging words that are rarely used when segmenting the adverts."""
    adverts = load_cleaned_adverts(spark, data_dir)
    return refinement.refine_lexicon(
        adverts, "line_id", build_feed_matcher(spark, data_dir), DEFAULT.min_count
    )


def word_probabilities_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's word and character probabilities with EM, which avoids double-counting nested words."""
    return refinement.fit_word_probabilities(
        load_cleaned_adverts(spark, data_dir),
        "line_id",
        build_feed_matcher(spark, data_dir),
    )


def compound_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds and fixed phrases in the adverts that consist of dictionary words."""
    return refinement.find_compound_phrases(
        load_cleaned_adverts(spark, data_dir),
        "line_id",
        build_dictionary_matcher(spark, data_dir),
    )
