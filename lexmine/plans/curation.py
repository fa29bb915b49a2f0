"""Jobs that support manual review of the words discovered in the feed."""

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators import curation
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.operators.passages import build_passages
from lexmine.plans.inputs import (
    dictionary,
    build_feed_matcher,
    load_feed_passages,
    load_books_with_offsets,
    build_matcher_from_passages,
    load_raw_adverts,
    discover_lexicon,
)
from lexmine.settings import DEFAULT


def new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the dictionary, along with the first advert that uses each."""
    passages = load_feed_passages(spark, data_dir)
    return curation.new_words(
        passages,
        "line_id",
        discover_lexicon(passages),
        dictionary(spark, data_dir),
        DEFAULT.max_len,
    )


def domain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's relative frequency in adverts and books; domain-specific terms score high."""
    passages = load_feed_passages(spark, data_dir)
    book_passages = build_passages(
        load_books_with_offsets(spark, data_dir), DEFAULT.max_len
    )
    return curation.domain_terms(
        passages, build_matcher_from_passages(passages), book_passages
    ).withColumnRenamed("background_freq", "book_freq")


def boundary_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word that span removed punctuation or advert boundaries."""
    adverts = ensure_min_parallelism(load_raw_adverts(spark, data_dir), "line_id")
    return curation.boundary_artifacts(
        adverts, "body", build_feed_matcher(spark, data_dir)
    )


def word_seller_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each word's usage is spread across sellers or dominated by one."""
    passages = load_feed_passages(spark, data_dir, "ad_id", "seller_id")
    return curation.seller_spread(passages, build_matcher_from_passages(passages))


def nested_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word occurs outside the longer words that contain it."""
    passages = load_feed_passages(spark, data_dir)
    return curation.nested_words(passages, build_matcher_from_passages(passages))


def particle_edge_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that may just be another word with a leading or trailing particle."""
    return curation.particle_edge_words(
        discover_lexicon(load_feed_passages(spark, data_dir)),
        dictionary(spark, data_dir),
    )


def word_concordance(
    spark: SparkSession, data_dir: str, examples: int = 3, context: int = 10
) -> DataFrame:
    """Return the first occurrences of each word with their surrounding context."""
    passages = load_feed_passages(spark, data_dir, margin=DEFAULT.max_len + context)
    return curation.word_concordance(
        passages, "line_id", build_matcher_from_passages(passages), examples, context
    )
