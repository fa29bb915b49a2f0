"""Jobs that build a lexicon from a corpus."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.operators import discovery, lexicon
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.plans.inputs import (
    FEED_ORDER,
    load_feed_passages,
    load_shards_with_offsets,
    load_raw_adverts,
)
from lexmine.settings import DEFAULT, PREVIEW, PROSE, Settings
from lexmine.sources.tables import load, resolve_output_dir, save


def discover_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Run word discovery on each shard of the feed and write the ranked lexicon."""
    path = resolve_output_dir(spark, out_dir)
    return save(
        discovery.discover_words(
            load_raw_adverts(spark, data_dir), "body", FEED_ORDER, settings
        ),
        path,
    )


def discover_words_global(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Run word discovery on the unsharded feed and write the ranked lexicon with its scores."""
    path = resolve_output_dir(spark, out_dir)
    return save(
        discovery.discover_words_global(
            load_raw_adverts(spark, data_dir), "body", FEED_ORDER, settings
        ),
        path,
    )


def top_words(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Return the ``k`` most frequent words in the feed, using the preview settings."""
    words = lexicon.merge_word_counts(
        discovery.judge(load_shards_with_offsets(spark, data_dir), PREVIEW)
    )
    return lexicon.top_words(words.drop("shards"), k)


def discover_words_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked lexicon for each book, using the prose settings."""
    return discovery.discover_words_by_group(
        load(spark, data_dir, "book_lines"), "body", ["line_no"], "book_id", PROSE
    )


def discover_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked lexicon for each advert category."""
    return discovery.discover_words_by_group(
        load_raw_adverts(spark, data_dir, "category"), "body", FEED_ORDER, "category"
    )


def discover_words_within_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover words in the feed without letting n-grams span punctuation or advert boundaries."""
    return discovery.discover_words_within_phrases(
        ensure_min_parallelism(load_raw_adverts(spark, data_dir), "line_id"), "body"
    )


def discover_words_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover words in the feed after case and width folding, so variants of a model code count as one word."""
    return discovery.discover_words_folded(
        load_raw_adverts(spark, data_dir), "body", FEED_ORDER
    )


def discover_words_recounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sharded discovery and recount each word across all shards, including those that rejected it."""
    return discovery.discover_words_recounted(
        load_raw_adverts(spark, data_dir), "body", FEED_ORDER
    )


def discover_long_words(
    spark: SparkSession, data_dir: str, max_len: int = 32
) -> DataFrame:
    """Discover names and fixed phrases in the feed that exceed the default maximum word length."""
    words = discovery.judge(
        load_feed_passages(spark, data_dir, margin=max_len),
        replace(DEFAULT, max_len=max_len),
    )
    return words.filter(F.length("word") > DEFAULT.max_len).select(
        "word", "freq", "cohesion", "freedom"
    )
