"""Input loading and preprocessing shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from lexmine.operators.corpus import cleaned_records, locate, locate_in_shards
from lexmine.operators.discovery import judge
from lexmine.operators.lexicon import get_valid_words
from lexmine.operators.matching import Matcher
from lexmine.operators.ngrams import profiled_ngrams
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.operators.passages import build_passages
from lexmine.operators.scores import build_word_profiles
from lexmine.operators.segmentation import build_word_sequences
from lexmine.settings import DEFAULT
from lexmine.sources.lexicon_files import parse_lexicon_lines
from lexmine.sources.tables import load

FEED_ORDER = ("line_id",)


def load_raw_adverts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load adverts with ``line_id``, ``body`` and any extra ``columns``."""
    return load(spark, data_dir, "adverts", "line_id", "body", *columns)


def load_cleaned_adverts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load adverts as separate records, replacing ``body`` with ``clean``."""
    return cleaned_records(
        ensure_min_parallelism(load_raw_adverts(spark, data_dir, *columns), "line_id"),
        "body",
    )


def load_shards_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adverts with their offsets within shards of the default size."""
    return locate_in_shards(
        load_raw_adverts(spark, data_dir), "body", FEED_ORDER, DEFAULT.shard_bytes
    )


def load_feed_with_offsets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load adverts with their offsets in the concatenated feed, keeping ``line_id`` and any extra ``columns``."""
    return locate(load_raw_adverts(spark, data_dir, *columns), "body", FEED_ORDER)


def load_feed_passages(
    spark: SparkSession, data_dir: str, *columns: str, margin: int = DEFAULT.max_len
) -> DataFrame:
    """Load the concatenated feed as passages, keeping ``line_id`` and any extra ``columns``."""
    return build_passages(
        load_feed_with_offsets(spark, data_dir, *columns), margin, ["line_id", *columns]
    )


def discover_lexicon(text: DataFrame) -> DataFrame:
    """Discover words in a single text using the default settings and return ``word`` and ``freq``."""
    return judge(text).select("word", "freq")


def build_feed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word profiles for the concatenated feed (see ``build_word_profiles``)."""
    return build_word_profiles(
        profiled_ngrams(load_feed_with_offsets(spark, data_dir), DEFAULT), DEFAULT
    )


def build_matcher_from_passages(passages: DataFrame) -> Matcher:
    """Build a matcher for the words discovered in the passages of a single text."""
    return Matcher(discover_lexicon(passages), DEFAULT.max_len)


def build_feed_matcher(spark: SparkSession, data_dir: str) -> Matcher:
    """Build a matcher for the words discovered in the concatenated feed."""
    return build_matcher_from_passages(load_feed_passages(spark, data_dir))


def load_advert_word_sequences(
    spark: SparkSession, data_dir: str, matcher: Matcher, *columns: str
) -> DataFrame:
    """Load adverts and tokenize each into a ``words`` array."""
    return build_word_sequences(
        load_cleaned_adverts(spark, data_dir, *columns), "line_id", matcher
    )


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general dictionary without preprocessing."""
    return load(spark, data_dir, "known_words")


def build_dictionary_matcher(spark: SparkSession, data_dir: str) -> Matcher:
    """Build a matcher for the dictionary's valid words."""
    return Matcher(
        get_valid_words(dictionary(spark, data_dir), DEFAULT.max_len), DEFAULT.max_len
    )


def load_books_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load book lines with their offsets, using ``book_id`` as ``shard_id``."""
    return locate(
        load(spark, data_dir, "book_lines").withColumnRenamed("book_id", "shard_id"),
        "body",
        ["line_no"],
    )


def load_saved_lexicon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and parse the saved lexicon lines."""
    return parse_lexicon_lines(load(spark, data_dir, "lexicon_lines").distinct())
