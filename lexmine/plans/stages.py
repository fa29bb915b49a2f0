"""Jobs that expose the intermediate output of each word discovery stage for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.text import clean
from lexmine.operators import corpus, ngrams, passages, scores
from lexmine.operators.discovery import judge
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.plans.inputs import (
    FEED_ORDER,
    load_books_with_offsets,
    load_shards_with_offsets,
    load_raw_adverts,
)
from lexmine.settings import DEFAULT


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-word characters from each advert and count how many were removed."""
    return corpus.clean_text(load_raw_adverts(spark, data_dir), "body").select(
        "line_id", "clean", "deleted"
    )


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the characters that cleaning removes from adverts and how often removal merges two numbers."""
    return corpus.cleaning_loss(
        ensure_min_parallelism(load_raw_adverts(spark, data_dir), "line_id"), "body"
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's byte offset in the feed and its shard ID."""
    return _assign_default_shards(load_raw_adverts(spark, data_dir)).drop("raw_bytes")


def shard_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each feed shard in records, raw bytes and cleaned characters."""
    adverts = load_raw_adverts(spark, data_dir).withColumn(
        "clean_len", F.length(clean("body"))
    )
    return corpus.shard_lengths(_assign_default_shards(adverts), "line_id")


def stitch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add surrounding context to each book line so that words spanning line breaks appear in a single row."""
    return _rename_shard_to_book_id(
        passages.stitch_records(
            load_books_with_offsets(spark, data_dir), "line_no", DEFAULT.max_len
        )
    )


def context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each position in the books, return the preceding character and the nine-character window starting there."""
    book_passages = passages.build_passages(
        load_books_with_offsets(spark, data_dir), DEFAULT.max_len, ["line_no"]
    )
    return _rename_shard_to_book_id(
        passages.context_windows(book_passages, DEFAULT.max_len)
    ).select("book_id", "pos", "line_no", "left_ch", "ctx")


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of every n-gram of up to eight characters in each book."""
    return _rename_shard_to_book_id(
        ngrams.ngram_counts(load_books_with_offsets(spark, data_dir), DEFAULT.max_len)
    )


def frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n-grams in each feed shard that meet the minimum count threshold."""
    return (
        _compute_frequent_ngrams(spark, data_dir)
        .filter(F.col("gram") != "")
        .select("shard_id", "gram", "freq")
    )


def cohesion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohesion of each shard's frequent n-grams and flag those that meet the threshold."""
    is_cohesive = (F.col("cohesion") >= DEFAULT.min_cohesion).alias("cohesive")
    return scores.add_cohesion_scores(_compute_frequent_ngrams(spark, data_dir)).select(
        "shard_id", "gram", "freq", "cohesion", is_cohesive
    )


def cohesive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's candidates: the n-grams that meet the count and cohesion thresholds."""
    return _candidates(_compute_frequent_ngrams(spark, data_dir)).select(
        "shard_id", "gram", "freq", "cohesion"
    )


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each character occurs as the left or right neighbor of each candidate."""
    profiled = ngrams.profiled_ngrams(
        load_shards_with_offsets(spark, data_dir), DEFAULT
    )
    return scores.count_neighbors(profiled, _candidates(profiled.drop("profile")))


def neighbor_entropies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's left and right entropy. Low entropy indicates a fragment of a longer word."""
    return _candidates(_compute_frequent_ngrams(spark, data_dir)).select(
        "shard_id", "gram", "freq", "left_entropy", "right_entropy"
    )


def left_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of the characters preceding each candidate."""
    return neighbor_entropies(spark, data_dir).select(
        "shard_id", "gram", "left_entropy"
    )


def right_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of the characters following each candidate."""
    return neighbor_entropies(spark, data_dir).select(
        "shard_id", "gram", "right_entropy"
    )


def shard_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted words in each feed shard with their scores."""
    return judge(load_shards_with_offsets(spark, data_dir))


def _assign_default_shards(adverts: DataFrame) -> DataFrame:
    return corpus.assign_shards(adverts, "body", FEED_ORDER, DEFAULT.shard_bytes)


def _compute_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngrams.frequent_ngrams(load_shards_with_offsets(spark, data_dir), DEFAULT)


def _candidates(frequent: DataFrame) -> DataFrame:
    return scores.filter_cohesive_candidates(
        scores.add_cohesion_scores(frequent), DEFAULT.min_cohesion
    )


def _rename_shard_to_book_id(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("shard_id", "book_id")
