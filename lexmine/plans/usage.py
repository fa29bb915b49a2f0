"""Jobs built on the feed's lexicon: search indexing, keyword extraction, trends and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.operators import completions, graph, usage
from lexmine.operators.partitioning import estimate_num_partitions
from lexmine.plans.inputs import (
    load_advert_word_sequences,
    load_cleaned_adverts,
    build_feed_matcher,
    load_feed_passages,
    load_feed_with_offsets,
    build_matcher_from_passages,
    discover_lexicon,
)
from lexmine.session import materialize
from lexmine.sources.tables import resolve_output_dir, save


def word_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an inverted index from words to adverts, sorted by word to enable data skipping on lookups."""
    path = resolve_output_dir(spark, out_dir)
    index_df = materialize(
        usage.build_word_index(
            load_cleaned_adverts(spark, data_dir),
            "line_id",
            build_feed_matcher(spark, data_dir),
        )
    )
    partitioned_df = index_df.drop("hits").repartitionByRange(
        estimate_num_partitions(index_df, index_df.count() // 2), "word", "line_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("word", "line_id").withColumn(
        "hits", F.size("positions").cast("long")
    )
    return save(sorted_df.select(index_df.columns), path, compression="zstd")


def word_completions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an autocomplete table of the ten most frequent words per prefix, sorted by prefix."""
    path = resolve_output_dir(spark, out_dir)
    suggestions = materialize(
        completions.build_word_completions(
            discover_lexicon(load_feed_with_offsets(spark, data_dir))
        )
    )
    return save(suggestions.orderBy("prefix", "position"), path)


def advert_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords for each advert, ranked by TF-IDF."""
    return usage.extract_record_keywords(
        load_advert_word_sequences(
            spark, data_dir, build_feed_matcher(spark, data_dir)
        ),
        "line_id",
    )


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most distinctive keywords for each category."""
    passages = load_feed_passages(spark, data_dir, "category")
    return usage.extract_group_keywords(
        passages, "category", build_matcher_from_passages(passages)
    )


def hot_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending words for each posting date."""
    passages = load_feed_passages(spark, data_dir, "posted_at")
    return usage.find_trending_words(
        passages, "posted_at", build_matcher_from_passages(passages)
    )


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word pairs that co-occur within a context window in adverts."""
    return usage.compute_word_cooccurrence(
        load_advert_word_sequences(spark, data_dir, build_feed_matcher(spark, data_dir))
    )


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's weighted PageRank in the word adjacency graph."""
    matcher = build_feed_matcher(spark, data_dir)
    edges = usage.meetings(
        load_advert_word_sequences(spark, data_dir, matcher), reach=1
    ).withColumnRenamed("meetings", "weight")
    return graph.weighted_pagerank(matcher.lexicon.table, edges)
