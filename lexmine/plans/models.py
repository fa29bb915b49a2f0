"""Model training and inference jobs. Supervised jobs hold out about 20% of the labeled data for evaluation."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.learning import word_classes, wordhood
from lexmine.learning.categories import CategoryModel
from lexmine.learning.segmenter import Segmenter
from lexmine.learning.topics import assign_word_topics
from lexmine.learning.vectors import train_word_vectors
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.operators.passages import merge_wrapped_lines
from lexmine.operators.scores import add_cohesion_scores
from lexmine.operators.segmentation import clean_gold_sentences, tokenize
from lexmine.plans.inputs import (
    load_cleaned_adverts,
    dictionary,
    build_feed_matcher,
    load_feed_passages,
    build_feed_profiles,
    load_books_with_offsets,
    build_matcher_from_passages,
)
from lexmine.session import materialize
from lexmine.settings import DEFAULT
from lexmine.sources.tables import load, resolve_output_dir, save


def learn_word_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a word classifier on reviewer labels, save it, and score every frequent n-gram in the feed."""
    path = resolve_output_dir(spark, out_dir)
    scored = add_cohesion_scores(
        frequent_ngrams(load_feed_passages(spark, data_dir), DEFAULT)
    )
    candidates = materialize(
        scored.join(_load_labels(spark, data_dir), "gram", "left").withColumn(
            "held_out", _is_holdout_text("gram")
        )
    )
    wordhood.fit_word_classifier(
        candidates.filter("label IS NOT NULL AND NOT held_out")
    ).save(path)
    return wordhood.predict_word_probability(
        candidates, PipelineModel.load(path)
    ).select("gram", "freq", "label", "held_out", "probability")


def learn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cohesion and freedom thresholds that maximize F1 against reviewer labels for each word length."""
    frequent = frequent_ngrams(load_feed_passages(spark, data_dir), DEFAULT)
    return wordhood.fit_thresholds(
        add_cohesion_scores(
            frequent, frequent.join(_load_labels(spark, data_dir), "gram")
        )
    )


def learn_segmenter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a segmenter and return its predictions for the gold sentences.

    Saves the segmenter to ``model`` and the segmented adverts to ``adverts`` in the output directory.
    """
    path = resolve_output_dir(spark, out_dir)
    sentences = clean_gold_sentences(
        ensure_min_parallelism(
            load(spark, data_dir, "marked_sentences", "sentence_id", "pieces"),
            "sentence_id",
        )
    )
    sentences = materialize(
        sentences.withColumn("held_out", _is_holdout_id(F.col("sentence_id")))
    )
    adverts = load_cleaned_adverts(spark, data_dir)
    segmenter = Segmenter.fit(sentences.filter("NOT held_out"), "sentence_id", adverts)
    segmenter.save(f"{path}/model")
    save(segmenter.segment(adverts, "line_id"), f"{path}/adverts")
    return segmenter.segment(sentences.drop("pieces"), "sentence_id")


def learn_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each word in the feed and return it alongside the word's dictionary class."""
    features = materialize(
        word_classes.build_usage_features(build_feed_profiles(spark, data_dir))
    )
    known_classes = word_classes.get_known_classes(dictionary(spark, data_dir))
    words = features.select("word").distinct().join(known_classes, "word", "left")
    words = materialize(
        words.select("word", "known_class", _is_holdout_text("word").alias("held_out"))
    )
    centroids = word_classes.fit_centroids(
        features, words.filter("known_class IS NOT NULL AND NOT held_out")
    )
    return words.join(word_classes.predict_classes(features, centroids), "word")


def learn_advert_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a category classifier, then predict a category for every advert, labeled or not."""
    path = resolve_output_dir(spark, out_dir)
    matcher = build_feed_matcher(spark, data_dir)
    adverts = load_cleaned_adverts(spark, data_dir, "ad_id", "category").withColumn(
        "held_out", _is_holdout_id(F.col("ad_id"))
    )
    model = CategoryModel.fit(adverts.filter("NOT held_out"), "line_id", matcher)
    model.save(path)
    return model.predict(adverts, "line_id").select(
        "line_id", "held_out", "predicted_category"
    )


def learn_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word embeddings for the feed's lexicon on the tokenized adverts and books."""
    matcher = build_feed_matcher(spark, data_dir)
    adverts = tokenize(load_cleaned_adverts(spark, data_dir), "line_id", matcher)
    books = tokenize(
        merge_wrapped_lines(load_books_with_offsets(spark, data_dir)),
        "page_id",
        matcher,
    )
    return train_word_vectors(
        adverts.select("tokens").union(books.select("tokens")), matcher.lexicon
    )


def learn_word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feed's words to topics and rank them within each topic."""
    passages = load_feed_passages(spark, data_dir)
    return assign_word_topics(
        build_matcher_from_passages(passages).occurrences(passages), "line_id"
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordhood.majority_vote_labels(load(spark, data_dir, "word_reviews"))


def _is_holdout_id(number: Column) -> Column:
    return number % 5 == 0


def _is_holdout_text(text: str) -> Column:
    return _is_holdout_id(
        F.aggregate(F.split(text, ""), F.lit(0), lambda acc, char: acc + F.ascii(char))
    )
