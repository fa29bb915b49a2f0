"""Test the trained models for held-out accuracy, label leakage and save/load round trips."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmine.learning.categories import CategoryModel
from lexmine.learning.segmenter import Segmenter
from lexmine.learning.topics import assign_word_topics
from lexmine.learning.wordhood import fit_word_classifier, predict_word_probability
from lexmine.plans import models
from lexmine.plans.inputs import (
    load_cleaned_adverts,
    load_feed_with_offsets,
    discover_lexicon,
)
from tests import frames, made_up, model
from tests.compare import assert_rows, collect_rows
from tests.made_up import read_columns

pytestmark = pytest.mark.usefixtures("checked_plans")


def held_out(text):
    return sum(map(ord, text or "")) % 5 == 0


def cuts(tokens):
    return set(list(itertools.accumulate(len(token) for token in tokens if token))[:-1])


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory):
    """Write the edge case tables with every held-out label changed and return their directory."""
    tables = made_up.make_edge_case_tables()
    label_transforms = {
        "word_reviews": (2, lambda row: not row[2] if held_out(row[1]) else row[2]),
        "known_words": (2, lambda row: "other" if held_out(row[1]) else row[2]),
        "marked_sentences": (
            2,
            lambda row: row[2] if row[0] % 5 else ["".join(filter(None, row[2] or []))],
        ),
        "adverts": (3, lambda row: row[3] if row[1] % 5 else "other"),
    }
    for table, (label_index, transform) in label_transforms.items():
        tables[table] = [
            (*row[:label_index], transform(row), *row[label_index + 1 :])
            for row in tables[table]
        ]
    return made_up.write_tables(tmp_path_factory.mktemp("tampered"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        models.learn_word_classifier,
        models.learn_segmenter,
        models.learn_word_classes,
        models.learn_advert_category,
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, tampered_dir, job
):
    baseline_df, tampered_df = (
        job(spark, data_dir).drop("label", "known_class")
        for data_dir in (odd_dir, tampered_dir)
    )
    assert_rows(tampered_df, collect_rows(baseline_df))


def test_word_classifier_ranks_words_above_non_words(spark, medium_dir):
    predictions = models.learn_word_classifier(spark, medium_dir).collect()
    assert all(row.held_out == held_out(row.gram) for row in predictions)
    positive_scores, negative_scores = (
        np.array(
            [
                row.probability
                for row in predictions
                if row.held_out and row.label is label
            ]
        )
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9


def test_word_classifier_requires_one_example_per_class(spark):
    schema = "gram string, freq long, cohesion double, left_entropy double, right_entropy double, label boolean"
    examples_df = frames.create_df(
        spark,
        schema,
        [("ab", 20, 70.0, 2.0, 2.0, True), ("cd", 20, 3.0, 0.0, 2.0, False)],
    )

    def fit_and_predict(train_df):
        return dict(
            predict_word_probability(examples_df, fit_word_classifier(train_df))
            .select("gram", "probability")
            .collect()
        )

    assert fit_and_predict(examples_df.filter("label")) == {"ab": 0.5, "cd": 0.5}
    probabilities = fit_and_predict(examples_df)
    assert probabilities["cd"] < 0.5 < probabilities["ab"]


def test_segmenter_meets_held_out_f1_target_and_round_trips(
    spark, medium_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    labeled_sentences = dict(
        read_columns(medium_dir, "marked_sentences", "sentence_id", "pieces")
    )
    true_positives = total_boundaries = 0
    for row in models.learn_segmenter(spark, medium_dir, output_dir).collect():
        tokens = [
            model.clean(token) for token in labeled_sentences.pop(row.sentence_id) or []
        ]
        assert row.segmented.replace(" ", "") == "".join(tokens)
        if row.held_out:
            true_positives += len(cuts(tokens) & cuts(row.segmented.split()))
            total_boundaries += len(cuts(tokens)) + len(cuts(row.segmented.split()))
    assert not labeled_sentences
    assert 2 * true_positives / total_boundaries >= 0.88

    reloaded_predictions_df = Segmenter.load(spark, f"{output_dir}/model").segment(
        load_cleaned_adverts(spark, medium_dir), "line_id"
    )
    assert_rows(
        reloaded_predictions_df,
        collect_rows(spark.read.parquet(f"{output_dir}/adverts")),
    )


def test_word_class_model_meets_held_out_accuracy_target(spark, medium_dir):
    eval_rows = (
        models.learn_word_classes(spark, medium_dir)
        .filter("held_out AND known_class IS NOT NULL")
        .collect()
    )
    assert len(eval_rows) >= 50
    assert (
        np.mean([row.known_class == row.predicted_class for row in eval_rows]) >= 0.85
    )


def test_category_model_meets_held_out_accuracy_target_and_round_trips(
    spark, medium_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    labels = dict(read_columns(medium_dir, "adverts", "line_id", "category"))
    predictions = models.learn_advert_category(spark, medium_dir, output_dir).collect()
    eval_rows = [
        row for row in predictions if row.held_out and labels[row.line_id] is not None
    ]
    assert (
        np.mean([labels[row.line_id] == row.predicted_category for row in eval_rows])
        >= 0.6
    )

    reloaded_predictions_df = CategoryModel.load(spark, output_dir).predict(
        load_cleaned_adverts(spark, medium_dir), "line_id"
    )
    assert_rows(
        reloaded_predictions_df.select("line_id", "predicted_category"),
        [(row.line_id, row.predicted_category) for row in predictions],
    )


def test_nearest_neighbor_vectors_share_word_class(spark, medium_dir):
    vectors = {
        row.word: row.vector
        for row in models.learn_word_vectors(spark, medium_dir).collect()
    }
    class_by_word = {
        word: word_class
        for word, word_class in read_columns(
            medium_dir, "known_words", "word", "word_class"
        )
        if word_class and word in vectors
    }
    matrix = np.array([vectors[word] for word in class_by_word])
    labels = np.array(list(class_by_word.values()))
    nearest = (matrix @ matrix.T - 2 * np.eye(len(class_by_word))).argmax(axis=1)
    assert (labels[nearest] == labels).mean() >= 0.8


def test_top_topic_words_tend_to_share_category(spark, medium_dir):
    adverts = [
        (category, model.clean(body))
        for category, body in read_columns(medium_dir, "adverts", "category", "body")
    ]
    topics = models.learn_word_topics(spark, medium_dir).collect()
    assert (
        len({row.word for row in topics})
        == len({(row.topic, row.position) for row in topics})
        == len(topics)
    )

    top_words = [row for row in topics if row.position <= 8]
    dominant_category = {
        row.word: Counter(
            category for category, text in adverts if row.word in text
        ).most_common(1)[0][0]
        for row in top_words
    }
    pairs = [
        (a.topic == b.topic, dominant_category[a.word] == dominant_category[b.word])
        for a, b in itertools.combinations(top_words, 2)
    ]
    within_topic_agreement, cross_topic_agreement = (
        np.mean(
            [
                same_category
                for same_topic, same_category in pairs
                if same_topic is target
            ]
        )
        for target in (True, False)
    )
    assert within_topic_agreement > 2 * cross_topic_agreement


def test_topics_are_deterministic(spark, odd_dir):
    topics = collect_rows(models.learn_word_topics(spark, odd_dir))
    assert_rows(models.learn_word_topics(spark, odd_dir), topics)
    assert_rows(
        discover_lexicon(load_feed_with_offsets(spark, odd_dir)).select("word"),
        [row[1:2] for row in topics],
    )


def test_assigns_topic_to_word_found_only_across_advert_boundaries(spark, tmp_path):
    bodies = [
        f"售{text or ''}急" for text in made_up.texts(12) if len(text or "") < 200
    ]
    bodies += [text for text in made_up.texts(100, seed=1) if "急" not in (text or "")]
    adverts = [
        (i, i, None, None, None, made_up.MONDAY, body) for i, body in enumerate(bodies)
    ]
    words = model.words(["".join(map(model.clean, bodies))])
    assert "急售" in words
    topics_df = models.learn_word_topics(
        spark, made_up.write_tables(tmp_path, adverts=adverts)
    )
    assert_rows(topics_df.select("word"), zip(words))


def test_topic_model_does_not_truncate_large_vocabulary(spark, no_broadcast):
    # Even-numbered documents contain only even word IDs, and odd-numbered documents only odd ones.
    word_expr = "CAST(pmod(xxhash64(id), 35000) * 2 + id DIV 30 % 2 AS STRING) AS word"
    occurrences_df = spark.range(600_000).selectExpr("id DIV 30 AS doc", word_expr)
    contingency_df = (
        assign_word_topics(occurrences_df, "doc", topics=2, iterations=25)
        .groupBy("topic", F.col("word") % 2)
        .count()
    )
    counts = sorted(row["count"] for row in contingency_df.collect())
    assert sum(counts) == occurrences_df.select("word").distinct().count() > 65_536
    assert sum(counts[-2:]) > 0.95 * sum(counts)
