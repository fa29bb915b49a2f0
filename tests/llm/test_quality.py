from collections import Counter

import numpy as np
import pytest

from lexmine.llm.quality import IsolationForest, score_quality
from lexmine.llm.queries import quality_verdicts, table
from tests.compare import assert_rows, collect_rows
from tests.frames import create_df
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    texts,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def evaluate_base_rules(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            pos
            for start, window in enumerate(windows)
            if counts[window] > 1
            for pos in range(start, start + 5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def test_quality_metrics_match_brute_force(spark, small_dir):
    scored_df = quality_verdicts(spark, small_dir)
    expected = [
        evaluate_base_rules(doc["doc_id"], doc["text"])
        for doc in read_sample_table(small_dir, "documents")
    ]
    assert_rows(scored_df.select(BASE_COLUMNS), expected)
    assert scored_df.filter("kept AND base_failed").isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(9006, 1), (9006, None), (None, 0), (9007, 1), (9007, 1), (-77, 0)]]
)
def test_edge_cases_use_base_rules_without_negative_labels(spark, labels):
    repetition_boundary_rows = [
        (n_words, f"a b c d e {generate_text(1, n_words)} a b c d e")
        for n_words in (39, 40)
    ]
    rows = [
        *make_edge_case_rows(),
        *repetition_boundary_rows,
        (3, "x#\n \nx#\n \nx# \nx#"),
    ]
    scored_df = score_quality(texts(spark, rows), make_labels_df(spark, labels))
    expected = [evaluate_base_rules(*row) for row in rows]
    assert_rows(
        scored_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs_df = table(spark, medium_dir, "documents")
    labels_df = table(spark, medium_dir, "labels")
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 3 != 0"))
    confusion_matrix = Counter(
        collect_rows(
            scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").select(
                "quality", "kept"
            )
        )
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.85 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
    assert not scored_df.filter("NOT kept AND NOT base_failed").isEmpty()
    assert_rows(
        score_quality(docs_df.repartition(5), labels_df.filter("doc_id % 3 != 0")),
        collect_rows(scored_df),
    )


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(250, 3)), [[9, 0, 0]]])
    scores = IsolationForest.grow(points, trees=100, rows_per_tree=256, seed=0).anomaly(
        points
    )
    assert scores.argmax() == 250 and np.median(scores) < 0.5 < scores.max()


def test_empty_input(spark):
    assert score_quality(texts(spark, []), make_labels_df(spark, [(1, 0)])).isEmpty()
