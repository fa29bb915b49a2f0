import zlib

import numpy as np
import pytest

from lexmine.llm.language import identify_languages, train_language_model
from lexmine.llm.queries import predicted_languages
from tests.compare import assert_rows, collect_rows
from tests.frames import create_df
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    texts,
)

# Syllables for each of three synthetic test languages.
SYLLABLES = {
    "kato": "ka to mi ren sol va du ny",
    "brix": "br ix ou ge sch to ll ä",
    "ruso": "ра ус со ки не",
}


def make_labelled_df(spark, rows):
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return train_language_model(
        make_labelled_df(
            spark, [*rows, (None, "kato"), ("123", "digits"), ("unlabelled", None)]
        )
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(medium_dir, "documents")
    }
    predictions = predicted_languages(spark, medium_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_detects_language_mixtures_and_ignores_isolated_foreign_words(spark, model):
    kato, brix = (generate_text(9, 4000, SYLLABLES[lang]) for lang in ("kato", "brix"))
    rows = [
        (1, f"{kato[:7000]} {brix[:3000]}"),
        (2, f"{kato} schou"),
        (3, brix.upper()),
    ]
    mixed, with_foreign_word, uppercase = (
        identify_languages(texts(spark, rows), model).orderBy("doc_id").collect()
    )
    assert dict(mixed.languages) == pytest.approx({"kato": 0.7, "brix": 0.3}, abs=0.03)
    assert (mixed.lang_pred, mixed.score) == ("kato", pytest.approx(0.7, abs=0.03))
    assert (with_foreign_word.languages, uppercase.languages) == (
        [("kato", 1.0)],
        [("brix", 1.0)],
    )


def test_edge_case_predictions_are_independent_of_order_and_partitioning(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = [*make_edge_case_rows(), (1, "12 + 3 🙂"), (2, "a")]
    predictions_df = identify_languages(texts(spark, rows), model)
    for row in predictions_df.collect():
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in SYLLABLES
            if has_letters
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert 0 <= row.score <= 1 and row.verdict == "theirs"
    assert_rows(
        identify_languages(texts(spark, rows[::-1]).coalesce(1), model),
        collect_rows(predictions_df),
    )


def test_model_is_independent_of_languages_per_partition(spark, model):
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for seed in range(5)
        for lang, syllables in SYLLABLES.items()
    ]
    replicated_rows = [
        (text, f"{lang}-{copy:02}") for copy in range(15) for text, lang in rows
    ]
    trained_model = train_language_model(
        make_labelled_df(spark, replicated_rows).coalesce(1)
    )
    assert trained_model.languages == sorted({lang for _, lang in replicated_rows})
    assert np.allclose(
        trained_model.log_likelihoods,
        np.repeat(model.log_likelihoods, 15, axis=0),
        atol=1e-5,
    )


def test_empty_input_no_labels_and_too_many_labels(spark, model):
    assert identify_languages(texts(spark, []), model).isEmpty()
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert_rows(
        identify_languages(texts(spark, [(1, "kato")]), empty_model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    with pytest.raises(ValueError):
        train_language_model(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )
