import pytest

from lexmine.functions import text
from lexmine.operators.corpus import clean_text, cleaning_loss
from lexmine.settings import Settings
from tests import frames
from tests.compare import assert_rows

CLEANING_CASES = {
    "9.6米 高栏！": "96米高栏",
    "8.25-16": "82516",
    "解放J6/j6": "解放J6j6",
    "万元\\n位置": "万元n位置",
    "万元\n位置": "万元位置",
    "café Größe": "cafGre",
    "ＡＢ１２": "",
    "䷿一龥龦": "一龥",
    "😀\U00020000〇": "",
    "/09:@AZ[`az{_": "09AZaz",
    None: "",
}


def test_cleaning_keeps_only_word_characters(spark):
    cleaned = clean_text(frames.docs(spark, CLEANING_CASES), "text").select(
        "doc_id", "clean", "deleted"
    )
    assert_rows(
        cleaned,
        [
            (n, expected, len(raw or "") - len(expected))
            for n, (raw, expected) in enumerate(CLEANING_CASES.items())
        ],
    )


def test_cleaning_loss_counts_code_points_and_merged_numbers(spark):
    loss = cleaning_loss(frames.docs(spark, ["1.2.3 a.b", "4..5😀6", None]), "text")
    assert_rows(loss, [(ord("."), 5, 2, 2), (ord(" "), 1, 1, 0), (ord("😀"), 1, 1, 1)])


def test_normalizes_case_and_width(spark):
    normalized = frames.docs(spark, ["Ｊ６－ｊ6 解放Zé"]).select(
        text.normalize_case_and_width(text.clean_keeping_wide("text"))
    )
    assert_rows(normalized, [("j6j6解放z",)])


def test_classifies_text_by_script(spark):
    scripts = {"解放": "han", "007": "digits", "J6": "ascii", "解6": "mixed"}
    assert_rows(
        frames.docs(spark, scripts).select("text", text.script("text")), scripts.items()
    )


@pytest.mark.parametrize(
    ("name", "value"), [("max_len", 1), ("min_count", 0), ("shard_bytes", 0)]
)
def test_invalid_settings_are_rejected(name, value):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: value})
