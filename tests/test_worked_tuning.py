"""Test the word discovery variants and their diagnostic reports against hand-computed results."""

import math
from dataclasses import replace

from pyspark.sql import functions as F

from lexmine.learning.wordhood import fit_thresholds, majority_vote_labels
from lexmine.operators import corpus, diagnostics, discovery
from lexmine.operators.segmentation import evaluate_segmentation
from lexmine.plans import lexicons, saved_runs
from lexmine.settings import Settings
from tests import made_up
from tests.compare import assert_rows
from tests.frames import dictionary, docs, create_df, matcher, make_document_passages

# Three occurrences with distinct neighbors qualify as a word: their entropy, ln 3 = 1.0986, exceeds min_freedom.
SETTINGS = Settings(
    max_len=3, min_count=3, min_cohesion=2, min_freedom=1.0, shard_bytes=100
)

# The first shard yields the words ab, cd and gh. The second adds one ab, the third ef, and gh with constant neighbors.
TWO_SHARDS = [
    "1ab2ab3ab4cd5cd6cd7ef8ef9ghAghBghC".ljust(50),
    ("DabEef" + "FghG" * 7).ljust(50),
]


def make_text_with_repeats(word: str, repeats: int, length: int) -> str:
    """Return a text of the given length with `repeats` occurrences of `word` among unique filler characters."""
    fillers = [chr(0x5000 + i) for i in range(length - repeats * len(word))]
    return word.join(fillers[: repeats + 1]) + "".join(fillers[repeats + 1 :])


def make_advert(line_id, body, category=None):
    return line_id, 1, None, category, None, made_up.MONDAY, body


def test_sharding_loses_adds_and_undercounts_words(spark):
    result = diagnostics.shard_loss_report(
        docs(spark, TWO_SHARDS), "text", ["doc_id"], SETTINGS
    )
    expected = [
        ("ab", 3, 4, "undercounted"),
        ("cd", 3, 3, "same"),
        ("ef", None, 3, "lost"),
    ]
    assert_rows(result, [*expected, ("gh", 3, None, "shard_only")])


def test_shard_size_sweep_counts_words_unique_to_each_size(spark):
    result = diagnostics.shard_size_sweep(
        docs(spark, TWO_SHARDS), "text", ["doc_id"], [102, 103], SETTINGS
    )
    assert_rows(result, [(102, 2, 3, 9, 1), (103, 1, 3, 10, 1)])


def test_recount_includes_shards_that_rejected_the_word(spark):
    result = discovery.discover_words_recounted(
        docs(spark, TWO_SHARDS), "text", ["doc_id"], SETTINGS
    )
    assert_rows(result, [("ab", 4, 3, 1, 2), ("cd", 3, 3, 1, 1), ("gh", 10, 3, 1, 2)])


def test_shards_are_split_by_raw_bytes_and_measured_in_clean_characters(spark):
    # The record sizes are 7, 1, 4 and 3 bytes, so the 15 bytes split into two shards at offset 7.
    docs_df = docs(spark, ["急售", None, "！", "a,"]).withColumn(
        "clean_len", F.length(corpus.clean("text"))
    )
    result = corpus.shard_lengths(
        corpus.assign_shards(docs_df, "text", ["doc_id"], 15), "doc_id"
    )
    assert_rows(result, [(0, 0, 0, 1, 7, 2), (1, 1, 3, 3, 8, 1)])


def test_sweep_count_and_cohesion_thresholds_are_inclusive(spark):
    grid = diagnostics.SettingsGrid([2], [3, 4], [3, 4], [1.0, 1.1])
    result = diagnostics.threshold_sweep(
        make_document_passages(docs(spark, ["1ab2ab3ab"])),
        dictionary(spark, "ab", "ab"),
        grid,
    )
    assert result.count() == 8
    assert_rows(
        result.filter("words + total_freq + known > 0"), [(2, 3, 3, 1.0, 1, 3, 1)]
    )


def test_gate_funnel_counts_distinct_ngrams_by_script(spark):
    result = diagnostics.gate_funnel(
        make_document_passages(docs(spark, ["01ab2ab急售急售急售ab"])),
        replace(SETTINGS, max_len=2),
    )
    counts = {
        "digits": (1, 0, 0, 0),
        "ascii": (4, 1, 1, 1),
        "mixed": (2, 0, 0, 0),
        "han": (2, 1, 1, 0),
    }
    assert_rows(
        result, [(2, script, *stage_counts) for script, stage_counts in counts.items()]
    )


def test_missed_word_diagnosis_reports_first_failed_filter(spark):
    expected = [
        ("a b", "characters", None),
        ("", "length", None),
        ("1ab2", "length", None),
        ("qq", "absent", 0),
        ("1a", "rare", 1),
        ("zz", "loose", 39),
        ("cd", "bound_left", 3),
        ("ef", "bound_right", 3),
        ("ab", "found", 3),
    ]
    passages = make_document_passages(
        docs(spark, ["1ab2ab3ab", "xcd4xcd5xcd6", "efy7efy8efy", "z" * 40])
    )
    entries = dictionary(spark, "ab", *(word for word, _, _ in expected))
    assert_rows(
        diagnostics.missed_word_diagnosis(passages, entries, SETTINGS), expected
    )


def test_recovery_is_scored_per_group_even_without_text(spark):
    rows = [
        (0, "1 ab 2 ab\t3\nab, 4cd5cd6cd", "en"),
        (1, "cd cd cd", None),
        (2, None, "xx"),
    ]
    spaced_df = create_df(spark, "doc_id long, text string, lang string", rows)
    result = diagnostics.spaced_text_recovery(
        spaced_df, "text", ["doc_id"], "lang", SETTINGS
    )
    assert_rows(result, [("en", 2, 1, 1), (None, 0, 1, 0), ("xx", 0, 0, 0)])


def test_token_is_correct_only_when_both_boundaries_match(spark):
    rows = [(1, "book", ["ab", "c", "，", None, "d"]), (2, None, None)]
    sentences = create_df(spark, "id long, genre string, pieces array<string>", rows)
    result = evaluate_segmentation(
        sentences, "id", "genre", matcher(spark, {"ab": 1, "cd": 1})
    )
    assert_rows(result, [("book", 3, 2, 1, 0.4), (None, 0, 0, 0, None)])


def test_normalized_spellings_are_counted_together_and_ties_break_lexicographically(
    spark,
):
    docs_df = docs(spark, ["一j6二Ｊ６三J", "6四j6五J-6"])
    assert_rows(
        discovery.discover_words_folded(docs_df, "text", ["doc_id"], SETTINGS),
        [("j6", 5, 3, "J6")],
    )


def test_long_word_is_accepted_at_exactly_min_count_and_min_cohesion(spark, tmp_path):
    for length, expected in ((720, [("abcdefghi", 12, 60.0, math.log(12))]), (719, [])):
        adverts = [make_advert(1, make_text_with_repeats("abcdefghi", 12, length))]
        data_dir = made_up.write_tables(tmp_path / str(length), adverts=adverts)
        assert_rows(lexicons.discover_long_words(spark, data_dir), expected)


def test_discovery_runs_separately_per_raw_category_value(spark, tmp_path):
    text = make_text_with_repeats("ab", 12, 720)
    split_adverts = [
        make_advert(1, text[:2]),
        make_advert(2, text[:2], "van"),
        make_advert(3, text[2:]),
        make_advert(4, text[2:], "van "),
    ]
    data_dir = made_up.write_tables(
        tmp_path, adverts=[*split_adverts, make_advert(5, text, "")]
    )
    assert_rows(
        lexicons.discover_words_by_category(spark, data_dir),
        [(None, "ab", 12, 1), ("", "ab", 12, 1)],
    )


def test_discovery_by_book_uses_prose_settings(spark, tmp_path):
    texts = {
        1: make_text_with_repeats("ab", 10, 400),
        2: make_text_with_repeats("ab", 9, 400),
        3: make_text_with_repeats("ab", 10, 399),
    }
    lines = [
        (book, start, text[start : start + 5])
        for book, text in texts.items()
        for start in range(0, 400, 5)
    ]
    data_dir = made_up.write_tables(tmp_path, book_lines=lines[::-1])
    assert_rows(lexicons.discover_words_by_book(spark, data_dir), [(1, "ab", 10, 1)])


def test_labels_require_majority_of_distinct_reviews(spark):
    rows = [
        (1, "ab", True),
        (1, "ab", True),
        (2, "ab", False),
        (3, "cd", None),
        (4, "cd", False),
        (5, None, True),
    ]
    reviews = create_df(
        spark, "review_id long, candidate string, is_word boolean", rows
    )
    assert_rows(majority_vote_labels(reviews), [("cd", False)])


def test_fit_thresholds_breaks_ties_by_strictest_thresholds(spark):
    rows = [
        ("ab", True, 30.0, 2.0, 1.0),
        ("cd", False, 99.0, 3.0, 3.0),
        ("ef", False, 29.0, 3.0, 3.0),
    ]
    schema = "gram string, label boolean, cohesion double, left_entropy double, right_entropy double"
    examples = create_df(spark, schema, [*rows, ("abc", False, 99.0, 3.0, 3.0)])
    assert_rows(fit_thresholds(examples), [(2, 30, 0.9, 3, 2 / 3)])


def test_saved_runs_are_audited_compared_and_ranked(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        (1, 0): ["(5,ab)", "(5,cd)", "(2,ef)", "(1,gh)"],
        (4, 0): ["(3,ab)", None, "(03,zz)"],
        (4, 2): ["(4,cd)", "(3,ab)", "(2,ef)", "(1,ij)"],
    }
    lines = [
        (*file_key, line_no, line)
        for file_key, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    data_dir = made_up.write_tables(tmp_path, lexicon_lines=[*lines, lines[0]])
    assert_rows(
        saved_runs.lexicon_run_audit(spark, data_dir),
        [(1, 4, 0, 0, 0, 0, True), (4, 7, 2, 1, 1, 1, False)],
    )
    changes = [
        ("ab", 5, 6, "up"),
        ("cd", 5, 4, "down"),
        ("gh", 1, None, "dropped"),
        ("ij", None, 1, "added"),
    ]
    assert_rows(
        saved_runs.lexicon_run_diff(spark, data_dir),
        [(4, word, 1, *rest) for word, *rest in changes],
    )
    ranks = [
        ("ab", 11, 1, 11),
        ("cd", 9, 2, 20),
        ("ef", 4, 3, 24),
        ("gh", 1, 4, 25),
        ("ij", 1, 5, 26),
    ]
    assert_rows(
        saved_runs.rank_words(spark, data_dir),
        [(*row, cumulative_freq / 26) for *row, cumulative_freq in ranks],
    )
