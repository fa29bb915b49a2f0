from dataclasses import replace
from datetime import timedelta

import pytest

from lexmine import Settings
from lexmine.maintenance.dictionary import Dictionary
from lexmine.maintenance.live_counts import IncrementalNgramCounts
from lexmine.maintenance.resumable import ResumableDiscovery
from lexmine.maintenance.weekly import WeeklyLexicon
from lexmine.sources.tables import SCHEMAS
from tests import frames, made_up, model
from tests.compare import assert_rows
from tests.made_up import MONDAY

SETTINGS = Settings(5, 4, 20, 1.0, shard_bytes=9000)
TEXTS = made_up.texts(300)


def resumable(spark, path, texts=TEXTS, settings=SETTINGS):
    return ResumableDiscovery(
        frames.docs(spark, texts), "text", ["doc_id"], str(path), settings
    )


def test_interrupted_run_resumes_unfinished_shards(
    spark, tmp_path, crash_before_publishing
):
    initial_run = resumable(spark, tmp_path)
    assert initial_run.advance(2) == 2
    with crash_before_publishing():
        initial_run.advance(1)
    with pytest.raises(RuntimeError, match="not finished"):
        initial_run.lexicon()

    resumed_run = resumable(spark, tmp_path)
    assert resumed_run.advance(100) == resumed_run.shard_count - 2
    expected = model.sharded_words([(text or "").encode() for text in TEXTS], SETTINGS)
    assert_rows(resumed_run.finish().drop("shards"), expected.items())


def test_shard_without_words_is_marked_complete(spark, tmp_path):
    run = resumable(spark, tmp_path, ["！"])
    assert [run.advance(5), run.advance(5)] == [1, 0]


def test_resume_rejects_changed_settings_or_input(spark, tmp_path):
    resumable(spark, tmp_path, ["ab", "cd"])
    with pytest.raises(ValueError, match="other settings"):
        resumable(spark, tmp_path, ["ab", "cd"], replace(SETTINGS, min_count=5))
    with pytest.raises(ValueError, match="other input"):
        resumable(spark, tmp_path, ["cd", "ab"])


def test_resume_accepts_same_text_with_different_sort_keys(spark, tmp_path):
    resumable(spark, tmp_path, ["ab", "cd"]).advance(1)
    renumbered_df = frames.create_df(
        spark, "doc_id long, text string", [(5, "ab"), (9, "cd")]
    )
    assert (
        ResumableDiscovery(
            renumbered_df, "text", ["doc_id"], str(tmp_path), SETTINGS
        ).advance(1)
        == 0
    )


def test_weekly_loads_are_idempotent_and_order_independent(spark, tmp_path):
    first_week_end = MONDAY + timedelta(days=7, microseconds=-1)
    texts_by_week = {MONDAY: TEXTS[:200], MONDAY + timedelta(days=7): TEXTS[200:]}
    rows = [
        (n, text, max(week, first_week_end))
        for week, texts in texts_by_week.items()
        for n, text in enumerate(texts)
    ]
    weekly_lexicon = WeeklyLexicon(spark, str(tmp_path), SETTINGS)
    for batch in (rows[200:], rows, rows):
        weekly_lexicon.load(
            frames.create_df(spark, "n long, text string, at timestamp_ntz", batch),
            "text",
            ["n"],
            "at",
        )

    words_by_week = {
        week.date(): model.words(["".join(map(model.clean, texts))], SETTINGS)
        for week, texts in texts_by_week.items()
    }
    expected = []
    for word in set().union(*words_by_week.values()):
        freq_by_week = {
            week: words[word] for week, words in words_by_week.items() if word in words
        }
        expected.append(
            (
                word,
                sum(freq_by_week.values()),
                len(freq_by_week),
                min(freq_by_week),
                max(freq_by_week),
            )
        )
    assert_rows(weekly_lexicon.lexicon(), expected)


def test_dictionary_refresh_is_atomic_and_idempotent(
    spark, tmp_path, crash_before_publishing
):
    dictionary = Dictionary(spark, str(tmp_path))
    dictionary.start_from(
        frames.create_df(
            spark,
            "word string, weight long",
            [("aa", 1), ("aa", 4), ("bb", None), ("cc", 2)],
        )
    )
    words_df = frames.lexicon(spark, {"bb": 20, "dd": 30})
    reviews = [
        (1, "cc", True, MONDAY),
        (2, "cc", False, MONDAY),
        (3, "cc", None, MONDAY),
        (4, None, False, MONDAY),
    ]
    reviews_df = frames.create_df(spark, SCHEMAS["word_reviews"], reviews)

    with crash_before_publishing():
        dictionary.refresh(words_df, reviews_df)
    assert_rows(
        dictionary.entries().drop("status"), [("aa", 4), ("bb", None), ("cc", 2)]
    )
    dictionary.refresh(words_df, reviews_df)
    assert_rows(
        dictionary.entries(),
        [("aa", 4, "kept"), ("bb", 20, "updated"), ("dd", 30, "added")],
    )
    dictionary.refresh(words_df, reviews_df)
    assert_rows(
        dictionary.entries().drop("status"), [("aa", 4), ("bb", 20), ("dd", 30)]
    )


def test_incremental_counts_apply_changes_and_ignore_replayed_or_stale_events(
    spark, tmp_path
):
    ngram_counts = IncrementalNgramCounts(
        spark, str(tmp_path), Settings(max_len=2, min_count=3)
    )
    adverts = [(1, 1, "old"), (2, 1, "aaa"), (3, 2, "ab"), (4, 3, None)]
    ngram_counts.start_from(
        frames.create_df(spark, "line_id long, ad_id long, body string", adverts)
    )
    assert_rows(ngram_counts.counts(), model.counts(["aaa", "ab"], 2).items())

    next_day = MONDAY + timedelta(days=1)
    changes = [
        (1, 1, "delete", next_day, "x"),
        (2, 1, "upsert", MONDAY, "y"),
        (3, 9, "upsert", next_day, "b,b"),
        (4, 2, "DELETE", next_day, None),
    ]
    threshold_crossings_df = ngram_counts.apply(
        frames.create_df(spark, SCHEMAS["advert_changes"], changes)
    )
    assert_rows(threshold_crossings_df, [("a", 4, 1), ("b", 1, 3)])
    replayed_df = frames.create_df(
        spark, SCHEMAS["advert_changes"], [*changes[1:], (5, 9, "delete", MONDAY, None)]
    )
    assert_rows(ngram_counts.apply(replayed_df), [])
    assert_rows(ngram_counts.counts(), model.counts(["ab", "bb"], 2).items())
    assert_rows(ngram_counts.store.read("quarantine"), changes[3:])
