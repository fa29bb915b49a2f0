"""Test word discovery against hand-computed results and the reference implementation."""

import math
from dataclasses import replace

import pytest

from lexmine import Settings, discover_words, discover_words_global, top_words
from lexmine.operators.corpus import locate
from lexmine.operators.discovery import judge
from lexmine.operators.lexicon import merge_word_counts
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.operators.passages import build_passages
from lexmine.operators.scores import add_cohesion_scores
from lexmine.sources.tables import load
from tests import frames, made_up, model
from tests.compare import assert_rows, collect_rows

FOUR_CONTEXT_TEXTS = ["甲百姓乙", "丙百姓丁", "戊百姓己", "庚百姓辛"]
BOUNDARY_SETTINGS = Settings(max_len=3, min_count=4, min_cohesion=4, min_freedom=1.38)


def make_passages(spark, *shards):
    rows = [
        (shard_id, n, text)
        for shard_id, texts in enumerate(shards)
        for n, text in enumerate(texts)
    ]
    return build_passages(
        locate(
            frames.create_df(spark, "shard_id long, n long, text string", rows),
            "text",
            ["n"],
        ),
        8,
    )


@pytest.fixture(scope="module")
def four(spark):
    return make_passages(spark, FOUR_CONTEXT_TEXTS)


def test_count_and_cohesion_thresholds_are_inclusive(four):
    assert_rows(
        judge(four, BOUNDARY_SETTINGS), [(0, "百姓", 4, 4.0, *[math.log(4)] * 3)]
    )


@pytest.mark.parametrize(
    "stricter", [{"min_count": 5}, {"min_cohesion": 5}, {"min_freedom": 1.39}]
)
def test_rejects_candidates_below_any_threshold(four, stricter):
    assert_rows(judge(four, replace(BOUNDARY_SETTINGS, **stricter)), [])


def test_words_span_punctuation_and_record_boundaries(spark):
    passages_df = make_passages(
        spark, ["甲百", "！！", "姓乙丙", "百", None, "姓", "丁戊百，姓己庚百姓辛"]
    )
    assert_rows(
        judge(passages_df, BOUNDARY_SETTINGS).select("word", "freq"), [("百姓", 4)]
    )


def test_freedom_threshold_is_exclusive_and_rejects_fragments(spark):
    passages_df = make_passages(
        spark, [text.replace("百姓", "捷克斯洛伐克") for text in FOUR_CONTEXT_TEXTS]
    )
    assert_rows(
        judge(passages_df, Settings(8, 4, 4, 0)).select("word", "freq"),
        [("捷克斯洛伐克", 4)],
    )


def test_cohesion_is_raw_probability_ratio(spark):
    passages_df = make_passages(spark, ["百姓" + "百一" * 3 + "姓" + "一" * 9991])
    scores_df = add_cohesion_scores(
        frequent_ngrams(passages_df, Settings(max_len=2, min_count=1))
    )
    assert_rows(scores_df.filter("gram = '百姓'").select("cohesion"), [(1250.0,)])


def test_text_boundary_counts_as_neighbor(spark):
    words_df = judge(make_passages(spark, ["百姓甲百姓"]), Settings(2, 2, 2, 0.5))
    assert_rows(words_df, [(0, "百姓", 2, 2.5, *[math.log(2)] * 3)])


def test_counts_overlapping_occurrences(spark):
    words_df = judge(make_passages(spark, ["急急急急"]), Settings(3, 1, 0, 0))
    assert_rows(
        words_df.select("word", "freq", "cohesion"),
        [("急急", 3, 0.75), ("急急急", 2, 2 / 3)],
    )


def test_merged_counts_include_only_shards_that_accept_the_word(spark):
    words_df = judge(
        make_passages(
            spark,
            FOUR_CONTEXT_TEXTS,
            FOUR_CONTEXT_TEXTS,
            FOUR_CONTEXT_TEXTS[:2],
            FOUR_CONTEXT_TEXTS[2:],
        ),
        BOUNDARY_SETTINGS,
    )
    assert_rows(merge_word_counts(words_df), [("百姓", 8, 2)])


@pytest.mark.parametrize("texts", [[], ["", "！？", None]])
def test_empty_corpus_returns_no_words(spark, texts):
    assert_rows(discover_words(frames.docs(spark, texts), "text", ["doc_id"]), [])


def test_sharded_discovery_matches_reference_without_broadcast(
    spark, many_partitions, no_broadcast
):
    texts = made_up.texts(400)
    settings = Settings(5, 4, 20, 1.0, shard_bytes=9000)
    expected = model.sharded_words([(text or "").encode() for text in texts], settings)
    assert len(expected) > 50
    assert_rows(
        discover_words(frames.docs(spark, texts), "text", ["doc_id"], settings),
        model.rank_lexicon(expected),
    )


def test_single_shard_matches_global_discovery(spark, small_dir):
    documents_df = load(spark, small_dir, "documents", "doc_id", "text")
    sharded_rows = collect_rows(
        discover_words(documents_df, "text", ["doc_id"]).orderBy("position")
    )
    assert (len(sharded_rows), sharded_rows[:2]) == (
        14,
        [("TH", 300, 1), ("from", 200, 2)],
    )
    assert_rows(
        discover_words_global(documents_df, "text", ["doc_id"]).select(
            "word", "freq", "position"
        ),
        sharded_rows,
    )


def test_top_words_breaks_ties_by_code_point(spark):
    words_df = frames.lexicon(spark, {"解放": 5, "ab": 5, "Zz": 5, "00": 1, "价格": 9})
    assert_rows(top_words(words_df, 3), [("价格", 9, 1), ("Zz", 5, 2), ("ab", 5, 3)])
