"""Test the lexicon curation and usage reports against hand-computed results."""

import math
from datetime import timedelta

from lexmine.operators import curation, usage
from lexmine.operators.completions import suggest, build_word_completions
from tests.compare import assert_rows
from tests.frames import (
    dictionary,
    docs,
    create_df,
    lexicon,
    matcher,
    make_document_passages,
    records,
)
from tests.made_up import MONDAY


def test_new_words_exclude_exact_matches_of_cleaned_dictionary_entries(spark):
    passages = make_document_passages(docs(spark, [None, "x1", "2急售", "12aB急J"]))
    words = lexicon(spark, {"12": 2, "急售": 1, "aB": 1, "急J": 1})
    result = curation.new_words(
        passages, "doc_id", words, dictionary(spark, " 急售 ", "aBc", "ab"), 8
    )
    assert_rows(
        result, [("12", 2, 1, "digits"), ("aB", 1, 3, "ascii"), ("急J", 1, 3, "mixed")]
    )


def test_domain_terms_count_across_lines_but_not_across_books(spark):
    books = create_df(
        spark,
        "shard_id long, doc_id long, text string",
        [(1, 1, "a"), (1, 2, "aab"), (2, 1, "cxxxx")],
    )
    word_matcher = matcher(spark, {"aa": 2, "bc": 1})
    result = curation.domain_terms(
        make_document_passages(docs(spark, ["aaabc"])),
        word_matcher,
        make_document_passages(books),
    )
    assert_rows(
        result, [("aa", 2, 2, (3 / 6) / (3 / 10)), ("bc", 1, 0, (2 / 6) / (1 / 10))]
    )


def test_boundary_artifacts_classify_each_occurrence_once(spark):
    result = curation.boundary_artifacts(
        docs(spark, ["ab ab a,b a,", None, "b"]), "text", matcher(spark, {"ab": 4})
    )
    assert_rows(result, [("ab", 4, 2, 1, 1)])


def test_top_seller_ignores_nulls_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, 1, 9, "aba"),
        (2, 2, None, "bcd"),
        (3, 1, 4, "abab"),
        (4, 3, None, "ab"),
    ]
    passages = make_document_passages(
        create_df(spark, "doc_id long, ad_id long, seller_id long, text string", rows)
    )
    result = curation.seller_spread(passages, matcher(spark, {"ab": 5, "cd": 1}))
    assert_rows(result, [("ab", 5, 2, 2, 4, 0.4), ("cd", 1, 1, 0, None, None)])


def test_nested_words_count_occurrences_outside_longer_words(spark):
    result = curation.nested_words(
        make_document_passages(docs(spark, ["abc,xab,ab"])),
        matcher(spark, {"ab": 3, "xab": 1, "abc": 1}),
    )
    assert_rows(
        result, [("ab", 3, 2, "abc", 1), ("abc", 1, 0, None, 1), ("xab", 1, 0, None, 1)]
    )


def test_particles_match_entries_exactly_and_only_at_word_edges(spark):
    entries = [
        ("的", "stop"),
        ("了", "stop"),
        ("在", "Stop"),
        (" 是", "stop"),
        ("的话", "place"),
    ]
    words = {
        "的车了": 5,
        "的客户": 4,
        "客户": 9,
        "了的": 3,
        "的话": 2,
        "好的车": 1,
        "在家": 1,
        "是的": 1,
    }
    result = curation.particle_edge_words(
        lexicon(spark, words),
        create_df(spark, "word string, word_class string", entries),
    )
    expected = [
        ("的车了", 5, "车", None, False),
        ("的客户", 4, "客户", 9, False),
        ("了的", 3, "", None, False),
        ("的话", 2, "话", None, True),
        ("是的", 1, "是", None, False),
    ]
    assert_rows(result, expected)


def test_concordance_includes_overlaps_and_truncates_context_at_corpus_bounds(spark):
    passages = make_document_passages(docs(spark, ["a", "aa-x", "y,zaaa"]), margin=10)
    result = curation.word_concordance(
        passages, "doc_id", matcher(spark, {"aa": 4}), examples=3, context=2
    )
    assert_rows(
        result,
        [
            ("aa", 1, 0, 1, "", "ax"),
            ("aa", 2, 1, 1, "a", "xy"),
            ("aa", 3, 2, 3, "yz", "a"),
        ],
    )


def test_word_index_includes_overlaps_but_not_cross_record_matches(spark):
    result = usage.build_word_index(
        records(spark, ["aaab", "a", "a"]),
        "doc_id",
        matcher(spark, {"aa": 3, "aab": 1}),
    )
    assert_rows(result, [("aa", 0, 2, [1, 2]), ("aab", 0, 1, [2])])


def test_keywords_count_empty_records_and_break_ties_by_word(spark):
    rows = enumerate([["b", "a", "c", "c"], ["c"], [], []])
    result = usage.extract_record_keywords(
        create_df(spark, "doc_id long, words array<string>", rows), "doc_id", k=2
    )
    assert_rows(
        result,
        [
            (0, "a", 1, 1, math.log(4)),
            (0, "b", 2, 1, math.log(4)),
            (1, "c", 1, 1, math.log(2)),
        ],
    )


def test_group_keywords_exclude_words_at_exactly_their_overall_rate(spark):
    rows = [(1, "van", "ababcdxy"), (2, None, "cdcdabxy"), (3, "crane", "abcd00xy")]
    passages = make_document_passages(
        create_df(spark, "doc_id long, category string, text string", rows)
    )
    result = usage.extract_group_keywords(
        passages, "category", matcher(spark, {"ab": 4, "cd": 4, "xy": 3})
    )
    assert_rows(
        result,
        [("van", "ab", 1, 2, 2 * math.log(1.5)), (None, "cd", 1, 2, 2 * math.log(1.5))],
    )


def test_trending_words_use_seven_day_lookback(spark):
    days = {offset: MONDAY + timedelta(days=offset, hours=23) for offset in (0, 7, 8)}
    rows = [
        (1, days[0], "cdab"),
        (2, days[7], "ababef"),
        (3, days[8], "abcd"),
        (4, None, "ab"),
    ]
    passages = make_document_passages(
        create_df(spark, "doc_id long, posted timestamp_ntz, text string", rows)
    )
    result = usage.find_trending_words(
        passages, "posted", matcher(spark, {"ab": 5, "cd": 2, "ef": 1}), k=1
    )
    expected = [
        (0, "ab", 1, 1, 0, 1.0),
        (7, "ab", 1, 2, 1, 14 / 8),
        (8, "cd", 1, 1, 0, 1.0),
    ]
    assert_rows(result, [(days[day].date(), *rest) for day, *rest in expected])


def test_rare_pairs_are_filtered_but_included_in_marginal_counts(spark):
    sequences = create_df(
        spark, "words array<string>", [(["a", "b", "a"],), (["a", "x", "x", "b"],)]
    )
    # The pairs a-b, a-x and b-x each co-occur twice.
    result = usage.compute_word_cooccurrence(sequences, reach=2, min_meetings=2)
    assert_rows(
        result,
        [(*pair, 2, math.log(4 * 6 * 2 / (4 * 4))) for pair in ("ab", "ax", "bx")],
    )
    assert_rows(
        usage.compute_word_cooccurrence(sequences, reach=1, min_meetings=2),
        [("a", "b", 2, math.log(4 * 4 * 2 / 9))],
    )


def test_completions_truncate_ties_at_k_and_count_all_matches(spark):
    result = build_word_completions(
        lexicon(spark, {"ab": 5, "abc": 5, "aB": 5, "急售": 1}), k=2
    )
    expected = [
        ("a", "aB", 1, 5, 3),
        ("a", "ab", 2, 5, 3),
        ("aB", "aB", 1, 5, 1),
        ("ab", "ab", 1, 5, 2),
        ("ab", "abc", 2, 5, 2),
        ("abc", "abc", 1, 5, 1),
        ("急", "急售", 1, 1, 1),
        ("急售", "急售", 1, 1, 1),
    ]
    assert_rows(result, expected)
    assert (suggest(result, "a"), suggest(result, "x")) == (["aB", "ab"], [])
