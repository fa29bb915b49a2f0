"""Test the approximate jobs against exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from lexmine.operators import preview
from lexmine.operators.ngrams import frequent_ngrams
from lexmine.operators.similarity import find_similar_words
from lexmine.plans import estimates
from lexmine.plans.inputs import load_feed_passages, discover_lexicon
from lexmine.settings import DEFAULT
from tests import frames, made_up, model
from tests.compare import assert_rows
from tests.made_up import MONDAY, read_columns

pytestmark = pytest.mark.usefixtures("checked_plans")


def read_cleaned_bodies(data_dir):
    return [
        model.clean(body)
        for _, body in sorted(read_columns(data_dir, "adverts", "line_id", "body"))
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_approx_distinct_ngrams_match_cumulative_weekly_counts(spark, small_dir):
    adverts = [
        (received_at.date() - timedelta(received_at.weekday()), body)
        for received_at, body in read_columns(
            small_dir, "adverts", "received_at", "body"
        )
    ]
    expected = {}
    for week in {week for week, _ in adverts}:
        counts = model.counts(
            model.clean(body) for advert_week, body in adverts if advert_week <= week
        )
        for length in range(1, 9):
            freqs = [freq for gram, freq in counts.items() if len(gram) == length]
            expected[week, length] = (sum(freqs), approx_count(len(freqs)))
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_ngrams(spark, small_dir).collect()
    } == expected


def test_week_without_text_has_zero_ngrams(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, adverts=[(1, 1, None, None, None, MONDAY, None)]
    )
    assert_rows(
        estimates.approx_distinct_ngrams(spark, data_dir),
        [(MONDAY.date(), length, 0, 0) for length in range(1, 9)],
    )


def test_finds_heavy_hitters_and_excludes_rare_ngrams(spark, medium_dir):
    counts = model.counts(read_cleaned_bodies(medium_dir))
    totals = Counter()
    for gram, freq in counts.items():
        totals[len(gram)] += freq
    actual = estimates.approx_heavy_ngrams(spark, medium_dir).collect()
    heavy_hitters = {
        gram
        for gram, freq in counts.items()
        if len(gram) > 1 and freq * 5000 >= totals[len(gram)]
    }
    assert heavy_hitters and heavy_hitters <= {row.gram for row in actual}
    for gram, total, estimate in actual:
        assert total == totals[len(gram)]
        assert abs(estimate - counts[gram]) <= total / 10000 <= counts[gram]


def test_score_quantile_rank_error_is_within_one_percent(spark, small_dir):
    text = "".join(read_cleaned_bodies(small_dir))
    ngram_stats = model.frequent([text])
    scores = defaultdict(list)
    for gram, (freq, left_entropy, right_entropy) in ngram_stats.items():
        if len(gram) > 1:
            max_split_product = max(
                ngram_stats[gram[:i]][0] * ngram_stats[gram[i:]][0]
                for i in range(1, len(gram))
            )
            for metric, value in {
                "freq": freq,
                "cohesion": freq * len(text) / max_split_product,
                "freedom": min(left_entropy, right_entropy),
            }.items():
                scores[len(gram), metric].append(value)
    quantiles = estimates.approx_score_quantiles(spark, small_dir).collect()
    assert len(quantiles) == 6 * len(scores)
    for length, metric, pct, ngram_count, estimate in quantiles:
        sorted_scores = sorted(scores[length, metric])
        low, high = (
            sorted_scores[math.ceil(len(sorted_scores) * (pct + delta) / 100) - 1]
            for delta in (-1, 1)
        )
        assert ngram_count == len(sorted_scores)
        assert low - 1e-9 <= estimate <= high + 1e-9


def test_word_reach_deduplicates_adverts_and_sellers_across_weeks(spark, odd_dir):
    adverts = [
        (ad_id, seller_id, model.clean(body))
        for ad_id, seller_id, body in read_columns(
            odd_dir, "adverts", "ad_id", "seller_id", "body"
        )
    ]
    expected = {}
    for (word,) in read_columns(odd_dir, "known_words", "word"):
        if matches := [
            (ad_id, seller_id)
            for ad_id, seller_id, text in adverts
            if 2 <= len(word or "") <= 8 and word in text
        ]:
            ad_ids, seller_ids = map(set, zip(*matches))
            expected[word] = (
                len(matches),
                approx_count(len(ad_ids)),
                approx_count(len(seller_ids - {None})),
            )
    assert {
        row.word: row[1:]
        for row in estimates.approx_word_reach(spark, odd_dir).collect()
    } == expected


def test_preview_scores_fewer_than_half_of_frequent_ngrams(
    spark, medium_dir, monkeypatch
):
    passages_df = load_feed_passages(spark, medium_dir)
    candidate_counts = []
    original_shard_words = preview.shard_words
    monkeypatch.setattr(
        preview,
        "shard_words",
        lambda df, _: candidate_counts.append(df.count())
        or original_shard_words(df, DEFAULT),
    )
    assert_rows(
        preview.preview_top_words(passages_df, k=100),
        model.rank_lexicon(dict(discover_lexicon(passages_df).collect()))[:100],
    )
    assert sum(candidate_counts) < frequent_ngrams(passages_df, DEFAULT).count() / 2


def test_approx_top_words_handles_near_uniform_frequencies(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(6000)]
    samples = [rng.choices(vocabulary, k=50) for _ in range(36_000)]
    adverts = [
        (i, i, None, None, None, MONDAY, "".join(words))
        for i, words in enumerate(samples)
    ]
    actual_df = estimates.approx_top_words(
        spark, made_up.write_tables(tmp_path, adverts=adverts)
    )
    assert_rows(
        actual_df,
        model.rank_lexicon(Counter(word for words in samples for word in words))[:1000],
    )


def test_preview_lowers_frequency_threshold_when_duplicates_dominate(spark):
    slogan = "".join(chr(0x6000 + i) for i in range(300))
    texts = [*made_up.texts(300), *[slogan] * 500]
    passages_df = frames.make_document_passages(frames.docs(spark, texts))
    assert_rows(
        preview.preview_top_words(passages_df, k=20),
        model.rank_lexicon(dict(discover_lexicon(passages_df).collect()))[:20],
    )


def test_approx_top_words_is_exact_for_small_corpus(spark, odd_dir):
    assert_rows(
        estimates.approx_top_words(spark, odd_dir),
        model.rank_lexicon(model.words(["".join(read_cleaned_bodies(odd_dir))])),
    )


def test_similar_words_are_near_optimal_with_exact_cosine_similarity(spark, medium_dir):
    actual = (
        estimates.approx_similar_words(spark, medium_dir)
        .orderBy("word", "position")
        .collect()
    )
    text = f" {''.join(read_cleaned_bodies(medium_dir))} "
    word_index = {
        word: i for i, word in enumerate(sorted({row.word for row in actual}))
    }
    char_index = {char: i for i, char in enumerate(set(text))}
    vectors = np.zeros((len(word_index), 2 * len(char_index)))
    for start, end in model.spans(text, word_index):
        if text[start:end] in word_index:
            vectors[
                word_index[text[start:end]],
                [2 * char_index[text[start - 1]], 2 * char_index[text[end]] + 1],
            ] += 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 2 * np.eye(len(word_index))

    actual_cosines = np.array([row.cosine for row in actual]).reshape(
        len(word_index), 5
    )
    assert actual_cosines.ravel() == pytest.approx(
        [cosines[word_index[row.word], word_index[row.other_word]] for row in actual]
    )
    assert (np.diff(actual_cosines) <= 0).all()
    assert actual_cosines.sum() >= 0.95 * np.sort(cosines)[:, -5:].sum()


def test_similarity_search_expands_to_meet_quality_target_on_random_vectors(spark):
    counts = (np.random.default_rng(0).random((1500, 3000)) < 0.02).astype(int)
    rows = [(str(word), int(feature), 1) for word, feature in zip(*counts.nonzero())]
    actual = find_similar_words(
        frames.create_df(spark, "word string, feature int, cnt long", rows),
        block_words=100,
    ).collect()
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 2 * np.eye(len(vectors))
    assert len({row[:2] for row in actual}) == 5 * len(vectors)
    assert [row.cosine for row in actual] == pytest.approx(
        [cosines[int(row[0]), int(row[1])] for row in actual]
    )
    assert sum(row.cosine for row in actual) >= 0.95 * np.sort(cosines)[:, -5:].sum()


def test_words_without_shared_features_match_with_zero_similarity(spark):
    features_df = frames.create_df(
        spark, "word string, feature int, cnt long", [("aa", 1, 5), ("bb", 2, 5)]
    )
    assert_rows(
        find_similar_words(features_df), [("aa", "bb", 1, 0.0), ("bb", "aa", 1, 0.0)]
    )
