import itertools
import math
import random
import re
from collections import Counter

import pytest

from lexmine.operators import refinement, segmentation
from tests import frames, made_up, model
from tests.compare import assert_rows

# Use a three-character alphabet so that words overlap and nest in every possible way.
_rng = random.Random(0)
TEXTS = [
    "",
    "a",
    "a" * 1200,
    *("".join(_rng.choices("ab急", k=size)) for size in [*range(40), 2500]),
    "",
    "xy",
]
WORDS = {
    "".join(_rng.choices("ab急", k=_rng.randrange(2, 6))): _rng.randrange(1, 50)
    for _ in range(25)
} | {"a" * 8: 7}


@pytest.fixture(scope="module")
def records(spark):
    return frames.records(spark, TEXTS)


@pytest.fixture(scope="module")
def matcher(spark):
    return frames.matcher(spark, WORDS)


def test_matcher_finds_all_occurrences_without_broadcast(spark, records, no_broadcast):
    result = (
        frames.matcher(spark, WORDS)
        .occurrences_in(records)
        .select("doc_id", "offset", "word")
    )
    spans = [
        (n, start, text[start:end])
        for n, text in enumerate(TEXTS)
        for start, end in model.spans(text, WORDS)
    ]
    assert_rows(result, [span for span in spans if span[2] in WORDS])


def test_longest_match(records, matcher):
    expected = [(n, model.longest_match(text, WORDS)) for n, text in enumerate(TEXTS)]
    assert_rows(segmentation.tokenize(records, "doc_id", matcher), expected)


def test_unknown_fragments_are_maximal_unmatched_spans(records, matcher):
    expected = []
    for n, text in enumerate(TEXTS):
        covered = {
            pos
            for start, end in model.spans(text, WORDS)
            if end > start + 1
            for pos in range(start, end)
        }
        masked = "".join(
            " " if pos in covered else character for pos, character in enumerate(text)
        )
        expected += [
            (n, fragment)
            for fragment in re.findall(r"\S+", masked)
            if 2 <= len(fragment) <= 8
        ]
    assert_rows(
        segmentation.extract_unknown_fragments(records, "doc_id", matcher), expected
    )


def test_best_path_returns_minimum_cost_segmentation(spark, records, checked_plans):
    edge_cases = [
        ("a", 30),
        ("a", 3),
        ("b", None),
        ("xy", -4),
        ("a b", 99),
        ("a" * 9, 99),
        ("", 99),
        (None, 99),
    ]
    dictionary = frames.create_df(
        spark, "word string, weight long", [*WORDS.items(), *edge_cases]
    )
    weights = WORDS | {"a": 30, "b": 1, "xy": 1}

    def get_token_cost(token):
        return math.log((1 + sum(weights.values())) / weights.get(token, 1))

    rows = (
        segmentation.segment_best_path(records, "doc_id", dictionary, 8)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(TEXTS, rows, strict=True):
        tokens = row.segmented.split()
        assert "".join(tokens) == text
        assert all(len(token) == 1 or token in weights for token in tokens)
        assert row.cost == pytest.approx(sum(map(get_token_cost, tokens)))
        assert row.cost == pytest.approx(
            model.lowest_cost(text, get_token_cost, weights)
        )


def test_refinement_runs_until_no_word_is_dropped(spark, checked_plans):
    # Once "xa" is dropped, "xabc" matches "ab" instead of "bc", so "bc" falls below the minimum count too.
    texts = ["xabc", "bc", "ab", "ab"]
    words = {"xa": 1, "bc": 2, "ab": 3, "zz": 0}
    refined = refinement.refine_lexicon(
        frames.records(spark, texts), "doc_id", frames.matcher(spark, words), 2
    )
    assert_rows(
        refined, [("xa", 1, 1, 1), ("zz", 0, 0, 1), ("bc", 2, 1, 2), ("ab", 3, 3, None)]
    )


def test_refinement_matches_full_text_reference(records, matcher):
    active_words, expected = set(WORDS), []
    for iteration in itertools.count(1):
        counts = Counter(
            token for text in TEXTS for token in model.longest_match(text, active_words)
        )
        dropped = {word for word in active_words if counts[word] < 12}
        expected += [
            (word, WORDS[word], counts[word], iteration if dropped else None)
            for word in dropped or active_words
        ]
        if not dropped:
            break
        active_words -= dropped
    assert_rows(refinement.refine_lexicon(records, "doc_id", matcher, 12), expected)


def test_word_probabilities_match_full_text_reference(records, matcher, checked_plans):
    counts = Counter(WORDS) + Counter("".join(TEXTS))
    for _ in range(5):
        probabilities = {
            token: count / counts.total() for token, count in counts.items()
        }
        counts = sum(
            (model.expected_counts(text, probabilities) for text in TEXTS),
            Counter(list(counts)),
        )
    expected = [(token, count / counts.total()) for token, count in counts.items()]
    assert_rows(refinement.fit_word_probabilities(records, "doc_id", matcher), expected)


def test_compounds_are_merged_left_to_right_and_recounted_each_iteration(
    spark, checked_plans
):
    texts = [model.clean(text) for text in made_up.texts(300)] + ["哈" * 7] * 12
    words = dict.fromkeys(made_up.vocabulary()[:80], 1)
    tokenized = [model.longest_match(text, words) for text in texts]
    expected = []
    for iteration in (1, 2, 3):
        counts = Counter(itertools.chain(*tokenized))
        pairs = Counter(
            pair for tokens in tokenized for pair in itertools.pairwise(tokens)
        )
        cohesion = {
            (a, b): freq * counts.total() / (counts[a] * counts[b])
            for (a, b), freq in pairs.items()
        }
        qualifying = {
            pair for pair in pairs if pairs[pair] >= 12 and cohesion[pair] >= 60
        }
        expected += [
            (iteration, *pair, pairs[pair], cohesion[pair]) for pair in qualifying
        ]
        for tokens in tokenized:
            for i in range(len(tokens)):
                if tuple(tokens[i : i + 2]) in qualifying:
                    tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    assert expected[-1][0] == 3
    assert_rows(
        refinement.find_compound_phrases(
            frames.records(spark, texts), "doc_id", frames.matcher(spark, words)
        ),
        expected,
    )
