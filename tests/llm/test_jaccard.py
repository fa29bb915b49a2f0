import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexmine.llm import jaccard, shingles
from tests.compare import assert_rows
from tests.llm.made_up import make_edge_case_rows, generate_text, texts, split_words


def shingle_sets(rows, n):
    tokenized = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    return [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]


def meets_jaccard_threshold(a, b, threshold="0.75"):
    return bool(a & b) and len(a & b) >= Fraction(threshold) * len(a | b)


def brute_force(rows, threshold="0.75", n=5):
    sets = shingle_sets(rows, n)
    components = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if (
            j not in components[i]
            and (overlap := len(a & b))
            and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, sets, component_ids)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_near_duplicates_chains_and_edge_cases(spark):
    near_duplicates = [
        apply_random_edits(generate_text(n % 8, 100), n, n % 5) for n in range(80)
    ]
    chain = [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    short_texts = [
        "Two Words",
        "two  words",
        "two words more",
        "ÄB",
        "äb",
        generate_text(906, 60),
    ]
    rows = [*enumerate(near_duplicates + chain + short_texts), *make_edge_case_rows()]
    assert_rows(jaccard.find_near_duplicates(texts(spark, rows)), brute_force(rows))


def test_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    assert_rows(
        jaccard.find_near_duplicates(texts(spark, rows)),
        [(1, 4, 1), (2, 3, 1), (3, 3, 3), (4, 2, 4)],
    )


def test_similarity_join_matches_very_long_near_duplicates(spark):
    rows = [
        (n, apply_random_edits(generate_text(0, 200_000), n, 100)) for n in range(2)
    ]
    a, b = shingle_sets(rows, n=5)
    assert_rows(
        jaccard.similarity_join(texts(spark, rows)).pairs,
        [(0, 1, len(a & b), len(a & b) / len(a | b))],
    )


def test_matches_brute_force_on_small_heavily_overlapping_sets(
    spark, no_broadcast, monkeypatch
):
    for limit in ("MAX_PAIRS_PER_POSTING", "POSTINGS_PER_BLOCK", "POSTINGS_PER_PIVOT"):
        monkeypatch.setattr(jaccard, limit, 4)
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(3, 9))))
        for n in range(200)
    ]
    assert_rows(
        jaccard.find_near_duplicates(texts(spark, rows), 0.6, n=1),
        brute_force(rows, "0.6", n=1),
    )


def test_large_component_is_found_without_verifying_all_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        verified_df = original_verify(pairs, *args)
        verified_pairs.extend((row.a, row.b) for row in verified_df.collect())
        return verified_df

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    monkeypatch.setattr(shingles, "MIN_HOT_COUNT", 100)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 20_000)
    rows = [
        (
            n,
            (
                apply_random_edits(generate_text(0, 200), n, 1 + n % 2)
                if n % 3
                else generate_text(n + 1, 200)
            ),
        )
        for n in range(900)
    ]
    assert_rows(jaccard.find_near_duplicates(texts(spark, rows)), brute_force(rows))
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(rows)


def test_shared_template_does_not_produce_quadratic_candidates(spark, monkeypatch):
    match_counts = []
    original_candidates = jaccard._candidates
    monkeypatch.setattr(
        jaccard,
        "_candidates",
        lambda matches, threshold: match_counts.append(matches.count())
        or original_candidates(matches, threshold),
    )
    template = generate_text(0, 84)
    rows = [
        (n, f"{template} {generate_text(n, 15 + n % 20)}") for n in range(1, 600)
    ] + [(0, f"{template} {generate_text(700, 9)}")]
    expected = brute_force(rows)
    assert 1 < len({component for *_, component in expected}) < len(rows)
    assert_rows(jaccard.find_near_duplicates(texts(spark, rows)), expected)
    assert sum(match_counts) < 20 * len(rows)


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BLOCK", 4)
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmn", rng.randint(0, 9))))
        for n in range(250)
    ]
    sets = shingle_sets(rows, n=1)
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    expected_pairs = [
        (a, b)
        for a, b in itertools.combinations(sorted(set(class_ids)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], "0.6")
    ]
    degrees = [
        sum(meets_jaccard_threshold(shingle_set, other, "0.6") for other in sets)
        - bool(shingle_set)
        for shingle_set in sets
    ]

    members_df, pairs_df = jaccard.similarity_join(texts(spark, rows), 0.6, n=1)
    assert_rows(
        members_df, list(zip(range(len(rows)), map(len, sets), class_ids, degrees))
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in expected_pairs
    ]
    assert_rows(
        pairs_df,
        [(a, b, overlap, overlap / union) for a, b, overlap, union in overlaps],
    )


def test_similarity_join_computes_edge_case_degrees_with_few_token_matches(
    spark, monkeypatch
):
    match_counts = []
    original_candidates = jaccard._candidates
    monkeypatch.setattr(
        jaccard,
        "_candidates",
        lambda matches, threshold: match_counts.append(matches.count())
        or original_candidates(matches, threshold),
    )
    rows = [
        *((n, apply_random_edits(generate_text(0, 1000), n, 1)) for n in range(40)),
        (40, generate_text(906, 60)),
        *make_edge_case_rows(),
    ]
    sets = shingle_sets(rows, n=5)
    expected = [
        (
            i,
            len(shingle_set),
            sum(meets_jaccard_threshold(shingle_set, other) for other in sets)
            - bool(shingle_set),
        )
        for (i, _), shingle_set in zip(rows, sets)
    ]

    members_df, pairs_df = jaccard.similarity_join(texts(spark, rows))
    assert_rows(members_df.drop("class_id"), expected)
    # Each pair has over 200 prefix tokens in common.
    assert sum(match_counts) < 30 * pairs_df.count()


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        (7, apply_random_edits(text, 1, 1)),
        (9, text),
        (3, None),
        (4, None),
    ]
    docs_df = texts(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "theirs") for row in (rows[1], *rows[4:])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words(spark, rows):
    assert_rows(jaccard.find_near_duplicates(texts(spark, rows)), brute_force(rows))
    members_df, pairs_df = jaccard.similarity_join(texts(spark, rows))
    assert_rows(members_df, [(doc_id, 0, doc_id, 0) for doc_id, _ in rows])
    assert pairs_df.isEmpty()


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(1, 15))
def test_suffix_filter_does_not_change_overlap_result(a, b, min_overlap):
    expected = len(a & b) if len(a & b) >= min_overlap else 0
    assert (
        jaccard._count_overlap(np.array(sorted(a)), np.array(sorted(b)), min_overlap)
        == expected
    )
