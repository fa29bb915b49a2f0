import itertools
import random

from lexmine.operators.graph import weighted_pagerank, connected_components
from lexmine.operators.relatives import find_spelling_variants, group_word_families
from tests import frames
from tests.compare import assert_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("aA急", k=rng.randrange(2, 7))): rng.randrange(1, 6)
        for _ in range(150)
    }
    expected = []
    for word, freq in words.items():
        neighbors = [
            other
            for other in words
            if min(len(word), len(other)) >= 3 and is_one_edit_apart(word, other)
        ]
        best = min(neighbors, key=lambda other: (-words[other], other), default=word)
        if words[best] > freq:
            expected.append((word, freq, best, words[best]))
    assert_rows(find_spelling_variants(frames.lexicon(spark, words)), expected)


def test_finds_spelling_variants_of_very_long_words(spark):
    word = "".join(random.Random(0).choices("aA急1", k=20_000))
    typos = [word[:9000] + "x" + word[9001:], word[1:], word + "x"]
    words = {word: 9, word[2:-2]: 1, **dict.fromkeys(typos, 2)}
    assert_rows(
        find_spelling_variants(frames.lexicon(spark, words)),
        [(typo, 2, word, 9) for typo in typos],
    )


def test_long_chain_forms_single_component(spark):
    chain = [f"w{i}" for i in range(300)]
    edges = frames.create_df(
        spark, "word_a string, word_b string", [*itertools.pairwise(chain), ("x", "y")]
    )
    component = dict(connected_components(edges).collect())
    assert len(component) == 302
    assert {component[word] for word in chain} == {component["w0"]}
    assert component["x"] == component["y"] != component["w0"]


def test_large_star_graphs_converge_in_one_iteration(spark, plans):
    edges = spark.range(3, 30_000).selectExpr("id % 3 AS word_a", "id AS word_b")
    component = dict(connected_components(edges).collect())
    assert len(set(component.values())) == 3 and all(
        component[node] % 3 == node % 3 for node in range(30_000)
    )
    assert sum("min_by" in plan for plan in plans) == 1


def test_components_of_random_graph_with_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(350)] * 2 + [
        (600, 600)
    ]
    groups = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    component = dict(
        connected_components(
            frames.create_df(spark, "word_a long, word_b long", edges)
        ).collect()
    )
    assert all(component[node] in group for node, group in groups.items())
    assert len(set(component.values())) == len(set(groups.values()))


def test_isolated_words_form_singleton_families(spark):
    assert_rows(
        group_word_families(frames.lexicon(spark, {"ab": 2, "cde": 3})),
        [("ab", "ab", 1, 2), ("cde", "cde", 1, 3)],
    )


def test_pagerank_uses_edge_weights(spark, no_broadcast):
    words = frames.lexicon(spark, dict.fromkeys("abcd", 1))
    edges = frames.create_df(
        spark,
        "word_a string, word_b string, weight long",
        [("a", "b", 3), ("a", "c", 1)],
    )
    expected = [
        ("a", 2, 0.15 + 0.85 * 2),
        ("b", 1, 0.15 + 0.85 * 0.75),
        ("c", 1, 0.15 + 0.85 * 0.25),
        ("d", 0, 0.15),
    ]
    assert_rows(weighted_pagerank(words, edges, iterations=1), expected)
