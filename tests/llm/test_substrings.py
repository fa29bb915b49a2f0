import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lexmine.llm.recompression import find_anchors
from lexmine.llm.substrings import remove_duplicate_substrings
from lexmine.llm.words import Words
from tests.llm.made_up import make_edge_case_rows, generate_text, texts, split_words


def brute_force(rows, width):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = (
            i
            for i in range(len(words) - width + 1)
            if counts[tuple(words[i : i + width])] > 1
        )
        removed = {pos for start in starts for pos in range(start, start + width)}
        yield doc_id, len(words), len(removed), tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_matches_brute_force(spark, rows, width):
    actual = remove_duplicate_substrings(texts(spark, rows), width).collect()
    summaries = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in actual
    )
    assert summaries == Counter(brute_force(rows, width))
    return actual


def make_texts_with_duplicates(width):
    """Yield texts with shared excerpts of just under, exactly or over `width` words, then texts with periodic runs."""
    rng = random.Random(width)
    passage = generate_text(0, 4 * width).split()
    for i in range(60):
        start = rng.randrange(2 * width)
        excerpt = " ".join(
            passage[start : start + width + rng.choice([-1, 0, 1, width])]
        )
        yield i, f"{generate_text(100 + i, rng.randrange(60))} {excerpt}\n{generate_text(200 + i, rng.randrange(60))}"
    for i, (pattern, count) in enumerate(
        [("a ", width), ("b ", width + 1), ("c d ", width), ("e e f ", 500)]
    ):
        yield 100 + i, f"{generate_text(300 + i, 20)} {pattern * count}{generate_text(400 + i, 20)}"


@pytest.mark.parametrize("width", [1, 6, 35])
def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark, width):
    actual = assert_matches_brute_force(
        spark, [*make_texts_with_duplicates(width), *make_edge_case_rows()], width
    )
    assert {row.key for row in actual} == {"theirs"}
    assert sum(row.text is None for row in actual) == 2


def test_high_frequency_passage_without_broadcast(spark, no_broadcast, many_partitions):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(-1, 50) if n % 3 else ''} {generate_text(1000 + n, 9)}",
        )
        for n in range(2, 400)
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " one\ttwo  x y\nz\n\nthree  "), (2, "four x y z")]
    actual = {
        row.doc_id: (row.text, row.removed)
        for row in remove_duplicate_substrings(texts(spark, rows), 3).collect()
    }
    assert actual == {1: (" one\ttwo  three  ", [(2, 3)]), 2: ("four ", [(1, 3)])}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize(
    ("alphabet", "width"), [("ab", 12), ("aaab", 20), ("aaaaaaaaab", 35)]
)
def test_equal_windows_have_the_same_anchor_at_the_same_offset(alphabet, width):
    letters = random.Random(0).choices(alphabet, k=30_000)
    words = Words(pa.array([" ".join(letters)]))
    windows = words.windows(width)
    anchors_by_window = defaultdict(set)
    for start, anchor_id, anchor_start, anchor_end in zip(
        windows, *find_anchors(words, windows, width)
    ):
        assert start <= anchor_start < anchor_end <= start + width
        anchors_by_window[tuple(letters[start : start + width])].add(
            (anchor_id, anchor_start - start, anchor_end - start)
        )
    assert len(anchors_by_window) < len(windows) and all(
        len(anchors) == 1 for anchors in anchors_by_window.values()
    )


def test_prose_has_far_fewer_anchors_than_windows():
    words = Words(pa.array([generate_text(1, 20_000)]))
    _, anchor_starts, anchor_ends = find_anchors(words, words.windows(35), 35)
    assert len(set(zip(anchor_starts, anchor_ends))) < len(words) / 7
