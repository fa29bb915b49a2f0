"""Simple, unoptimised Python reference implementations used to verify the Spark jobs."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np

from lexmine.settings import DEFAULT


def clean(text):
    return re.sub("[^0-9A-Za-z一-龥]", "", text or "")


def counts(texts, max_len=8):
    return Counter(
        t[i : i + n]
        for t in texts
        for n in range(1, max_len + 1)
        for i in range(len(t) - n + 1)
    )


def entropy(neighbors):
    return sum(
        count / len(neighbors) * math.log(len(neighbors) / count)
        for count in Counter(neighbors).values()
    )


def frequent(texts, settings=DEFAULT, distinct_edges=False):
    """Return the count, left entropy and right entropy of each frequent n-gram."""
    make_boundary = object if distinct_edges else str
    neighbors_by_ngram = defaultdict(list)
    for text in texts:
        for size in range(1, settings.max_len + 1):
            for start in range(len(text) - size + 1):
                neighbors_by_ngram[text[start : start + size]].append(
                    (
                        text[start - 1] if start else make_boundary(),
                        text[start + size : start + size + 1] or make_boundary(),
                    )
                )
    return {
        ngram: (
            len(pairs),
            *map(entropy, zip(*pairs)),
        )
        for ngram, pairs in neighbors_by_ngram.items()
        if len(pairs) >= settings.min_count
    }


def words(texts, settings=DEFAULT):
    """Count the words discovered in the texts. Statistics are pooled, but n-grams never cross text boundaries."""
    stats = frequent(texts, settings)
    total_chars = sum(map(len, texts))
    return Counter(
        {
            ngram: freq
            for ngram, (freq, left_entropy, right_entropy) in stats.items()
            if len(ngram) > 1
            and min(left_entropy, right_entropy) > settings.min_freedom
            and all(
                freq * total_chars
                >= settings.min_cohesion
                * stats[ngram[:split]][0]
                * stats[ngram[split:]][0]
                for split in range(1, len(ngram))
            )
        }
    )


def assign_shard_ids(sizes, shard_bytes):
    num_shards = sum(sizes) // shard_bytes + 1
    offsets = [0, *itertools.accumulate(sizes)][:-1]
    return [
        min(offset // max(1, sum(sizes) // num_shards), num_shards - 1)
        for offset in offsets
    ]


def sharded_words(lines, settings=DEFAULT):
    """Shard the raw byte lines, discover words in each shard and sum their counts."""
    shards = defaultdict(str)
    for shard, line in zip(
        assign_shard_ids([len(line) + 1 for line in lines], settings.shard_bytes), lines
    ):
        shards[shard] += clean(line.decode(errors="ignore"))
    return sum((words([text], settings) for text in shards.values()), Counter())


def rank_lexicon(lexicon):
    sorted_entries = sorted(lexicon.items(), key=lambda entry: (-entry[1], entry[0]))
    return [(word, freq, rank) for rank, (word, freq) in enumerate(sorted_entries, 1)]


def split_file_lines(content):
    return (content or b"").removeprefix(b"\xef\xbb\xbf").splitlines()


def decoded(line):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def longest_match(text, lexicon):
    tokens, pos = [], 0
    while pos < len(text):
        tokens.append(
            next(
                (
                    text[pos : pos + n]
                    for n in range(8, 1, -1)
                    if text[pos : pos + n] in lexicon
                ),
                text[pos],
            )
        )
        pos += len(tokens[-1])
    return tokens


def spans(text, vocabulary):
    """Return the (start, end) spans of all single characters and vocabulary words, ordered by start."""
    candidates = (
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 8, len(text)) + 1)
    )
    return [
        (start, end)
        for start, end in candidates
        if end == start + 1 or text[start:end] in vocabulary
    ]


def lowest_cost(text, cost_fn, vocabulary):
    min_costs = [0.0] + [math.inf] * len(text)
    for start, end in spans(text, vocabulary):
        min_costs[end] = min(
            min_costs[end], min_costs[start] + cost_fn(text[start:end])
        )
    return min_costs[-1]


def expected_counts(text, probabilities):
    edges = [
        (start, end, math.log(probabilities[text[start:end]]))
        for start, end in spans(text, probabilities)
    ]
    forward = [0.0] + [-math.inf] * len(text)
    backward = [-math.inf] * len(text) + [0.0]
    for start, end, log_prob in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_prob)
    for start, end, log_prob in reversed(edges):
        backward[start] = np.logaddexp(backward[start], backward[end] + log_prob)
    expected = Counter()
    for start, end, log_prob in edges:
        expected[text[start:end]] += math.exp(
            forward[start] + log_prob + backward[end] - forward[-1]
        )
    return expected
