import re
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmine.functions.tally import NgramAggregator
from lexmine.operators.discovery import discover_words
from lexmine.operators.ngrams import (
    cumulative_ngrams,
    frequent_ngrams,
    frequent_ngrams_with_rare_counts,
    ngram_counts,
    profiled_ngrams,
    window_counts,
)
from lexmine.operators.passages import build_record_passages
from lexmine.operators.scores import count_neighbors
from lexmine.settings import Settings
from tests import frames, made_up, model
from tests.compare import assert_rows

SETTINGS = Settings(max_len=4, min_count=3)
TEXTS = [model.clean(text) for text in made_up.texts(300)]


def make_passages(spark, shards):
    rows = [(shard_id, text) for shard_id, texts in shards.items() for text in texts]
    return build_record_passages(
        frames.create_df(spark, "shard_id long, clean string", rows), SETTINGS.max_len
    )


def expected_statistics(shards, distinct_edges=False):
    return [
        (shard_id, gram, *stats)
        for shard_id, texts in shards.items()
        for gram, stats in model.frequent(texts, SETTINGS, distinct_edges).items()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a急一", max_size=30), max_size=4), st.integers(1, 40))
def test_partial_aggregates_merge_correctly_for_any_partition_size(
    texts, partition_size
):
    padded = ["\0" + text + "\0" * 4 for text in texts]
    windows = sorted(
        f"\0{text[i : i + 5]}{text[i - 1]}".encode("utf-16be")
        for text in padded
        for i in range(1, len(text) - 4)
    )
    finalized = {}
    neighbors = defaultdict(lambda: {"L": [], "R": []})
    for start in range(0, len(windows), partition_size):
        partition = windows[start : start + partition_size]
        for batch in NgramAggregator(4, 3)(
            iter(
                [
                    pa.record_batch(
                        {"shard_id": [0] * len(partition), "window": partition}
                    )
                ]
            )
        ):
            for row in batch.to_pylist():
                gram = row["gram"].decode("utf-16be")
                assert gram not in finalized
                if row["side"]:
                    neighbors[gram][row["side"]] += [row["neighbor"]] * row["freq"]
                else:
                    finalized[gram] = (
                        row["freq"],
                        row["left_entropy"],
                        row["right_entropy"],
                    )

    assert len(neighbors.pop("", {"L": []})["L"]) == sum(map(len, texts))
    merged = {
        gram: (len(sides["L"]), *map(model.entropy, sides.values()))
        for gram, sides in neighbors.items()
    }
    actual = finalized | {
        gram: stats for gram, stats in merged.items() if stats[0] >= 3
    }
    assert actual == {
        gram: pytest.approx(stats)
        for gram, stats in model.frequent(texts, SETTINGS).items()
    }


@pytest.mark.parametrize(
    "shards",
    [
        pytest.param({0: TEXTS}, id="one large shard"),
        pytest.param(
            {n: [text] * 3 for n, text in enumerate(TEXTS) if len(text) < 100},
            id="many small shards",
        ),
        pytest.param(
            {-1: TEXTS, 1: TEXTS[:9], 2: ["a"], 3: [""]}, id="large and small shards"
        ),
        pytest.param(
            {7: TEXTS[::2], 7 + 2**16: TEXTS[1::2], 7 - 2**40: TEXTS},
            id="shards with one sort tag",
        ),
        pytest.param(
            {0: ["急" * 5000, *["急售"] * 500]}, id="one window is most of the text"
        ),
    ],
)
def test_frequent_ngrams_do_not_depend_on_partitioning(spark, many_partitions, shards):
    frequent_df = frequent_ngrams(make_passages(spark, shards), SETTINGS)
    assert_rows(frequent_df.filter("gram != ''"), expected_statistics(shards))


def test_text_boundaries_can_count_as_distinct_neighbors(spark, many_partitions):
    shards = {0: [*TEXTS, *["急售"] * 5000]}
    frequent_df = frequent_ngrams(
        make_passages(spark, shards), SETTINGS, distinct_edges=True
    )
    assert_rows(
        frequent_df.filter("gram != ''"),
        expected_statistics(shards, distinct_edges=True),
    )


def test_computes_cumulative_statistics_from_stored_window_counts(
    spark, tmp_path, many_partitions
):
    path = str(tmp_path / "stored counts")
    for shard_id, texts in {1: TEXTS[:2], 2: TEXTS[2:90], 5: TEXTS[90:]}.items():
        counts_df = window_counts(
            make_passages(spark, {shard_id: texts}), SETTINGS.max_len
        )
        counts_df.orderBy("window").write.mode("append").parquet(path)
    frequent_df = cumulative_ngrams(spark.read.parquet(path), [0, 1, 3], SETTINGS)
    assert_rows(
        frequent_df.filter("gram != ''"),
        expected_statistics({1: TEXTS[:2], 3: TEXTS[:90]}),
    )


def test_ngram_counts_include_overlapping_and_rare_ngrams(spark):
    expected = [(0, gram, freq) for gram, freq in model.counts(TEXTS, 4).items()]
    assert_rows(ngram_counts(make_passages(spark, {0: TEXTS}), 4), expected)


@pytest.mark.parametrize(
    "shards",
    [
        pytest.param(
            {n: [text] * 3 for n, text in enumerate(TEXTS) if len(text) < 100},
            id="hundreds of shards",
        ),
        pytest.param({0: TEXTS}, id="one large shard"),
    ],
)
def test_counts_neighbors_from_aggregates_without_joining_text(
    spark, no_broadcast, many_partitions, plans, shards
):
    expected = Counter()
    for shard_id, texts in shards.items():
        frequent_grams = {
            gram for gram in model.frequent(texts, SETTINGS) if len(gram) > 1
        }
        for text in texts:
            for start, end in model.spans(text, frequent_grams):
                if text[start:end] in frequent_grams:
                    neighbors = {
                        "L": text[max(start - 1, 0) : start],
                        "R": text[end : end + 1],
                    }
                    expected.update(
                        (shard_id, text[start:end], *neighbor)
                        for neighbor in neighbors.items()
                    )
    profiled_df = profiled_ngrams(make_passages(spark, shards), SETTINGS)
    assert_rows(
        count_neighbors(profiled_df, profiled_df),
        [(*key, count) for key, count in expected.items()],
    )
    assert not [plan for plan in plans if "Join" in plan and "units" in plan]


def test_counts_rare_ngrams_in_one_pass_without_materializing_them(
    spark, many_partitions, plans
):
    def classify_ngram(gram):
        return len(gram), frozenset((char.isdigit(), char.isascii()) for char in gram)

    frequent_df, rare_df = frequent_ngrams_with_rare_counts(
        make_passages(spark, {0: TEXTS}), SETTINGS
    )
    assert sum(plan.count("Exchange rangepartitioning(window") for plan in plans) == 1
    assert_rows(frequent_df.filter("gram != ''"), expected_statistics({0: TEXTS}))
    expected = Counter(
        classify_ngram(gram)
        for gram, freq in model.counts(TEXTS, 4).items()
        if freq < SETTINGS.min_count
    )
    assert (
        sum(
            (
                Counter({classify_ngram(row.gram): row.strings})
                for row in rare_df.collect()
            ),
            Counter(),
        )
        == expected
    )
    assert rare_df.count() < expected.total() / 20


def test_small_shards_shuffle_text_only_twice(spark, many_partitions, plans):
    texts = [text for text in TEXTS if len(text) < 100] * 3
    settings = replace(
        SETTINGS, min_count=2, min_cohesion=5, min_freedom=0.5, shard_bytes=700
    )
    words_df = discover_words(frames.docs(spark, texts), "text", ["doc_id"], settings)
    assert_rows(
        words_df.drop("position"),
        model.sharded_words([text.encode() for text in texts], settings).items(),
    )
    exchanges = re.findall(r"Exchange (\w+)partitioning\((.*?)\)", "".join(plans))
    assert [
        keys.split("#")[0]
        for partitioning, keys in exchanges
        if partitioning == "range"
    ] == ["doc_id", "shard_id", "freq"]
    assert not [keys for _, keys in exchanges if "page" in keys]
