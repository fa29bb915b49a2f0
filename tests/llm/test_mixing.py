import itertools
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexmine.llm.mixing import fit_budget, plan_mix, replicate_rows
from lexmine.llm.queries import source_mix
from tests.compare import assert_rows, collect_rows
from tests.frames import create_df
from tests.llm.made_up import (
    make_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )


def compute_capped_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping each source at 2x and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source, target in targets.items()
                if target > 2 * sizes[source]
            ]
        ):
            return capped | targets
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_nearest_to_targets(plan_rows, documents):
    """Assert that each source is as close to its target as possible when copy counts differ by at most one."""
    lengths = defaultdict(list)
    sampled_sizes = Counter()
    for text, source in documents:
        lengths[source].append(len(split_words(text)))
    sizes = {source: sum(doc_lengths) for source, doc_lengths in lengths.items()}
    targets = compute_capped_targets(sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.size * row.copies
    assert len(plan_rows) == len(documents)
    for source, target in targets.items():
        subset_sums = bin(
            reduce(lambda acc, length: acc | acc << length, lengths[source], 1)
        )[:1:-1]
        remainder = round(target) % max(sizes[source], 1)
        min_error = min(
            abs(total - remainder)
            for total, bit in enumerate(subset_sums)
            if bit == "1"
        )
        assert abs(sampled_sizes[source] - round(target)) == min_error


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    subsets = itertools.product(*(range(count + 1) for count in counts))
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_fit_budget_meets_large_budget_exactly_and_proportionally():
    lengths = np.arange(1, 20_000)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_source_mix_minimises_deviation_from_targets(spark, medium_dir):
    documents = [
        (doc["text"], doc["source"])
        for doc in read_sample_table(medium_dir, "documents")
    ]
    assert_nearest_to_targets(source_mix(spark, medium_dir).collect(), documents)


def test_edge_cases_and_skewed_lengths_without_broadcast(
    spark, no_broadcast, many_partitions
):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(900), rng.choice(["a", "B", "é", "", None]))
        for n in range(300)
    ]
    rows += (
        [(*row, None) for row in make_edge_case_rows()]
        + [(77, "same " * 300, "hot")] * 200
        + [(500, None, "wordless")]
    )
    plans = [
        plan_mix(
            make_source_documents_df(spark, rows).repartition(num_partitions),
            [3, 1, 2],
            1.5,
            2,
        )
        for num_partitions in (1, 5)
    ]
    assert_nearest_to_targets(plans[0].collect(), [row[1:] for row in rows])
    assert_rows(plans[1], collect_rows(plans[0]))


def test_named_weights_set_counts_and_seed_changes_sample(spark):
    docs_df = make_source_documents_df(
        spark, [(n, "one two", ["a", None, "unlisted"][n % 3]) for n in range(90)]
    )
    mixes = [
        replicate_rows(plan_mix(docs_df, {"a": 1, None: 5}, 2 / 3, 2, seed)).collect()
        for seed in (0, 1)
    ]
    for mix in mixes:
        assert Counter((row.source, row.copy) for row in mix) == {
            ("a", 1): 10,
            (None, 1): 30,
            (None, 2): 20,
        }
    assert Counter(row.doc_id for row in mixes[0]) != Counter(
        row.doc_id for row in mixes[1]
    )


def test_empty_input(spark):
    assert plan_mix(make_source_documents_df(spark, []), [1]).isEmpty()
