import itertools
import random

import pytest
from pyspark.sql import functions as F

from lexmine.operators.ordering import (
    running_totals,
    top_per_group,
    with_row_number,
    with_lag,
)
from tests import frames
from tests.compare import assert_rows

# Skewed groups with sparse keys that include the minimum and maximum long values.
GROUPS = {1: [-(2**63), *range(0, 3000, 7), 2**63 - 1], 2: [5], 3: list(range(40))}


@pytest.fixture
def rows(spark, many_partitions):
    pairs = [(group, key) for group, keys in GROUPS.items() for key in keys]
    return frames.create_df(
        spark, "group long, key long", random.Random(0).sample(pairs, len(pairs))
    )


def test_running_totals_continue_across_partitions(rows):
    totals_df = running_totals(
        rows, ["key"], {"amount": F.pmod("key", F.lit(10))}, within=["group"]
    )
    expected = []
    for group, keys in GROUPS.items():
        prefix_sums = [0, *itertools.accumulate(key % 10 for key in keys)]
        expected += [
            (group, key, sum_before, prefix_sums[-1])
            for key, sum_before in zip(keys, prefix_sums)
        ]
    assert_rows(
        totals_df.select("group", "key", "amount_before", "amount_total"), expected
    )


def test_row_numbers_follow_global_sort_order(rows):
    sorted_rows = sorted(map(tuple, rows.collect()), key=lambda row: (-row[1], row[0]))
    assert_rows(
        with_row_number(rows, [F.desc("key"), "group"]),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


def test_lag_crosses_partitions_but_not_groups(rows):
    expected = [
        (group, *pair)
        for group, keys in GROUPS.items()
        for pair in zip(keys, [None, *keys])
    ]
    assert_rows(with_lag(rows, "key", ["key"], within=["group"]), expected)


def test_top_per_group(rows):
    expected = [
        (group, key, rank)
        for group, keys in GROUPS.items()
        for rank, key in enumerate(keys[:2], 1)
    ]
    assert_rows(top_per_group(rows, ["group"], ["key"], 2), expected)
