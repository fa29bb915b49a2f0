import math
from dataclasses import replace

import numpy as np

from lexmine.llm.ball_tree import NO_SCORE, BallTree
from lexmine.llm.search import quantise, top_inner_products
from tests.compare import assert_rows
from tests.frames import create_df
from tests.llm.made_up import with_conflicting_columns


def make_quantised_vectors_df(spark, rows, scale=256):
    return quantise(
        with_conflicting_columns(
            create_df(spark, "vec_id long, embedding array<double>", rows)
        ),
        scale,
    )


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, vector in vectors
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_matches_brute_force_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).integers(-3, 4, (3000, 4)).tolist()
    rows = [
        (n, [3, 3, 3, 3] if n % 3 == 0 else point) for n, point in enumerate(points)
    ]
    rows += [(5000, [0] * 4), (5050, []), (5100, [2]), (7, [9] * 5), (7, [9] * 5)]
    vectors_df = make_quantised_vectors_df(spark, rows, scale=1)
    matches_df = top_inner_products(
        vectors_df, vectors_df.filter("id % 50 = 0"), 5, shard_rows=170, block_rows=25
    )
    assert_rows(
        matches_df, brute_force(rows, [row for row in rows if row[0] % 50 == 0], 5)
    )


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [(n, [2**31 - 1, n]) for n in range(1, 9)]
    vectors_df = make_quantised_vectors_df(spark, rows, scale=1)
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 3), brute_force(rows, rows, 3)
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (6, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = make_quantised_vectors_df(
        spark, [(0, [1.0, -0.001]), (1, [0.5, 0.5]), *invalid_rows]
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        [(0, 1, 1, 255 * 128), (1, 1, 0, 255 * 128)],
    )


def test_no_vectors_or_no_queries(spark):
    vectors_df = make_quantised_vectors_df(spark, [(0, [1.0]), (1, [1.0])])
    empty_df = make_quantised_vectors_df(spark, [])
    assert (
        top_inner_products(empty_df, vectors_df, 5).isEmpty()
        and top_inner_products(vectors_df, empty_df, 5).isEmpty()
    )


def test_ball_tree_prunes_distant_leaves():
    class AccessCountingArray(np.ndarray):
        opened = 0

        def __getitem__(self, leaf):
            AccessCountingArray.opened += 1
            return np.asarray(self)[leaf]

    rng = np.random.default_rng(1)
    points = np.repeat(1000 * np.eye(32, dtype=np.int64), 256, axis=0) + rng.integers(
        -9, 10, (8192, 32)
    )
    tree = BallTree.build(np.arange(8192), points)
    tree = replace(tree, points=tree.points.view(AccessCountingArray))
    _, scores = tree.search(np.array([0]), points[:1], np.array([NO_SCORE]), 5)
    assert scores[0].tolist() == sorted(points[1:] @ points[0], reverse=True)[:5]
    assert 0 < AccessCountingArray.opened < tree.children.count(0) / 4
    AccessCountingArray.opened = 0
    tree.search(np.array([0]), points[:1], np.array([10**7]), 5)
    assert AccessCountingArray.opened == 0
