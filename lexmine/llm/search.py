"""Exact top-k search by inner product.

Vectors are hash-partitioned into fixed-size shards, each indexed by a ball tree, and queries into
blocks. Each block searches one shard in the first round and exponentially more in later rounds.
Each query's current k-th best score is passed to the next round as a pruning threshold.
"""

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.ball_tree import NO_SCORE, BallTree
from lexmine.operators.ordering import top_per_group
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.session import materialize, ship_package

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
MAX_SQUARED_NORM = 9e18

_ROUND_GROWTH_FACTOR = 16


def quantise(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return each row's ``id`` and integer ``vector``, quantising every component as ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large
    enough that a score could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    vectors = df.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"))
    # A null or non-finite component makes this sum null, infinite or NaN, all of which fail the filter below.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs must come from ``quantise``. Ties go to the smaller id, and a query never matches
    its own id. Shorter vectors are zero-padded. Vectors with duplicate ids are separate candidates,
    while queries are deduplicated by id, keeping the lexicographically smallest vector. The result
    is empty if either input is empty.

    Args:
        shard_rows: Vectors per tree. Together with ``block_rows`` (queries per task), it bounds memory use.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    ship_package(vectors.sparkSession)
    vectors = materialize(
        vectors.select("id", "vector", F.monotonically_increasing_id().alias("number"))
    )
    queries = materialize(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    (num_vectors, width), (num_queries, query_width) = (
        _get_count_and_dimension(df) for df in (vectors, queries)
    )
    num_shards = max(1, math.ceil(num_vectors / shard_rows))
    num_blocks = max(1, math.ceil(num_queries / block_rows))
    width = max(width, query_width)

    trees = _build_trees(
        vectors.withColumn("shard", _hash_bucket("number", num_shards)), width
    )
    trees = trees.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    step = F.pmod(F.col("shard") - F.col("block"), F.lit(num_shards))
    queries = queries.select(
        F.col("id").alias("query_id"),
        "vector",
        _hash_bucket("id", num_blocks).alias("block"),
    )
    top_k, start_step = None, 0
    while start_step < num_shards:
        end_step = min(num_shards, max(1, start_step * _ROUND_GROWTH_FACTOR))
        steps = F.sequence(F.lit(start_step), F.lit(end_step - 1))
        probes = _with_score_thresholds(queries, top_k, k).withColumn(
            "step", F.explode(steps)
        )
        probes = probes.withColumn(
            "shard", (F.col("block") + F.col("step")) % num_shards
        )
        candidates = _search_trees(
            probes, trees.filter(step.between(start_step, end_step - 1)), width, k
        )
        candidates = (
            candidates if top_k is None else candidates.unionByName(top_k.drop("rank"))
        )
        top_k = materialize(
            top_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
        )
        start_step = end_step
    return top_k.select("query_id", "rank", "id", "score")


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the minimum score to enter a query's top ``k``, or null if it has fewer than ``k`` results."""
    if top_k is None:
        return queries.withColumn("floor", F.lit(None).cast("long"))
    return queries.join(
        top_k.filter(F.col("rank") == k).selectExpr("query_id", "score AS floor"),
        "query_id",
        "left",
    )


def _build_trees(vectors: DataFrame, width: int) -> DataFrame:
    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["id"].to_numpy(), _as_matrix(shard["vector"], width)
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})

    return materialize(
        repartition_by_keys(vectors, "shard")
        .groupBy("shard")
        .applyInArrow(build_tree, "shard int, tree binary")
    )


def _search_trees(
    queries: DataFrame, trees: DataFrame, width: int, k: int
) -> DataFrame:
    def search_shard(query_table: pa.Table, tree_table: pa.Table) -> pa.Table:
        query_ids = query_table["query_id"].to_numpy()
        ids = scores = np.full((len(query_table), k), NO_SCORE)
        if len(query_table) and len(tree_table):
            tree = pickle.loads(tree_table["tree"][0].as_py())
            thresholds = query_table["floor"].fill_null(NO_SCORE).to_numpy()
            ids, scores = tree.search(
                query_ids, _as_matrix(query_table["vector"], width), thresholds, k
            )
        has_score = scores != NO_SCORE
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(has_score)[0]],
                "id": ids[has_score],
                "score": scores[has_score],
            }
        )

    query_groups, tree_groups = (
        repartition_by_keys(df, "shard", "block").groupBy("shard", "block")
        for df in (queries, trees)
    )
    return query_groups.cogroup(tree_groups).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )


def _as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
