"""Iterative algorithms on word graphs."""

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.session import materialize, materialize_table

_POINTER_JUMPS = 3
_STEPS_PER_CHECKPOINT = 4


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected edge (``word_a``, ``word_b``) into two directed edges (``word``, ``other``)."""
    endpoints = F.stack(F.lit(2), "word_a", "word_b", "word_b", "word_a").alias(
        "word", "other"
    )
    return links.select(endpoints, *links.drop("word_a", "word_b").columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked ``word`` with its ``component``, identified by a representative word.

    Uses randomised contraction (after Boegeholz, Brand and Todor, 2020): each node points to its
    neighbour with the lowest hash and merges into the node reached after a few pointer jumps. This
    repeats on the contracted graph with a new hash. The number of iterations is logarithmic in the graph
    size, regardless of diameter. No node points to itself, so a star graph of any size takes one iteration.
    """
    edges = materialize_table(symmetrize_edges(links))
    mappings = []
    for step in itertools.count():
        min_hash_neighbour = F.min_by("other", F.xxhash64("other", F.lit(step)))
        pointers = Lookup.of(
            edges.groupBy("word").agg(min_hash_neighbour.alias("component"))
        )
        labels = reduce(_relabel, [pointers] * _POINTER_JUMPS, pointers.table)
        # Every pointer chain ends in a two-node cycle; use the smaller node as the representative of both.
        mapping = pointers.derive(materialize(_relabel(labels, pointers, F.least)))
        mappings.append(mapping)
        relabelled = mapping.renamed(word="other", component="other_component").join(
            mapping.join(edges, ["word"]), ["other"]
        )
        cross_edges = relabelled.filter("component != other_component").select(
            "component", "other_component"
        )
        edges = materialize_table(cross_edges.distinct().toDF("word", "other"))
        if edges.isEmpty():
            return reduce(_relabel, mappings[1:], mappings[0].table)


def weighted_pagerank(
    words: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning each ``word`` with its degree (``links``) and its ``score``.

    Args:
        links: One row per undirected edge: ``word_a``, ``word_b`` and ``weight``.
    """
    links = symmetrize_edges(materialize(links))
    degrees = links.groupBy("word").agg(
        F.count("*").alias("links"), F.sum("weight").alias("strength")
    )
    nodes = Lookup.of(degrees.withColumn("node", F.monotonically_increasing_id()))
    targets = nodes.derive(nodes.table.selectExpr("word AS other", "node AS target"))
    edges = targets.join(nodes.join(links, ["word"]), ["other"])
    edges = materialize(
        edges.selectExpr("node", "target", "weight / strength AS share")
    )

    scores = nodes.table.select("node", F.lit(1.0).alias("score"))
    score = 1 - damping + damping * F.sum(F.col("score") * F.col("share"))
    for step in range(1, iterations + 1):
        scores = (
            nodes.derive(scores)
            .join(edges, ["node"])
            .groupBy("target")
            .agg(score)
            .toDF("node", "score")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    ranked = words.select("word").join(nodes.table.join(scores, "node"), "word", "left")
    return ranked.select("word", "links", "score").fillna(
        {"links": 0, "score": 1 - damping}
    )


def _relabel(
    labels: DataFrame, merge: Lookup, choose: Callable[[str, str], Column] = F.coalesce
) -> DataFrame:
    """Remap each ``component`` label through the ``merge`` lookup.

    ``choose`` selects between the mapped and current labels. By default, the mapped label is used if there is one.
    """
    joined = (
        merge.renamed(component="later")
        .renamed(word="component")
        .join(labels, ["component"], "left")
    )
    return joined.select("word", choose("later", "component").alias("component"))
