"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering of its matches.

With shingles ordered rarest first, two similar sets share at least one shingle among their first few,
their *prefixes*. Sets are joined on those, pruned by the length, positional and suffix filters (Xiao,
Wang, Lin and Yu, 2008), and each remaining candidate pair is verified once.

A large cluster of near duplicates has too many pairs to enumerate, and connected components don't need
them all. Each set is therefore first compared only with one pivot per prefix shingle. After that, the
exhaustive join covers just the pairs that are still in different components, so no component is split.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmine.llm.arrays import Batches, map_batches
from lexmine.llm.rows import field, wrap_with_row_key, shuffle_join_lookup, unwrap_rows
from lexmine.llm.shingles import (
    estimate_document_frequency,
    find_shared_shingles,
    summarise_sets,
)
from lexmine.operators.graph import connected_components
from lexmine.operators.joins import Lookup, total
from lexmine.session import materialize

# Pivot rounds continue while the exhaustive join would test more than this many pairs per posting.
MAX_PAIRS_PER_POSTING = 256
POSTINGS_PER_BLOCK = 256
POSTINGS_PER_PIVOT = 2048

_SUFFIX_FILTER_DEPTH = 2


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join. Rows with equal sets form one *class*, so duplicates produce no pairs.

    Attributes:
        members: Each row's id, ``n_shingles``, ``class_id`` and ``n_links``, the number of other
            rows that it matches, including its duplicates.
        pairs: Each matching pair ``class_a < class_b``, with its ``n_common`` shingles and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct sets. Shingling, matching and edge cases follow ``find_near_duplicates``.

    A class is identified by its smallest id, or by a deterministic number if it has rows with a null or
    duplicate id. The cost grows with the number of pairs, so ``find_near_duplicates`` is cheaper when
    only the clusters are needed.
    """
    share = _parse_threshold(threshold, n)
    members, sets = _deduplicate_sets(
        wrap_with_row_key(docs, id_col), share, n, id_col, text_col
    )
    postings = _build_postings(_build_prefixes(sets, share), share)
    postings = materialize(
        shuffle_join_lookup(materialize(_find_pending_tokens(postings))).join(
            postings, ["token"]
        )
    )
    edges = _verify(
        _candidates(_pair_exhaustively(postings), share), sets, share
    ).filter("common > 0")

    class_sizes = materialize(members.groupBy("node").agg(F.count("*").alias("rows")))
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "partner")
    )
    match_counts = (
        shuffle_join_lookup(class_sizes)
        .join(directed_edges, ["node"])
        .selectExpr("partner AS node", "rows")
        .unionByName(class_sizes)
    )
    degrees = shuffle_join_lookup(
        match_counts.groupBy("node").agg((F.sum("rows") - 1).alias("n_links"))
    )
    member_degrees = degrees.join(members, ["node"]).select(
        "id", "size", "node", "n_links"
    )
    pairs = edges.selectExpr("a", "b", "common", "common / (sizes - common)")
    return SimilarityJoinResult(
        member_degrees.toDF(id_col, "n_shingles", "class_id", "n_links"),
        pairs.toDF("class_a", "class_b", "n_common", "similarity"),
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds its distinct ``n``-word shingles, with ASCII letters lowercased; a shorter
    text is one shingle. Two documents match if the Jaccard similarity of their sets is at least
    ``threshold``. Texts are never truncated. Null, empty and blank texts have no shingles and
    match nothing. Rows with a null or duplicate id match like any other, and a component with only null
    ids has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_components(
        wrap_with_row_key(docs, id_col), threshold, n, id_col, text_col
    )
    component_ids = shuffle_join_lookup(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    labelled = component_ids.join(members, ["component"])
    return labelled.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, choosing the smallest id with nulls last.

    All input columns are preserved, regardless of their names.
    """
    rows = wrap_with_row_key(docs, id_col)
    members = _assign_components(rows, threshold, n, id_col, text_col)
    canonical_keys = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "key"))["key"].alias("key")
    )
    duplicate_keys = Lookup.of(
        members.join(canonical_keys.hint("merge"), "key", "anti").select("key")
    )
    return unwrap_rows(duplicate_keys.join(rows, ["key"], "anti"), {})


def _assign_components(
    rows: DataFrame, threshold: float, n: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``id``, set ``size`` and connected ``component``."""
    share = _parse_threshold(threshold, n)
    members, sets = _deduplicate_sets(rows, share, n, id_col, text_col)
    labelled = shuffle_join_lookup(_find_components(sets, share)).join(
        members, ["node"], "left"
    )
    return materialize(
        labelled.selectExpr("key", "id", "size", "nvl(component, node) AS component")
    )


def _parse_threshold(threshold: float, n: int) -> Fraction:
    if not 0 < threshold <= 1 or n < 1:
        raise ValueError(
            f"need a threshold in (0, 1] and n of at least 1, got {threshold} and {n}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _deduplicate_sets(
    rows: DataFrame, share: Fraction, n: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Collapse rows with identical shingle sets into one ``node`` before the join.

    Returns each row's ``key``, ``id``, ``size`` and ``node``, and the ``size`` and ``tokens`` of the
    nodes that have enough shared shingles to possibly match.
    """
    texts = rows.select(
        "key", field(id_col).cast("long").alias("id"), field(text_col).alias("text")
    )
    summaries = materialize(summarise_sets(texts, n))
    node_lookup = shuffle_join_lookup(
        summaries.filter("size > 0").groupBy("digest").agg(F.min("key").alias("node"))
    )
    members = node_lookup.join(summaries, ["digest"], "left").selectExpr(
        "key", "id", "size", "nvl(node, key) AS node"
    )
    members = materialize(members)

    nodes = members.filter("key = node").select("key", "size")
    unique_texts = Lookup.of_stored(members.filter("key != node").select("key")).join(
        texts, ["key"], "anti"
    )
    sets = find_shared_shingles(unique_texts, summaries, n, total(nodes, "size")).join(
        nodes, "key"
    )
    sets = sets.filter(
        F.size("tokens") >= _ceil_fraction(share, F.col("size"))
    ).withColumnRenamed("key", "node")
    return members, materialize(sets)


def _find_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Find the ``component`` of each ``node`` in rounds of comparisons, until no pairs are pending."""
    prefixes = _build_prefixes(sets, share)
    verified = _verify(
        _candidates(_pair_with_local_pivots(_build_postings(prefixes, share)), share),
        sets,
        share,
    )
    prefixes = _merge_components(prefixes, verified)
    prev_n_pairs = math.inf
    exhaustive = False
    while not exhaustive:
        tokens = materialize(_find_pending_tokens(_build_postings(prefixes, share)))
        n_postings, n_pairs = tokens.agg(F.sum("members"), F.sum("pairs")).first()
        if n_postings is None:
            break
        exhaustive = (
            n_pairs <= MAX_PAIRS_PER_POSTING * n_postings or n_pairs > prev_n_pairs / 2
        )
        postings = materialize(
            shuffle_join_lookup(tokens).join(
                _build_postings(prefixes, share), ["token"]
            )
        )
        pairs = (
            _pair_exhaustively(postings)
            if exhaustive
            else _pair_with_external_pivots(postings)
        )
        results = _verify(
            _candidates(pairs, share).join(verified.hint("merge"), ["a", "b"], "anti"),
            sets,
            share,
        )
        prefixes = _merge_components(prefixes, results)
        verified = verified.unionByName(results)
        prev_n_pairs = n_pairs
    return prefixes.select("node", "component")


def _merge_components(prefixes: DataFrame, verified: DataFrame) -> DataFrame:
    """Merge the components connected by verified matches under a single label."""
    edges = verified.filter("common > 0").selectExpr(
        "one_component AS word_a", "other_component AS word_b"
    )
    if edges.isEmpty():
        return prefixes
    labels = connected_components(edges).selectExpr(
        "word AS component", "component AS name"
    )
    labelled = shuffle_join_lookup(labels).join(prefixes, ["component"], "left")
    return materialize(
        labelled.withColumn("component", F.coalesce("name", "component")).drop("name")
    )


def _build_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Build each set's ``prefix`` and singleton ``component``. Leading ``unshared`` shingles are stored as a count."""
    unshared = (F.col("size") - F.size("tokens")).alias("unshared")
    prefix = F.slice(
        "tokens",
        1,
        (F.size("tokens") - _ceil_fraction(share, F.col("size")) + 1).cast("int"),
    ).alias("prefix")
    return sets.select(
        "node", "size", F.col("node").alias("component"), unshared, prefix
    )


def _build_postings(prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Build one posting per prefix ``token``. Its ``entry`` has the set's size and the token's offset, ``before``.

    A posting is ``early`` if enough of its set remains to match a set of the same size. At the first
    common token of two similar sets, the smaller set's posting is always early, so two late postings
    need not be paired. This prunes pairs of pages that share a template but are not near duplicates.
    Postings with the same ``previous`` token need not be paired either, as this is not their first in common.
    """
    exploded = prefixes.select("*", F.posexplode("prefix").alias("at", "token"))
    size = F.col("size")
    offset = F.col("unshared") + F.col("at")
    entry = F.struct("unshared", "node", "size", "component", offset.alias("before"))
    is_early = size - offset >= _min_overlap(share, size, size)
    prev_token = F.get("prefix", F.col("at") - 1)
    return exploded.select(
        "token",
        entry.alias("entry"),
        is_early.alias("early"),
        prev_token.alias("previous"),
    )


def _find_pending_tokens(postings: DataFrame) -> DataFrame:
    """Find the tokens that still have cross-component pairs to compare.

    Each has its number of ``members`` and ``early_members``, the ``lead`` component with the most
    members, and the number of ``pairs`` that the non-lead postings would produce in an exhaustive join.
    """
    counts = postings.groupBy("token", F.col("entry.component").alias("component"))
    counts = counts.agg(
        F.count("*").alias("members"), F.count_if("early").alias("early")
    )
    tokens = counts.groupBy("token").agg(
        F.sum("members").alias("members"),
        F.sum("early").alias("early_members"),
        F.max(F.struct("members", "early", "component")).alias("lead"),
    )
    n_members = F.col("members").cast("double")
    n_early = F.col("early_members")
    n_pairs = (n_members - F.col("lead.members")) * n_early + (
        n_early - F.col("lead.early")
    ) * (n_members - n_early)
    return tokens.withColumns(
        {"pairs": n_pairs, "lead": F.col("lead.component")}
    ).filter("pairs > 0")


def _pair_with_local_pivots(postings: DataFrame) -> DataFrame:
    """Pair each posting with the one that has the fewest unshared shingles in its token's bounded-size block."""
    block = F.pmod(
        F.xxhash64("token", "entry.node"),
        F.ceil(estimate_document_frequency("token") / POSTINGS_PER_PIVOT),
    )
    pivot = F.min("entry").over(Window.partitionBy("token", block))
    return postings.select(F.col("entry").alias("x"), pivot.alias("y"))


def _pair_with_external_pivots(postings: DataFrame) -> DataFrame:
    """Pair all postings of each token with one pivot from outside its lead component."""
    pivots = (
        postings.filter("entry.component != lead")
        .groupBy("token")
        .agg(F.min("entry").alias("y"))
    )
    return shuffle_join_lookup(pivots).join(
        postings.select("token", F.col("entry").alias("x")), ["token"]
    )


def _pair_exhaustively(postings: DataFrame) -> DataFrame:
    """Pair each token's non-lead postings with all its postings, unless both are late, in blocks to limit skew."""
    n_early = F.col("early_members")
    n_blocks = F.ceil(
        F.when(F.col("early"), n_early).otherwise(F.col("members") - n_early)
        / POSTINGS_PER_BLOCK
    )
    members = postings.withColumn("block", F.pmod(F.xxhash64("entry.node"), n_blocks))
    early_flags = F.when(F.col("early"), F.lit([True, False])).otherwise(F.lit([True]))
    non_lead = postings.filter("entry.component != lead").withColumn(
        "early", F.explode(early_flags)
    )
    non_lead = non_lead.withColumn(
        "block", F.explode(F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)))
    )
    join_keys = ["token", "early", "block"]
    members = members.selectExpr(
        *join_keys, "entry AS x", "previous AS x_previous"
    ).hint("merge")
    pairs = non_lead.selectExpr(
        *join_keys, "entry AS y", "previous AS y_previous"
    ).join(members, join_keys)
    return pairs.filter("(x_previous = y_previous) IS NOT TRUE")


def _candidates(meetings: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct cross-component pairs ``a < b`` that pass the length and positional filters.

    The overlap of two sets is bounded by the shorter of their suffixes starting at the first common token.
    """
    x, y = F.col("x"), F.col("y")
    length_filter = F.least(x["size"], y["size"]) >= _ceil_fraction(
        share, F.greatest(x["size"], y["size"])
    )
    positional_filter = F.least(
        x["size"] - x["before"], y["size"] - y["before"]
    ) >= _min_overlap(share, x["size"], y["size"])
    candidates = meetings.filter(
        (x["component"] != y["component"]) & length_filter & positional_filter
    )
    return candidates.selectExpr(
        "least(x.node, y.node) AS a",
        "greatest(x.node, y.node) AS b",
        "least(x.component, y.component) AS one_component",
        "greatest(x.component, y.component) AS other_component",
    ).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Add each pair's summed set ``sizes`` and its number of ``common`` shingles, which is 0 for non-matches."""
    joined = pairs = materialize(pairs)
    for side in ("a", "b"):
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
        )
        joined = shuffle_join_lookup(side_sets).join(joined, [side], keys_from=pairs)
    min_overlap = _min_overlap(share, F.col("a_size"), F.col("b_size")).alias("needed")
    pair = F.struct(*pairs.columns, F.expr("a_size + b_size").alias("sizes"))
    joined = joined.select(pair.alias("pair"), "a_tokens", "b_tokens", min_overlap)
    verified = map_batches(
        joined,
        _verify_candidates,
        f"pair {joined.schema['pair'].dataType.simpleString()}, common long",
    )
    return materialize(verified.select("pair.*", "common"))


def _verify_candidates(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["a_tokens"], batch["b_tokens"], batch["needed"].to_pylist())
        overlaps = [
            _count_overlap(a.values.to_numpy(), b.values.to_numpy(), min_overlap)
            for a, b, min_overlap in pairs
        ]
        yield pa.record_batch(
            {"pair": batch["pair"], "common": pa.array(overlaps, pa.int64())}
        )


def _count_overlap(a: np.ndarray, b: np.ndarray, min_overlap: int) -> int:
    """Return the overlap of two sorted arrays, or 0 if below ``min_overlap``. Exits early via the suffix filter."""
    if min(len(a), len(b)) < min_overlap:
        return 0
    last_prefix_token = min(a[-min_overlap], b[-min_overlap])
    i = a.searchsorted(last_prefix_token, "right")
    j = b.searchsorted(last_prefix_token, "right")
    overlap = len(np.intersect1d(a[:i], b[:j], assume_unique=True))
    if overlap + _overlap_upper_bound(a[i:], b[j:], _SUFFIX_FILTER_DEPTH) < min_overlap:
        return 0
    overlap += len(np.intersect1d(a[i:], b[j:], assume_unique=True))
    return overlap if overlap >= min_overlap else 0


def _overlap_upper_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Compute the suffix filter bound: with both arrays split at one token, only same-side parts can overlap."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    middle = len(a) // 2
    lo = b.searchsorted(a[middle], "left")
    hi = b.searchsorted(a[middle], "right")
    left_bound = _overlap_upper_bound(a[:middle], b[:lo], depth - 1)
    return (
        left_bound + hi - lo + _overlap_upper_bound(a[middle + 1 :], b[hi:], depth - 1)
    )


def _min_overlap(share: Fraction, size: Column, other_size: Column) -> Column:
    """Return the minimum overlap for two sets to reach the Jaccard threshold ``share``."""
    return _ceil_fraction(share / (1 + share), size + other_size)


def _ceil_fraction(share: Fraction, count: Column) -> Column:
    """Compute ``ceil(share * count)`` using integer arithmetic."""
    return F.call_function(
        "div",
        count * share.numerator + (share.denominator - 1),
        F.lit(share.denominator),
    )
