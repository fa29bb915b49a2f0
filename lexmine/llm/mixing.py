"""Weighted source mixing with word-level precision.

Each source is repeated in full as many times as its target allows. To fill the remaining budget,
documents are counted by exact length, a bounded knapsack decides how many of each length to select,
and seeded sampling decides which. The knapsack gets one row per distinct length, at most ``sqrt(2n)``
for a source of ``n`` words, and the plan is applied as a cutoff per length, so no text is shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.rows import field, wrap_with_row_key, unwrap_rows
from lexmine.llm.words import WORD_PATTERN
from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import running_totals, with_row_number
from lexmine.session import materialize, ship_package

Weights = Mapping[str | None, int] | Sequence[int]

# Words of each budget reserved for the knapsack solver. The rest is sampled proportionally from all lengths.
KNAPSACK_WORDS = 1 << 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The budget, ``share`` times the total word count, is split across sources by weight. A target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.

    Null is treated as a regular source. Null texts and texts without words get zero copies, and
    documents are never truncated. Rows with a null or duplicate id, including identical rows, are
    sampled individually. The result is deterministic regardless of partitioning, and empty input
    yields empty output. The four output columns overwrite existing columns of the same name; all
    others are preserved.

    Args:
        weights: Non-negative integers, either as a mapping by source (unlisted sources get 0) or as
            a sequence cycled over the sources in code point order, nulls last.
    """
    ship_package(docs.sparkSession)
    # Struct equality is null-safe, so wrapping the join key keeps the null source in the joins.
    rows = wrap_with_row_key(docs, id_col).select(
        "row",
        F.struct(field(source_col).cast("string").alias("name")).alias("source"),
        F.regexp_count(F.coalesce(field(text_col), F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), "key").alias("draw"),
    )
    sampling_keys = materialize(rows.drop("row"))
    length_counts = materialize(sampling_keys.groupBy("source", "size").count())
    source_sizes = length_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = Lookup.of(_allocate_targets(source_sizes, weights, share, max_repeats))

    def plan_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        passes, budget = divmod(
            round(histogram["target"][0].as_py()),
            max(histogram["source_size"][0].as_py(), 1),
        )
        histogram = histogram.append_column(
            "passes", pa.array(np.where(lengths > 0, passes, 0))
        )
        return histogram.append_column(
            "position", pa.array(fit_budget(lengths, counts, budget, seed))
        )

    histograms = targets.join(length_counts, ["source"])
    schema = f"{histograms.schema.toNullable().toDDL()}, passes long, position long"
    quotas = histograms.groupBy("source").applyInArrow(plan_source, schema)
    ranked = with_row_number(
        sampling_keys, ["draw"], ["source", "size"]
    ).withColumnRenamed("draw", "cutoff")
    plan = Lookup.of(quotas.join(ranked, ["source", "size", "position"], "left"))

    copies = F.col("passes") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
    results = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        plan.join(rows, ["source", "size"], keys_from=sampling_keys),
        {**results, "copies": copies.cast("int")},
    )


def replicate_rows(planned: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, adding a 1-based ``copy`` index."""
    return planned.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select to best match ``budget``. Lengths must be ascending."""
    selected = np.zeros_like(counts)
    sample_fraction = max(budget - KNAPSACK_WORDS, 0) / max(int(lengths @ counts), 1)
    deficit = 0.0
    for index in np.flatnonzero(lengths)[::-1]:
        deficit += sample_fraction * lengths[index] * counts[index]
        selected[index] = min(counts[index], deficit // lengths[index])
        deficit -= selected[index] * lengths[index]
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-length counts whose word total is closest to the budget, preferring the lower on ties.

    Binary splitting groups each length's documents into bundles of 1, 2, 4 and so on, which can form any
    count. Each total records the bundle that first reached it for backtracking. The seed orders the bundles.
    """
    bundles = []
    for index in np.flatnonzero(lengths):
        count = int(counts[index])
        bundles += [
            (index, min(1 << bit, count + 1 - (1 << bit)))
            for bit in range(count.bit_length())
        ]
    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(2 * budget + 1, np.int32)
    for bundle_id in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, n_docs = bundles[bundle_id]
        n_words = lengths[index] * n_docs
        new_totals = (
            np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_id

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    remaining = totals[np.abs(totals - budget).argmin()]
    while remaining:
        index, n_docs = bundles[backpointers[remaining]]
        selected[index] += n_docs
        remaining -= lengths[index] * n_docs
    return selected


def _allocate_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: the lesser of its cap and its weight times a common level.

    Sources saturate in order of their cap-to-weight ratio. Assuming that only a prefix of them is
    capped never overestimates the level, so the true level is the maximum estimate over all prefixes.
    """
    numbered = with_row_number(source_sizes, [F.col("source.name").asc_nulls_last()])
    sources = numbered.withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_repeats}
    )
    sum_cols = {name: F.col(name) for name in ("cap", "weight", "source_size")}
    cumulative = running_totals(
        sources, [F.try_divide("cap", "weight").asc_nulls_last(), "position"], sum_cols
    )
    level_estimate = F.try_divide(
        share * F.col("source_size_total") - F.col("cap_before"),
        F.col("weight_total") - F.col("weight_before"),
    )
    level = cumulative.agg(F.max(level_estimate)).first()[0] or 0.0
    return cumulative.select(
        "source",
        "source_size",
        F.least(F.col("cap") * 1.0, level * F.col("weight")).alias("target"),
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or any(value < 0 or value != int(value) for value in values):
        raise ValueError(f"weights must be whole numbers of at least 0, got {values}")
    weight_array = F.lit([int(value) for value in values])
    if not isinstance(weights, Mapping):
        return F.get(weight_array, ((F.col("position") - 1) % len(values)).cast("int"))
    source_keys = F.array(
        *(F.struct(F.lit(name).cast("string").alias("name")) for name in weights)
    )
    return F.zeroifnull(
        F.get(
            weight_array, F.array_position(source_keys, F.col("source")).cast("int") - 1
        )
    )
