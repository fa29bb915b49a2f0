"""Diagnostic reports on how filters, thresholds and sharding affect word discovery on a corpus."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions.text import WORD_CHARACTERS, is_clean, script
from lexmine.operators.corpus import (
    locate,
    locate_in_shards,
    clean_with_offsets,
    shard_by_group,
    shard_id_for_offset,
)
from lexmine.operators.discovery import judge
from lexmine.operators.lexicon import get_valid_words, with_dictionary_flag
from lexmine.operators.matching import Matcher
from lexmine.operators.ngrams import frequent_ngrams, frequent_ngrams_with_rare_counts
from lexmine.operators.ordering import Order
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.operators.scores import add_cohesion_scores, freedom
from lexmine.settings import DEFAULT, Settings

_GLOBAL_SHARD_ID = -1


@dataclass(frozen=True)
class SettingsGrid:
    """The values to try for each setting. Defaults cover the presets and nearby values."""

    max_len: Sequence[int] = (6, 8)
    min_count: Sequence[int] = (4, 10, 12)
    min_cohesion: Sequence[float] = (40, 50, 60)
    min_freedom: Sequence[float] = (1.5, 1.9, 2.0, 2.1)

    def loosest(self) -> Settings:
        """Return the most permissive settings, which accept every word that any combination accepts."""
        return Settings(
            max(self.max_len),
            min(self.min_count),
            min(self.min_cohesion),
            min(self.min_freedom),
        )


def shard_loss_report(
    docs: DataFrame, text_col: str, order_by: Order, settings: Settings = DEFAULT
) -> DataFrame:
    """Compare each word's ``sharded_freq`` with its ``global_freq`` and classify the difference in ``status``."""
    sharded = locate_in_shards(docs, text_col, order_by, settings.shard_bytes)
    with_global_shard = sharded.withColumn(
        "shard_id", F.explode(F.array("shard_id", F.lit(_GLOBAL_SHARD_ID)))
    )
    is_global = F.col("shard_id") == _GLOBAL_SHARD_ID
    counts = (
        judge(with_global_shard, settings)
        .groupBy("word")
        .agg(
            F.sum(F.when(~is_global, F.col("freq"))).alias("sharded_freq"),
            F.sum(F.when(is_global, F.col("freq"))).alias("global_freq"),
        )
    )
    status = (
        F.when(F.isnull("sharded_freq"), "lost")
        .when(F.isnull("global_freq"), "shard_only")
        .when(F.col("sharded_freq") < F.col("global_freq"), "undercounted")
        .otherwise("same")
    )
    return counts.withColumn("status", status)


def shard_size_sweep(
    docs: DataFrame,
    text_col: str,
    order_by: Order,
    sizes: Sequence[int],
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Compare discovery results across shard sizes.

    Returns ``shards``, ``words``, ``total_freq`` and ``only_here`` (the number of words found at no
    other size) for each ``shard_bytes``.
    """
    size_options = F.posexplode(F.lit(list(sizes)).cast("array<long>")).alias(
        "choice", "shard_bytes"
    )
    shard_index = shard_id_for_offset(
        F.col("byte_offset"), F.col("corpus_bytes"), F.col("shard_bytes")
    )
    # Interleave the shard ids so that all sizes are evaluated in one pass.
    sharded = clean_with_offsets(docs, text_col, order_by).select("*", size_options)
    sharded = sharded.withColumn("shard_id", shard_index * len(sizes) + F.col("choice"))
    shard_counts = sharded.groupBy("choice").agg(
        F.count_distinct("shard_id").alias("shards")
    )

    accepted = judge(sharded, settings)
    merged = accepted.groupBy(
        (F.col("shard_id") % len(sizes)).alias("choice"), "word"
    ).agg(F.sum("freq").alias("freq"))
    per_word = merged.groupBy("word").agg(
        F.collect_list(F.struct("choice", "freq")).alias("findings")
    )
    word_stats = (
        per_word.select(F.inline("findings"), (F.size("findings") == 1).alias("alone"))
        .groupBy("choice")
        .agg(
            F.count("*").alias("words"),
            F.sum("freq").alias("total_freq"),
            F.count_if("alone").alias("only_here"),
        )
    )
    report = (
        docs.sparkSession.range(1)
        .select(size_options)
        .join(shard_counts, "choice", "left")
        .join(word_stats, "choice", "left")
    )
    return report.drop("choice").fillna(0)


def threshold_sweep(
    passages: DataFrame, dictionary: DataFrame, grid: SettingsGrid = SettingsGrid()
) -> DataFrame:
    """Count accepted ``words``, their ``total_freq`` and ``known`` dictionary words for each combination of settings.

    Scores don't depend on thresholds, so discovery runs once, with the most permissive settings.
    """
    param_names = list(vars(grid))
    combinations = itertools.product(*vars(grid).values())
    grid_points = F.inline(
        F.array(*(F.struct(*map(F.lit, values)) for values in combinations))
    ).alias(*param_names)
    is_accepted = (
        (F.length("word") <= F.col("max_len"))
        & (F.col("freq") >= F.col("min_count"))
        & (F.col("cohesion") >= F.col("min_cohesion"))
        & (F.col("freedom") > F.col("min_freedom"))
    )
    words = with_dictionary_flag(judge(passages, grid.loosest()), dictionary)
    totals = (
        words.select("*", grid_points)
        .filter(is_accepted)
        .groupBy(param_names)
        .agg(
            F.count("*").alias("words"),
            F.sum("freq").alias("total_freq"),
            F.count_if("listed").alias("known"),
        )
    )
    return (
        passages.sparkSession.range(1)
        .select(grid_points)
        .join(totals, param_names, "left")
        .fillna(0)
    )


def gate_funnel(text: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Count the distinct n-grams that remain after each filter stage.

    Returns ``seen``, ``frequent``, ``cohesive`` and ``accepted`` per ``gram_len`` and ``script``.
    """
    frequent, rare = frequent_ngrams_with_rare_counts(text, settings)
    frequent = frequent.select(
        "shard_id", "gram", "freq", (freedom() > settings.min_freedom).alias("free")
    )
    ngrams = add_cohesion_scores(frequent).unionByName(
        rare.filter(F.length("gram") > 1), allowMissingColumns=True
    )
    is_cohesive = F.col("cohesion") >= settings.min_cohesion
    return ngrams.groupBy(
        F.length("gram").alias("gram_len"), script("gram").alias("script")
    ).agg(
        F.sum(F.coalesce("strings", F.lit(1))).alias("seen"),
        F.count("cohesion").alias("frequent"),
        F.count_if(is_cohesive).alias("cohesive"),
        F.count_if(is_cohesive & F.col("free")).alias("accepted"),
    )


def missed_word_diagnosis(
    passages: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Return each dictionary ``word`` with its ``freq`` and a ``verdict`` naming the first filter it fails, if any."""
    matcher = Matcher(get_valid_words(dictionary, settings.max_len), settings.max_len)
    counts = (
        matcher.occurrences(passages).groupBy("word").agg(F.count("*").alias("freq"))
    )
    frequent = frequent_ngrams(passages, settings)
    known = matcher.lexicon.renamed(word="gram").join(frequent, ["gram"], "semi")
    scores = add_cohesion_scores(frequent, known).selectExpr(
        "gram AS word", "cohesion", "left_entropy", "right_entropy"
    )

    has_valid_length = F.length("word").between(2, settings.max_len)
    verdict = (
        F.when(~is_clean("word"), "characters")
        .when(~has_valid_length, "length")
        .when(F.isnull("freq"), "absent")
        .when(F.col("freq") < settings.min_count, "rare")
        .when(F.col("cohesion") < settings.min_cohesion, "loose")
        .when(F.col("left_entropy") <= settings.min_freedom, "bound_left")
        .when(F.col("right_entropy") <= settings.min_freedom, "bound_right")
        .otherwise("found")
    )
    entries = (
        dictionary.select("word")
        .dropna()
        .distinct()
        .join(counts, "word", "left")
        .join(scores, "word", "left")
    )
    return entries.select(
        "word",
        verdict.alias("verdict"),
        F.when(is_clean("word") & has_valid_length, F.zeroifnull("freq")).alias("freq"),
    )


def spaced_text_recovery(
    docs: DataFrame,
    text_col: str,
    order_by: Order,
    group_col: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Evaluate discovery on text with its spaces removed, using the whitespace-delimited tokens as ground truth.

    Returns, per group, the number of words ``found``, of ``true_words`` and of ``hits`` (true positives).
    """
    sharded, groups = shard_by_group(docs, group_col)
    discovered = judge(locate(sharded, text_col, order_by), settings)

    spaced_text = F.regexp_replace(text_col, rf"[^{WORD_CHARACTERS} \t\n\r]+", "")
    tokens = ensure_min_parallelism(sharded, *sharded.columns).select(
        "shard_id", F.explode(F.split(spaced_text, r"\s")).alias("word")
    )
    token_counts = (
        tokens.filter(F.length("word").between(2, settings.max_len))
        .groupBy("shard_id", "word")
        .count()
    )
    ground_truth = token_counts.filter(F.col("count") >= settings.min_count)

    totals = (
        discovered.join(ground_truth, ["shard_id", "word"], "full")
        .groupBy("shard_id")
        .agg(
            F.count("freq").alias("found"),
            F.count("count").alias("true_words"),
            F.count_if(F.isnotnull("freq") & F.isnotnull("count")).alias("hits"),
        )
    )
    return (
        groups.table.join(totals, "shard_id", "left")
        .drop("shard_id")
        .fillna(0, ["found", "true_words", "hits"])
    )
