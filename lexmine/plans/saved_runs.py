"""Jobs that process lexicon files saved by previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.operators import relatives, saved_runs
from lexmine.operators.lexicon import rank_with_cumulative_share
from lexmine.plans.inputs import load_saved_lexicon_lines
from lexmine.session import materialize
from lexmine.settings import DEFAULT
from lexmine.sources import lexicon_files
from lexmine.sources.tables import resolve_output_dir, save


def merge_word_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum word counts across all runs into the ``lexicon`` table and write malformed lines to ``quarantine``."""
    path = resolve_output_dir(spark, out_dir)
    lines = materialize(load_saved_lexicon_lines(spark, data_dir))
    save(
        lines.filter(F.col("word").isNull()).drop("word", "freq"), f"{path}/quarantine"
    )
    return save(saved_runs.merge_runs(lines), f"{path}/lexicon")


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the merged lexicon by frequency and add the cumulative share of the total count."""
    return rank_with_cumulative_share(_load_merged_lexicon(spark, data_dir))


def write_lexicon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each run as a directory of valid, ranked lexicon files and return their lines."""
    path = resolve_output_dir(spark, out_dir)
    lexicon_files.write_lexicon(
        saved_runs.sum_counts(load_saved_lexicon_lines(spark, data_dir), "run_id"),
        path,
        folder_by=["run_id"],
    )
    return lexicon_files.read_lexicon_lines(spark, path, folder_by=["run_id"])


def lexicon_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for malformed lines, duplicate words, out-of-order counts and missing files."""
    return saved_runs.audit_runs(load_saved_lexicon_lines(spark, data_dir))


def lexicon_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added words, dropped words and frequency changes between consecutive runs."""
    return saved_runs.diff_runs(load_saved_lexicon_lines(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings in the merged lexicon and map each to its probable standard spelling."""
    return relatives.find_spelling_variants(_load_merged_lexicon(spark, data_dir))


def word_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the merged lexicon into word families linked by substring containment."""
    return relatives.group_word_families(
        _load_merged_lexicon(spark, data_dir).filter(
            F.length("word").between(2, DEFAULT.max_len)
        )
    )


def _load_merged_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_runs.sum_counts(load_saved_lexicon_lines(spark, data_dir))
