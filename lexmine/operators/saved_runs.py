"""Merge, validate and compare the lexicons of saved runs.

The operators take parsed lines with ``run_id``, ``file_no``, ``line_no``, ``word`` and ``freq``.
``word`` and ``freq`` are null for malformed lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import with_lag
from lexmine.session import materialize


def sum_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``freq`` over valid lines, grouped by the given columns and ``word``."""
    return (
        _filter_valid_lines(lines)
        .groupBy(*group_cols, "word")
        .agg(F.sum("freq").alias("freq"))
    )


def merge_runs(lines: DataFrame) -> DataFrame:
    """Merge all runs into one lexicon: ``word``, total ``freq`` and the number of ``runs`` containing the word."""
    return (
        sum_counts(lines, "run_id")
        .groupBy("word")
        .agg(F.sum("freq").alias("freq"), F.count("*").alias("runs"))
    )


def audit_runs(lines: DataFrame) -> DataFrame:
    """Count each run's ``lines`` and violations of four data quality checks; ``sound`` is true if there are none."""
    lines = materialize(lines.select("run_id", "file_no", "line_no", "word", "freq"))
    file_no = F.when(F.col("file_no") >= 0, F.col("file_no").cast("long"))
    run_stats = lines.groupBy("run_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("word").isNull()).alias("invalid"),
        (F.max(file_no) + 1 - F.count_distinct(file_no)).alias("missing_files"),
    )
    lines_per_word = _filter_valid_lines(lines).groupBy("run_id", "word").count()
    duplicates = lines_per_word.filter("count > 1").select(
        "run_id", F.lit(1).alias("repeated_words")
    )
    lagged = with_lag(
        _filter_valid_lines(lines).drop("word"),
        "freq",
        ["file_no", "line_no"],
        within=["run_id"],
    )
    order_violations = lagged.filter("freq > previous_freq").select(
        "run_id", F.lit(1).alias("order_breaks")
    )

    violation_cols = ["invalid", "repeated_words", "order_breaks", "missing_files"]
    metrics = run_stats.unionByName(duplicates, allowMissingColumns=True).unionByName(
        order_violations, allowMissingColumns=True
    )
    report = metrics.groupBy("run_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ["lines", *violation_cols])
    )
    return report.withColumn("sound", F.greatest(*violation_cols) == 0)


def diff_runs(lines: DataFrame) -> DataFrame:
    """Return each run's changes from the previous run: words ``added``, ``dropped``, or ``up`` or ``down`` in count."""
    run_pairs = with_lag(
        lines.select("run_id").distinct(), "run_id", ["run_id"]
    ).filter("previous_run_id IS NOT NULL")
    # A run takes part in two comparisons: as the newer side of one and the older side of the next.
    comparisons = Lookup.of(
        run_pairs.withColumn("side", F.explode(F.array("run_id", "previous_run_id")))
    )
    joined = comparisons.join(
        _filter_valid_lines(lines).select(
            F.col("run_id").alias("side"), "word", "freq"
        ),
        ["side"],
    )
    is_newer = F.col("side") == F.col("run_id")
    counts = joined.groupBy("run_id", "word", "previous_run_id").agg(
        F.sum(F.when(~is_newer, F.col("freq"))).alias("old_freq"),
        F.sum(F.when(is_newer, F.col("freq"))).alias("new_freq"),
    )
    old, new = F.col("old_freq"), F.col("new_freq")
    status = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(new > old, "up")
        .otherwise("down")
    )
    return counts.filter(~old.eqNullSafe(new)).withColumn("status", status)


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("freq").isNotNull())
