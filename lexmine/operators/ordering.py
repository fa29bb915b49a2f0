"""Order-dependent computations that avoid moving an entire group into a single task.

Rows are shuffled once into sorted range partitions of similar size, then counted or summed locally.
A window function computes the offsets between partitions. It reads one row per group and partition,
so its size is bounded by the number of shuffle partitions regardless of group size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.partitioning import range_partition_and_sort
from lexmine.session import materialize

Order = Sequence[Column | str]


def running_totals(
    rows: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``<name>_before`` (the sum over preceding rows) and ``<name>_total`` for each integer measure.

    Args:
        order_by: Sort order, which must have no ties within a group.
        within: Non-null grouping columns. Each group is summed separately.
        derive: A row-wise transformation applied once, after repartitioning and before summing.
    """
    return _apply_partition_offsets(
        _materialize_sorted_ranges(
            rows, order_by, within, _partition_prefix_sums(measures), derive
        ),
        measures,
        within,
    )


def with_row_number(
    rows: DataFrame, order_by: Order, within: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    partitioned = _materialize_sorted_ranges(
        rows, order_by, within, F.struct(F.monotonically_increasing_id().alias("_rows"))
    )
    with_counts = _apply_partition_offsets(partitioned, {"_rows": F.lit(1)}, within)
    return with_counts.select(*rows.columns, (F.col("_rows_before") + 1).alias(name))


def with_lag(
    rows: DataFrame, column: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_<column>``: a non-null column's value in the preceding row, or null for a group's first row."""
    numbered = with_row_number(rows, order_by, within, "_place")
    lagged = numbered.select(
        *within,
        (F.col("_place") + 1).alias("_place"),
        F.col(column).alias(f"previous_{column}"),
    )
    return numbered.join(lagged, [*within, "_place"], "left").drop("_place")


def top_per_group(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Order,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based row number.

    Spark pushes this limit down to each map task before the shuffle, so even a skewed group
    shuffles at most ``k`` rows per task.
    """
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= k)


def _materialize_sorted_ranges(
    rows: DataFrame,
    order_by: Order,
    within: Sequence[str],
    prefix_sums: Column,
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Materialize sorted range partitions with their IDs, since sampled range bounds can change on recomputation."""
    ordered = derive(range_partition_and_sort(rows, *within, *order_by))
    return materialize(
        ordered.withColumns(
            {"_sums": prefix_sums, "_span": F.spark_partition_id(), "_all": F.lit(True)}
        )
    )


def _apply_partition_offsets(
    partitioned: DataFrame, measures: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Convert the partition-local prefix sums in ``_sums`` to prefix sums over each whole group."""
    group_cols = list(within) or ["_all"]
    keys = [*group_cols, "_span"]
    group_window = Window.partitionBy(*group_cols)
    preceding_partitions = group_window.orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        *(F.min(F.col("_sums")[name]).alias(f"{name}_origin") for name in measures),
    )

    def compute_offset(name: str) -> Column:
        return F.zeroifnull(F.sum(name).over(preceding_partitions)) - F.col(
            f"{name}_origin"
        )

    offsets = partition_totals.select(
        *keys,
        *(compute_offset(name).alias(f"{name}_shift") for name in measures),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    # Without grouping columns there is only one row per shuffle partition, so skip the size estimate.
    lookup = Lookup.of(offsets) if within else Lookup(offsets, small=True)
    prefix_sums = {
        f"{name}_before": F.col("_sums")[name] + F.col(f"{name}_shift")
        for name in measures
    }
    with_totals = lookup.join(partitioned, keys).withColumns(prefix_sums)
    return with_totals.drop(
        "_sums", "_span", "_all", *(f"{name}_shift" for name in measures)
    )


def _partition_prefix_sums(measures: Mapping[str, Column]) -> Column:
    """Compute exclusive prefix sums within each partition. A window function would require another shuffle."""
    names = list(measures)

    def compute_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            values = np.stack(batch.flatten())
            yield pa.StructArray.from_arrays(
                list(running_total + values.cumsum(axis=1) - values), names
            )
            running_total += values.sum(axis=1, keepdims=True)

    inputs = F.struct(
        *(
            F.zeroifnull(measure.cast("long")).alias(name)
            for name, measure in measures.items()
        )
    )
    return F.arrow_udf(
        compute_prefix_sums, ", ".join(f"{name} long" for name in names)
    ).asNondeterministic()(inputs)
