"""Repartitioning helpers for cases where Spark's size estimates are misleading."""

from pyspark.sql import Column, DataFrame

from lexmine.session import materialize

# Default Parquet row group size. A row group is the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20

# Number of narrow rows that a task can sort or group in memory.
ROWS_PER_TASK = 1_000_000

# Compressed input size that a task can sort or group in memory.
FILE_BYTES_PER_TASK = 32 << 20


def cores(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions`` if that is set, else its cores."""
    return int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions", None) or cores(rows)
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that increases the row count.

    The explicit partition count stops Spark from coalescing partitions based on their small pre-expansion size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def estimate_num_partitions(rows: DataFrame, count: int) -> int:
    """Return a multiple of the core count large enough to sort or group ``count`` narrow rows without spilling."""
    return cores(rows) * (1 + count // (cores(rows) * ROWS_PER_TASK))


def repartition_for_row_count(
    rows: DataFrame, count: int, *keys: Column | str
) -> DataFrame:
    """Like ``repartition_by_keys``, but sized by ``estimate_num_partitions`` for the current or expected row count."""
    return rows.repartition(estimate_num_partitions(rows, count), *keys)


def range_partition_and_sort(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition and sort rows, exceeding the default partition count if the source files would cause spills."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        scan.relation()
        for scan in scans
        if scan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ]
    num_partitions = (
        sum(relation.sizeInBytes() for relation in file_relations)
        // FILE_BYTES_PER_TASK
    )
    use_default = num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        rows.repartitionByRange(*order)
        if use_default
        else rows.repartitionByRange(num_partitions, *order)
    )
    return partitioned.sortWithinPartitions(*order)


def ensure_min_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work, unless the input has a file or a row group's worth of data per core."""
    scan = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    is_small = scan.stats().sizeInBytes() < cores(rows) * ROW_GROUP_BYTES
    return (
        repartition_by_keys(rows, *keys)
        if is_small and len(rows.inputFiles()) < cores(rows)
        else rows
    )


def materialize_in_stable_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize rows in an order determined only by their keys, so that model fitting is reproducible."""
    return materialize(repartition_by_keys(rows, *keys).sortWithinPartitions(*keys))
