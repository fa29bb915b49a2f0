"""Merge sorted Parquet tables by key range without a shuffle.

Spark assigns whole files or splits to tasks, so co-locating matching keys from different tables
would require a full shuffle. Instead, each task reads its key range from the overlapping files and
prunes all other row groups. The files must be on a file system accessible to PyArrow.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lexmine.session import materialize
from lexmine.sources.folders import to_arrow_uri

_TASKS_PER_CORE = 16


def map_key_ranges(
    tables: Sequence[DataFrame],
    key: str,
    num_ranges: int,
    merge: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Split the keys into roughly ``num_ranges`` ranges and call ``merge`` with every table's rows in each range.

    Args:
        tables: DataFrames that scan whole files. The files must share a schema and each be sorted by ``key``.
    """
    spark = tables[0].sparkSession
    input_schema = to_arrow_schema(tables[0].schema)
    paths = [
        (table_id, to_arrow_uri(path))
        for table_id, table in enumerate(tables)
        for path in table.inputFiles()
    ]
    key_type = input_schema.field(key).type
    num_cores = spark.sparkContext.defaultParallelism
    stats_schema = pa.schema({"file": pa.int64(), "least": key_type, "most": key_type})

    def read_row_group_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_id in (i for batch in batches for i in batch["id"].to_pylist()):
            (fragment,) = ds.dataset(paths[file_id][1]).get_fragments()
            key_stats = [
                row_group.statistics[key]
                for row_group in fragment.row_groups
                if row_group.num_rows
            ]
            bounds = ([stats[bound] for stats in key_stats] for bound in ("min", "max"))
            yield pa.record_batch(
                [[file_id] * len(key_stats), *bounds], schema=stats_schema
            )

    stats_df = materialize(
        spark.range(0, len(paths), 1, num_cores).mapInArrow(
            read_row_group_stats, from_arrow_schema(stats_schema)
        )
    )
    file_bounds = stats_df.groupBy("file").agg(F.min("least"), F.max("most")).collect()
    files = [
        (*paths[file_id], min_key, max_key) for file_id, min_key, max_key in file_bounds
    ]
    lower_bounds_df = (
        stats_df.repartitionByRange(num_ranges, "least")
        .groupBy(F.spark_partition_id())
        .agg(F.min("least"))
    )
    lower_bounds = (
        sorted(min_key for _, min_key in lower_bounds_df.collect())
        if num_ranges > 1
        else []
    )
    key_ranges = list(itertools.pairwise([None, *lower_bounds[1:], None]))

    def read_key_range(
        table_id: int, lower: bytes | str | None, upper: bytes | str | None
    ) -> pa.Table:
        predicate = ds.scalar(True) if lower is None else ds.field(key) >= lower
        predicate = predicate if upper is None else predicate & (ds.field(key) < upper)
        parts = (
            ds.dataset(path, input_schema).to_table(filter=predicate, use_threads=False)
            for file_table_id, path, min_key, max_key in files
            if file_table_id == table_id
            and (lower is None or max_key >= lower)
            and (upper is None or min_key < upper)
        )
        return pa.concat_tables([input_schema.empty_table(), *parts])

    def merge_key_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_range in (
            key_ranges[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            yield from merge(
                *(
                    read_key_range(table_id, *key_range)
                    for table_id in range(num_tables)
                )
            )

    num_tables = len(tables)
    return spark.range(
        0, len(key_ranges), 1, min(len(key_ranges), _TASKS_PER_CORE * num_cores)
    ).mapInArrow(merge_key_ranges, schema)
