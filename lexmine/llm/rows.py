"""Helpers for passing input rows through an operator, regardless of their ids and column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.text import null_to_empty
from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import with_row_number


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Wrap all columns in a single ``row`` struct, so that intermediate columns cannot collide with them."""
    return docs.select(F.struct("*").alias("row"))


def field(name: str) -> Column:
    """Return a field of the wrapped ``row`` struct."""
    return F.col("row")[name]


def unwrap_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the wrapped columns. Each result replaces the column of the same name, or is appended if there is none."""
    pending = {name.lower(): result.alias(name) for name, result in results.items()}
    columns = [
        pending.pop(name.lower(), field(name).alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*columns, *pending.values())


def wrap_with_row_key(docs: DataFrame, id_col: str) -> DataFrame:
    """Wrap the rows and add a unique, deterministic ``key`` of type long.

    The key is normally the row's id, which needs no computation and compresses well. Only rows with
    a null or duplicate id are sorted, numbered and keyed by a hash of their row number.
    """
    # Struct equality is null-safe, so wrapping the join key keeps null ids in the joins.
    rows = wrap_rows(docs).withColumn(
        "id", F.struct(field(id_col).cast("long").alias("value"))
    )
    invalid_ids = (
        rows.groupBy("id").count().filter("count > 1 OR id.value IS NULL").select("id")
    )
    if invalid_ids.isEmpty():
        return rows.selectExpr("id.value AS key", "row")
    lookup = Lookup.of(invalid_ids)
    # The salt lets range partitioning split the copies of a heavily duplicated row.
    sort_keys = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "salt": F.spark_partition_id(),
    }
    numbered = with_row_number(
        lookup.join(rows, ["id"], "semi").withColumns(sort_keys), list(sort_keys)
    )
    valid_rows = lookup.join(rows, ["id"], "anti").selectExpr("id.value AS key", "row")
    return valid_rows.unionByName(
        numbered.select(F.xxhash64("position").alias("key"), "row")
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def shuffle_join_lookup(table: DataFrame) -> Lookup:
    """Return a lookup for a table that scales with the corpus. It is never broadcast, and joins salt its hot keys."""
    return Lookup(table, small=False)
