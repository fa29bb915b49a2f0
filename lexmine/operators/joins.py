"""Joins against keyed lookup tables of any size, with handling for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lexmine.session import materialize

BROADCAST_SETTING = "spark.lexmine.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_HOT_KEYS = 10_000
_HOT_KEY_SAMPLE = 0.001
_ROWS_PER_SALT = 1_000_000
_FIELD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose join strategy depends on its estimated size.

    Tables up to ``spark.lexmine.maxBroadcastBytes`` are broadcast. Larger tables use a shuffle
    join with salted hot keys, so that no single task receives all rows for a frequent word.
    """

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Create a lookup by materializing a table and estimating its size."""
        return cls.of_stored(materialize(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> Lookup:
        """Create a lookup by estimating the size of a table that is already cheap to rescan."""
        row_bytes = sum(
            _bytes(F.col(field.name), field.dataType) for field in table.schema
        )
        return cls(table, total(table, row_bytes) <= get_broadcast_limit(table))

    def derive(self, table: DataFrame) -> Lookup:
        """Reuse the join strategy for a table no larger than this one, such as a filter or projection of it."""
        return Lookup(table, self.small)

    def renamed(self, **names: str) -> Lookup:
        """Return a lookup with columns renamed, specified as ``old="new"``."""
        return self.derive(self.table.withColumnsRenamed(names))

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup table.

        Args:
            how: ``inner``, ``left``, ``semi`` or ``anti``.
            keys_from: A cheaper DataFrame with the same join keys as ``rows``, used to detect hot keys.
        """
        if self.small:
            return rows.join(F.broadcast(self.table), list(on), how)
        return _salted_join(
            rows,
            self.table,
            list(on),
            how,
            _find_hot_keys((keys_from or rows).select(*on)),
        )


def bitmap_semi_join(
    rows: DataFrame, filter_df: DataFrame, number: Column
) -> DataFrame:
    """Return the rows whose integer join key ``number`` also appears in ``filter_df``.

    The filter keys are packed into a bitmap, so dense keys fit 64 times as many values in a broadcast.
    """
    block = F.shiftright(number, 6)
    bit = number.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    masks = Lookup.of(
        filter_df.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_mask"))
    )
    joined = masks.join(rows.withColumn("_block", block), ["_block"])
    return joined.filter(F.getbit("_mask", bit) == 1).select(rows.columns)


def get_broadcast_limit(rows: DataFrame) -> int:
    """Return the maximum broadcast table size, in bytes, for the DataFrame's session."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def total(rows: DataFrame, amount: Column | str) -> int | float:
    """Return the sum of ``amount`` over all rows, or 0 if there are none."""
    return rows.agg(F.sum(amount)).first()[0] or 0


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the most frequent keys, each with a salt count ``_salts`` proportional to its row count.

    Sampling only affects how many salts a key gets, not the join result.
    """
    sampled = keys.sample(_HOT_KEY_SAMPLE, seed=0).groupBy(keys.columns)
    salt_counts = sampled.agg(
        F.ceil(F.count("*") / _HOT_KEY_SAMPLE / _ROWS_PER_SALT)
        .cast("int")
        .alias("_salts")
    )
    return F.broadcast(
        materialize(
            salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(_HOT_KEYS)
        )
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated = table.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _bytes(value: Column, kind: DataType) -> Column:
    """Conservatively estimate the bytes a value occupies in a hash table."""
    overhead = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return overhead + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return overhead + sum(
            _bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value, overhead, lambda acc, item: acc + _bytes(item, kind.elementType)
            ),
            overhead,
        )
    return overhead
