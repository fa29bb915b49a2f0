"""Keys and value lookups for the short contexts around each gap between characters.

A context's ``key`` is either two character codes packed into one integer, or the negated code of a single character.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.batches import split_batches, encode_texts
from lexmine.operators.joins import get_broadcast_limit
from lexmine.session import materialize, ship_package

# (start, length) of each context, with start relative to the character after the gap.
CONTEXTS = {
    "pair_before": (-2, 2),
    "pair_across": (-1, 2),
    "pair_after": (0, 2),
    "before": (-1, 1),
    "after": (0, 1),
}

# A key can be a context of at most three gaps, and has one slot of values for each.
_SLOTS = 3
_INDEX_BYTES = 32


def encode_context_key(gram_col: str) -> Column:
    """Encode a column of one- or two-character strings as context keys."""
    first, second = (
        F.ascii(F.substring(gram_col, position, 1)).cast("long") for position in (1, 2)
    )
    return F.when(F.length(gram_col) == 1, -first).otherwise(
        F.shiftleft(first, 16) + second
    )


def compute_gaps_and_keys(
    codes: np.ndarray,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the positions after gaps in ``encode_texts`` codes, and keys by length for every position, including -1."""
    codes = codes.astype(np.int64)
    return np.flatnonzero((codes > 0) & (np.roll(codes, 1) > 0)), {
        1: -codes,
        2: codes << 16 | np.roll(codes, -1),
    }


class ContextTable:
    """A lookup table of any size with numeric values per ``context`` and ``key``, queried at every gap in a text.

    The most frequent keys by ``uses`` are broadcast, up to the broadcast limit. The remaining keys are
    rare, so the few that each record needs are attached with a join. Individual gaps are never shuffled.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str]) -> None:
        ship_package(table.sparkSession)
        slot = F.map_from_arrays(
            F.lit(list(CONTEXTS)), F.lit([-start for start, _ in CONTEXTS.values()])
        )
        slot, self._shape = slot[F.col("context")], (_SLOTS, len(columns))
        values = [
            F.zeroifnull(F.max(F.when(slot == n, F.col(name))))
            for n in range(_SLOTS)
            for name in columns
        ]
        level = F.floor(8 * F.log2(F.max("uses") + 1)).alias("level")
        keyed = materialize(
            table.groupBy("key").agg(
                F.array(*values).cast("array<double>").alias("values"), level
            )
        )

        capacity = get_broadcast_limit(table) // (_INDEX_BYTES + 8 * len(values))
        cutoff_level = -1
        for level, num_keys in sorted(
            keyed.where("key >= 0").groupBy("level").count().collect(), reverse=True
        ):
            if (capacity := capacity - num_keys) < 0:
                cutoff_level = level
                break
        # Always broadcast single-character keys, since their count is bounded by the alphabet size.
        is_common = (F.col("key") < 0) | (F.col("level") > cutoff_level)
        self._rare = (
            keyed.where(~is_common).drop("level") if cutoff_level >= 0 else None
        )
        common_entries = keyed.where(is_common).select("key", "values").toArrow()
        self._common = table.sparkSession.sparkContext.broadcast(
            _build_key_index(common_entries, self._shape)
        )

    def with_rare(self, records: DataFrame, id_col: str) -> DataFrame:
        """Add a ``rare`` column with the non-broadcast entries needed for each record's ``clean`` text."""
        if self._rare is None:
            return records.withColumn(
                "rare",
                F.array().cast("array<struct<key: long, values: array<double>>>"),
            )
        common_bc = self._common

        def find_missing_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                codes, starts = encode_texts(batch["clean"])
                pair_keys = np.roll(compute_gaps_and_keys(codes)[1][2], 1)
                positions = np.flatnonzero(
                    common_bc.value[0].get_indexer(pair_keys) < 0
                )
                record_ids = batch[id_col].take(
                    np.searchsorted(starts, positions, side="right") - 1
                )
                yield pa.record_batch({id_col: record_ids, "key": pair_keys[positions]})

        missing = records.select(id_col, "clean").mapInArrow(
            find_missing_keys, records.select(id_col).schema.add("key", "long")
        )
        matched = missing.join(self._rare.hint("merge"), "key").groupBy(id_col)
        matched = matched.agg(F.collect_list(F.struct("key", "values")).alias("rare"))
        return records.join(matched.hint("merge"), id_col, "left").withColumn(
            "rare", F.coalesce("rare", F.array())
        )

    def reader(
        self,
    ) -> Callable[[np.ndarray, pa.Array], tuple[np.ndarray, list[np.ndarray]]]:
        """Return a lookup function for use on executors.

        It takes ``encode_texts`` codes and the ``rare`` column, and returns the gap positions and
        their values for each context. Unknown keys get zeros.
        """
        common_bc, shape = self._common, self._shape

        def lookup(
            codes: np.ndarray, rare: pa.Array
        ) -> tuple[np.ndarray, list[np.ndarray]]:
            (gaps, keys), context_values = compute_gaps_and_keys(codes), [0] * len(
                CONTEXTS
            )
            rare = pa.Table.from_struct_array(rare.flatten())
            for index, values in [
                common_bc.value,
                *([_build_key_index(rare, shape)] if len(rare) else []),
            ]:
                rows = {length: index.get_indexer(keys[length]) for length in keys}
                for i, (start, length) in enumerate(CONTEXTS.values()):
                    context_values[i] += values[rows[length][gaps + start], -start]
            return gaps, context_values

        return lookup


def _build_key_index(
    entries: pa.Table, shape: tuple[int, int]
) -> tuple[pd.Index, np.ndarray]:
    """Return an index of distinct keys and their values, with a trailing row of zeros for missing keys."""
    keys, rows = np.unique(entries["key"].to_numpy(), return_index=True)
    values = entries["values"].combine_chunks().flatten().to_numpy().reshape(-1, *shape)
    return pd.Index(keys), np.concatenate([values[rows], np.zeros((1, *shape))])
