"""Matching lexicon words against text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.batches import get_text_slices
from lexmine.functions.trie import Trie
from lexmine.functions.units import slice_units, to_units, unit_count
from lexmine.operators.joins import Lookup
from lexmine.operators.passages import (
    substring_at_offset,
    build_record_passages,
    positions,
)
from lexmine.session import ship_package

# Caps the size of the prefix table so it can be broadcast regardless of lexicon size.
_HEAD_BUCKETS = 1 << 20

Scan = Callable[[pa.Array, pa.Array], pa.Array]


class Matcher:
    """Find all occurrences of a lexicon's words, including overlapping and nested matches.

    At each position, a lookup on the two-character prefix gives the candidate word lengths, and
    only substrings of those lengths are joined to the lexicon. The lexicon may be of any size.

    Args:
        lexicon: Distinct clean words of 2 to ``max_len`` characters in ``word``. Any other
            columns are passed through to the occurrences.
    """

    def __init__(self, lexicon: DataFrame, max_len: int) -> None:
        self.max_len = max_len
        self._words = Lookup.of(lexicon.withColumn("_key", to_units("word")))
        by_prefix = self._words.table.groupBy(self._head("_key", 0).alias("_head"))
        self._heads = F.broadcast(
            by_prefix.agg(F.collect_set(unit_count("_key")).alias("_sizes"))
        )
        self._tries: dict[tuple[str, ...], Broadcast] = {}

    @property
    def lexicon(self) -> Lookup:
        """The materialized lexicon with its original columns."""
        return self._words.derive(self._words.table.drop("_key"))

    def occurrences(self, passages: DataFrame, context: int = 0) -> DataFrame:
        """Return one row per occurrence starting in a passage, with the match's ``offset``, ``start`` and ``size``.

        Args:
            passages: Passages with margins of at least ``max_len - 1 + context``.
            context: If positive, add that many characters of context in ``before`` and ``after``, encoded as units.
        """
        return self.occurrences_at(positions(passages), context)

    def occurrences_at(self, rows: DataFrame, context: int = 0) -> DataFrame:
        """Like ``occurrences``, but take the output of ``positions``, which may include extra columns."""
        rows = rows.withColumn(
            "_window", substring_at_offset(-context, self.max_len + 2 * context)
        )
        rows = rows.drop("units", "at").withColumn(
            "_head", self._head("_window", context)
        )
        rows = rows.join(self._heads, "_head").withColumn("size", F.explode("_sizes"))
        rows = rows.drop("_head", "_sizes").withColumn(
            "_key", slice_units("_window", context, F.col("size"))
        )
        rows = self._words.join(rows, ["_key"])
        if context:
            before = slice_units("_window", 0, context)
            after = slice_units("_window", context + F.col("size"), context)
            rows = rows.withColumns({"before": before, "after": after})
        return rows.drop("_key", "_window")

    def occurrences_in(self, records: DataFrame) -> DataFrame:
        """Return the occurrences fully contained in a single record's ``clean`` text."""
        return self.occurrences(build_record_passages(records, self.max_len - 1))

    def with_matches(
        self, records: DataFrame, id_col: str, *extra_cols: str
    ) -> DataFrame:
        """Add a ``matches`` array to each record with the ``offset``, ``size`` and ``extra_cols`` of each occurrence.

        If the lexicon is small enough to broadcast, matching runs map-side without a shuffle.
        """
        if self._words.small:
            schema = self._words.table.schema
            extra_fields = "".join(
                f", {name}: {schema[name].dataType.simpleString()}"
                for name in extra_cols
            )
            return_type = f"array<struct<offset: int, size: int{extra_fields}>>"
            return records.withColumn(
                "matches",
                self._in_place(lambda _, matches: matches, return_type, extra_cols),
            )
        return attach_matches(
            records,
            self.occurrences_in(records.select(id_col, "clean")),
            id_col,
            *extra_cols,
        )

    def scan(
        self,
        records: DataFrame,
        id_col: str,
        output_col: str,
        func: Scan,
        return_type: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Add ``output_col`` by applying an Arrow function to the ``clean`` texts and their ``with_matches`` results.

        If the lexicon is small enough to broadcast, matching and ``func`` run in the same Python worker.
        """
        if self._words.small:
            return records.withColumn(
                output_col, self._in_place(func, return_type, extra_cols)
            )
        result = F.arrow_udf(func, return_type)("clean", "matches")
        return (
            self.with_matches(records, id_col, *extra_cols)
            .withColumn(output_col, result)
            .drop("matches")
        )

    def _in_place(
        self, func: Scan, return_type: str, extra_cols: tuple[str, ...]
    ) -> Column:
        table = self._words.table
        if extra_cols not in self._tries:
            ship_package(table.sparkSession)
            words, *columns = (
                column.combine_chunks()
                for column in table.select("word", *extra_cols).toArrow().columns
            )
            self._tries[extra_cols] = table.sparkSession.sparkContext.broadcast(
                Trie(words, dict(zip(extra_cols, columns)))
            )
        trie = self._tries[extra_cols]

        def match_batch(texts: pa.Array) -> pa.Array:
            chunks = (texts[row_slice] for row_slice in get_text_slices(texts))
            return pa.concat_arrays(
                [func(chunk, trie.value.matches(chunk)) for chunk in chunks]
            )

        return F.arrow_udf(match_batch, return_type)("clean")

    def _head(self, units_col: str, offset: int) -> Column:
        """Hash the two characters at ``offset`` into a bucket. Collisions only add candidate lengths."""
        return F.xxhash64(slice_units(units_col, offset, 2)).bitwiseAND(
            _HEAD_BUCKETS - 1
        )


def attach_matches(
    records: DataFrame, occurrences: DataFrame, id_col: str, *extra_cols: str
) -> DataFrame:
    """Collect each record's occurrences into an unordered ``matches`` array, bounded in size by the record length."""
    matches = occurrences.groupBy(id_col).agg(
        F.collect_list(F.struct("offset", "size", *extra_cols)).alias("matches")
    )
    joined = records.join(matches.hint("merge"), id_col, "left")
    return joined.withColumn("matches", F.coalesce("matches", F.array()))
