"""Text cleaning, sharding and offset assignment for raw records.

A *shard* is a text on which discovery runs independently: a slice of a feed, a book, a week, or the
whole corpus. It is a data column, unrelated to Spark partitions. A shard's text is its cleaned
records concatenated without a separator, but that string is never materialized. Instead, *located*
records carry their offset into it, using the columns ``shard_id``, ``clean`` and ``start``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.text import WORD_CHARACTERS, clean, null_to_empty, raw_size_bytes
from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import Order, running_totals

Cleaner = Callable[[str], Column]


def cleaned_records(
    docs: DataFrame, text_col: str, cleaner: Cleaner = clean
) -> DataFrame:
    """Replace the text column with ``clean``, which keeps only its word characters."""
    return docs.select(*docs.drop(text_col).columns, cleaner(text_col).alias("clean"))


def clean_text(docs: DataFrame, text_col: str) -> DataFrame:
    """Replace the text column with ``clean`` (its word characters) and ``deleted`` (the count of removed ones)."""
    cleaned = cleaned_records(
        docs.withColumn("deleted", F.length(null_to_empty(text_col)).cast("long")),
        text_col,
    )
    return cleaned.withColumn("deleted", F.col("deleted") - F.length("clean"))


def cleaning_loss(docs: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences``, ``records`` and occurrences ``between_digits`` of each removed ``code_point``."""
    removed_chars = docs.select(
        F.split(F.regexp_replace(text_col, f"[{WORD_CHARACTERS}]+", ""), "").alias(
            "occurrences"
        ),
        F.regexp_extract_all(
            text_col, F.lit(f"[0-9]([^{WORD_CHARACTERS}])(?=[0-9])")
        ).alias("between_digits"),
    )
    measures = ["occurrences", "records", "between_digits"]
    return (
        removed_chars.withColumn("records", F.array_distinct("occurrences"))
        .unpivot([], measures, "measure", "characters")
        .select("measure", F.explode_outer("characters").alias("character"))
        .filter(F.col("character") != "")
        .groupBy(F.ascii("character").alias("code_point"))
        .agg(*(F.count_if(F.col("measure") == name).alias(name) for name in measures))
    )


def shard_id_for_offset(
    offset: Column, total_bytes: Column, shard_bytes: Column | int
) -> Column:
    """Return the shard id for a byte offset, splitting ``total_bytes`` into equal shards below ``shard_bytes``."""
    num_shards = F.call_function("div", total_bytes, F.lit(shard_bytes)) + 1
    shard_size = F.greatest(F.call_function("div", total_bytes, num_shards), F.lit(1))
    return F.least(F.call_function("div", offset, shard_size), num_shards - 1)


def assign_shards(
    docs: DataFrame, text_col: str, order_by: Order, shard_bytes: int
) -> DataFrame:
    """Split the corpus at record boundaries into contiguous shards of roughly equal raw size.

    The text column is replaced with ``raw_bytes``, ``byte_offset`` and ``shard_id``, and is never shuffled.
    """
    with_sizes = docs.withColumn("raw_bytes", raw_size_bytes(text_col)).drop(text_col)
    with_totals = running_totals(with_sizes, order_by, {"bytes": F.col("raw_bytes")})
    shard_id = shard_id_for_offset(
        F.col("bytes_before"), F.col("bytes_total"), shard_bytes
    )
    return with_totals.select(
        *with_sizes.columns,
        F.col("bytes_before").alias("byte_offset"),
        shard_id.alias("shard_id"),
    )


def shard_lengths(sharded: DataFrame, id_col: str) -> DataFrame:
    """Summarize each shard from ``assign_shards``: id range, record count, raw size and cleaned length.

    Args:
        sharded: Records that also have ``clean_len``, the length of their cleaned text.
    """
    return sharded.groupBy("shard_id").agg(
        F.min(id_col).alias(f"first_{id_col}"),
        F.max(id_col).alias(f"last_{id_col}"),
        F.count("*").alias("records"),
        F.sum("raw_bytes").alias("raw_bytes"),
        F.sum("clean_len").alias("total_len"),
    )


def clean_with_offsets(docs: DataFrame, text_col: str, order_by: Order) -> DataFrame:
    """Clean the records and compute their corpus offsets in both raw bytes and cleaned characters.

    The text column is replaced with ``clean``, ``start``, ``raw_bytes``, ``byte_offset`` and ``corpus_bytes``.
    """

    def prepare(df: DataFrame) -> DataFrame:
        return cleaned_records(
            df.withColumn("raw_bytes", raw_size_bytes(text_col)), text_col
        )

    size_exprs = {"bytes": F.col("raw_bytes"), "chars": F.length("clean")}
    renames = {
        "chars_before": "start",
        "bytes_before": "byte_offset",
        "bytes_total": "corpus_bytes",
    }
    return (
        running_totals(docs, order_by, size_exprs, derive=prepare)
        .withColumnsRenamed(renames)
        .drop("chars_total")
    )


def locate_in_shards(
    docs: DataFrame, text_col: str, order_by: Order, shard_bytes: int
) -> DataFrame:
    """Compute offsets and shard ids (as in ``assign_shards``) in one pass. ``start`` does not reset per shard."""
    shard_id = shard_id_for_offset(
        F.col("byte_offset"), F.col("corpus_bytes"), shard_bytes
    )
    return (
        clean_with_offsets(docs, text_col, order_by)
        .withColumn("shard_id", shard_id)
        .drop("corpus_bytes")
    )


def locate(
    docs: DataFrame, text_col: str, order_by: Order, cleaner: Cleaner = clean
) -> DataFrame:
    """Clean the records and compute offsets within each ``shard_id``, using shard 0 if that column is missing."""
    prepare = partial(cleaned_records, text_col=text_col, cleaner=cleaner)
    partition_cols = ["shard_id"] if "shard_id" in docs.columns else []
    sharded = docs.withColumn(
        "shard_id", (F.col("shard_id") if partition_cols else F.lit(0)).cast("long")
    )
    located = running_totals(
        sharded, order_by, {"chars": F.length("clean")}, partition_cols, prepare
    )
    return located.withColumnRenamed("chars_before", "start").drop("chars_total")


def shard_by_group(docs: DataFrame, group_col: str) -> tuple[DataFrame, Lookup]:
    """Assign one shard to each distinct value of ``group_col``, including null.

    Returns the records with ``shard_id`` in place of that column, and a lookup from shard id to group value.
    """
    # Wrap the join key in a struct to make the join null-safe, so the null group is not dropped.
    keyed = docs.withColumn("_group", F.struct(group_col)).drop(group_col)
    groups = Lookup.of(
        keyed.select("_group")
        .distinct()
        .withColumn("shard_id", F.monotonically_increasing_id())
    )
    shard_to_group = groups.derive(
        groups.table.select("shard_id", f"_group.{group_col}")
    )
    return groups.join(keyed, ["_group"]).drop("_group"), shard_to_group
