"""Split records into passages: bounded-size text chunks with context on both sides.

All character-level processing starts from passages, because they can be processed independently and
stay small regardless of record or shard length. In addition to its record's columns, a passage has:

* ``offset``: its character offset within the record;
* ``size``: its length in characters, excluding margins, at most ``PAGE``;
* ``units``: its encoded characters between two equal-width context margins, padded with boundary
  markers beyond the ends of the text;
* ``start`` (stitched passages only): its character offset within the concatenated text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.functions.batches import split_batches
from lexmine.functions.text import BOUNDARY_MARKER
from lexmine.functions.units import (
    ENCODING,
    pad_units,
    slice_units,
    to_text,
    to_units,
    unit_count,
)
from lexmine.session import materialize, ship_package

PAGE_BITS = 10
PAGE = 1 << PAGE_BITS

# Pages of records longer than this are always shuffled, so downstream work is not skewed onto one task.
_LONG_RECORD = 256 * PAGE


def build_passages(
    located_records: DataFrame, margin: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split located records into passages whose margins cross record boundaries but not shard boundaries.

    Records are grouped by page, a fixed-size range of the concatenated text plus both margins. This
    bounds the group size and lets a margin span any number of short records. Pages whose records are
    already co-located are built in place, and only the rest are shuffled. The result is materialized.

    Args:
        keep_cols: Record columns to carry over to the passages.
    """
    ship_package(located_records.sparkSession)

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (
            batch.sort_by([("shard_id", "ascending"), ("start", "ascending")])
            for batch in batches
        )
        return (
            _build_partial_passages(batch, margin)
            for batch in split_batches(sorted_batches)
        )

    records = located_records.filter(F.col("clean") != "").select(
        "shard_id", *keep_cols, F.col("start").cast("long"), "clean"
    )
    added_cols = {
        "offset": F.lit(0),
        "size": F.lit(0),
        "units": F.lit(b""),
        "_done": F.lit(True),
        "_sent": F.lit(True),
    }
    partial_passages = materialize(
        records.mapInArrow(
            split_records, records.drop("clean").withColumns(added_cols).schema
        )
    )
    completed = partial_passages.filter("_done").drop("_done", "_sent")

    passage_text = to_text(slice_units("units", margin, F.col("size")))
    carried_cols = [*keep_cols, "_offset", "_done"]
    to_shuffle = partial_passages.filter("_sent").withColumns(
        {"clean": passage_text, "_offset": F.col("offset")}
    )
    rebuilt = _assemble_passages(
        _split_records_by_page(to_shuffle, margin, carried_cols), margin, carried_cols
    ).filter("NOT _done")
    return completed.unionByName(
        materialize(
            rebuilt.withColumn("offset", F.col("_offset")).select(completed.columns)
        )
    )


def build_passages_locally(records: pa.Table, margin: int) -> pa.Table:
    """Concatenate the sorted records of small, complete shards within a single task.

    Returns one passage per shard, with ``shard_id``, ``size`` and ``units``.
    """
    shards = records.group_by("shard_id", use_threads=False).aggregate(
        [("size", "sum"), ("clean", "list")]
    )
    padding = BOUNDARY_MARKER * margin
    texts = pc.binary_join(shards["clean_list"], "").to_pylist()
    units = pa.array(
        [f"{padding}{text}{padding}".encode(ENCODING) for text in texts], pa.binary()
    )
    return pa.table(
        {"shard_id": shards["shard_id"], "size": shards["size_sum"], "units": units}
    )


def build_record_passages(records: DataFrame, margin: int) -> DataFrame:
    """Split each record's ``clean`` text into passages with no context from other records. Requires no shuffle."""
    padded = records.withColumn("units", pad_units(to_units("clean"), margin)).drop(
        "clean"
    )
    length = unit_count("units") - 2 * margin
    offsets = F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(PAGE)))
    return (
        padded.withColumn("offset", F.explode(offsets))
        .withColumn("size", F.least(length - F.col("offset"), F.lit(PAGE)))
        .withColumn(
            "units", slice_units("units", F.col("offset"), F.col("size") + 2 * margin)
        )
    )


def build_single_shard_passages(records: DataFrame, margin: int) -> DataFrame:
    """Materialize passages to be scored together as shard 0, with margins that don't cross record boundaries."""
    return materialize(
        build_record_passages(
            records.select(F.lit(0).cast("long").alias("shard_id"), "clean"), margin
        )
    )


def merge_wrapped_lines(located_records: DataFrame) -> DataFrame:
    """Merge wrapped lines into roughly page-sized records (``page_id``, ``clean``) so far fewer words are split."""
    pages = located_records.filter(F.col("clean") != "").groupBy(
        "shard_id", F.shiftright("start", PAGE_BITS)
    )
    merged = pages.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "clean")))["clean"], ""
        ).alias("clean")
    )
    return materialize(
        merged.select(F.monotonically_increasing_id().alias("page_id"), "clean")
    )


def passage_margin_width() -> Column:
    """Return the width of a passage's margins."""
    return F.shiftright(unit_count("units") - F.col("size"), 1)


def positions(passages: DataFrame) -> DataFrame:
    """Explode passages into one row per character.

    ``at`` is the character's index in ``units``; ``offset`` and ``start`` are shifted to point to the character.
    """
    margin = passage_margin_width()
    exploded = passages.select(
        "*",
        F.posexplode(F.sequence(margin, margin + F.col("size") - 1)).alias(
            "step", "at"
        ),
    )
    shifted_cols = {
        name: F.col(name) + F.col("step")
        for name in ("offset", "start")
        if name in passages.columns
    }
    return exploded.withColumns(shifted_cols).drop("step", "size")


def substring_at_offset(offset: Column | int, length: Column | int) -> Column:
    """Return ``length`` encoded characters starting at ``offset`` relative to a ``positions`` row's character."""
    return slice_units("units", F.col("at") + offset, length)


def stitch_records(located_records: DataFrame, id_col: str, max_len: int) -> DataFrame:
    """Return each non-empty record with context from its shard: ``prev_ch`` and the ``max_len`` ``next_chars``."""
    passage_units = slice_units("units", max_len, F.col("size"))
    passages = build_passages(located_records, max_len, [id_col]).select(
        "shard_id",
        id_col,
        F.struct(
            "offset",
            to_text(passage_units).alias("text"),
            to_text(slice_units("units", max_len - 1, 1)).alias("before"),
            to_text(slice_units("units", max_len + F.col("size"), max_len)).alias(
                "after"
            ),
        ).alias("piece"),
    )
    records = passages.groupBy("shard_id", id_col).agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    return records.select(
        "shard_id",
        id_col,
        F.array_join("pieces.text", "").alias("clean"),
        F.element_at("pieces.before", 1).alias("prev_ch"),
        F.element_at("pieces.after", -1).alias("next_chars"),
    )


def context_windows(passages: DataFrame, max_len: int) -> DataFrame:
    """Return a context window for each character of the stitched passages.

    Each row has a 1-based ``pos``, the preceding ``left_ch`` and a ``ctx`` of ``max_len + 1`` characters.
    """
    context_cols = {
        "pos": F.col("start") + 1,
        "left_ch": to_text(substring_at_offset(-1, 1)),
        "ctx": to_text(substring_at_offset(0, max_len + 1)),
    }
    return (
        positions(passages)
        .withColumns(context_cols)
        .drop("start", "offset", "units", "at")
    )


def _build_partial_passages(records: pa.RecordBatch, margin: int) -> pa.RecordBatch:
    """Build passages from a batch of sorted records.

    A passage is flagged ``_done`` if its page and both margins lie within a run of contiguous records.
    The rest may have incorrect margins, so they are flagged ``_sent`` for shuffling, along with every
    passage that their margins overlap.
    """
    shard_ids = records["shard_id"].to_numpy(zero_copy_only=False)
    start = records["start"].to_numpy()
    length = pc.utf8_length(records["clean"]).to_numpy().astype(np.int64)
    end = start + length
    is_long = length > _LONG_RECORD
    is_run_start = np.append(
        True,
        (shard_ids[1:] != shard_ids[:-1])
        | (start[1:] != end[:-1])
        | is_long[1:]
        | is_long[:-1],
    )

    page_counts = (end - 1) // PAGE - start // PAGE + 1
    record_idx = np.repeat(np.arange(len(records)), page_counts)
    page_idx = _concat_ranges(start // PAGE, page_counts)
    passage_start = np.maximum(start[record_idx], page_idx * PAGE)
    passage_end = np.minimum(end[record_idx], (page_idx + 1) * PAGE)
    run_idx = is_run_start.cumsum()[record_idx] - 1
    safe_start = (start[is_run_start][run_idx] + margin + PAGE - 1) & -PAGE
    safe_end = (end[np.roll(is_run_start, -1)][run_idx] - margin) & -PAGE
    is_complete = (
        (passage_start >= safe_start) & (passage_end <= safe_end) & ~is_long[record_idx]
    )

    encoded_text = "".join(
        [
            BOUNDARY_MARKER * margin,
            *records["clean"].to_pylist(),
            BOUNDARY_MARKER * margin,
        ]
    ).encode(ENCODING)
    padded_sizes = passage_end - passage_start + 2 * margin
    units = np.frombuffer(encoded_text, np.uint16)[
        _concat_ranges(
            passage_start + (length.cumsum() - end)[record_idx], padded_sizes
        )
    ]
    buffers = [
        None,
        pa.py_buffer(np.append(0, 2 * padded_sizes.cumsum()).astype(np.int32)),
        pa.py_buffer(units),
    ]
    passage_cols = {
        "start": passage_start,
        "offset": (passage_start - start[record_idx]).astype(np.int32),
        "size": (passage_end - passage_start).astype(np.int32),
        "units": pa.Array.from_buffers(pa.binary(), len(padded_sizes), buffers),
        "_done": is_complete,
        "_sent": ~is_complete
        | (passage_start < safe_start + margin)
        | (passage_end > safe_end - margin),
    }
    passthrough = records.drop_columns(["start", "clean"]).take(record_idx)
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | passage_cols
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def _page_bounds() -> tuple[Column, Column]:
    return F.col("page") * PAGE, (F.col("page") + 1) * PAGE


def _split_records_by_page(
    located_records: DataFrame, margin: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each record into one ``part`` per ``page`` it overlaps, including the page's margins."""
    records = located_records.filter(F.col("clean") != "").select(
        "shard_id", "start", to_units("clean").alias("units"), *keep_cols
    )
    start = F.col("start")
    end = F.col("start") + unit_count("units")
    overlapping_pages = F.sequence(
        F.shiftright(start - margin, PAGE_BITS),
        F.shiftright(end + margin - 1, PAGE_BITS),
    )

    page_start, page_end = _page_bounds()
    part_start = F.greatest(start, page_start - margin)
    part_end = F.least(end, page_end + margin)
    part = F.struct(
        start,
        end.alias("end"),
        slice_units("units", part_start - start, part_end - part_start).alias("units"),
        *keep_cols,
    )
    return records.withColumn("page", F.explode(overlapping_pages)).select(
        "shard_id", "page", part.alias("part")
    )


def _assemble_passages(
    page_parts: DataFrame, margin: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Concatenate and pad each page's parts, which start at its ``origin``, then slice out the passages."""
    page_start, page_end = _page_bounds()
    concatenated = F.aggregate(
        "parts.units", F.lit(b""), lambda acc, units: F.concat(acc, units)
    )
    origin = F.greatest(F.col("parts")[0]["start"], page_start - margin)
    parts = (
        page_parts.groupBy("shard_id", "page")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .withColumns({"page_units": pad_units(concatenated, margin), "origin": origin})
        .select("shard_id", "page", "page_units", "origin", F.inline("parts"))
    )
    passage_start = F.greatest("start", page_start)
    size = F.least("end", page_end) - passage_start
    # A record that overlaps only a page's margins produces no passage for that page.
    return parts.filter(size > 0).select(
        "shard_id",
        *keep_cols,
        passage_start.alias("start"),
        (passage_start - F.col("start")).cast("int").alias("offset"),
        size.cast("int").alias("size"),
        slice_units(
            "page_units", passage_start - F.col("origin"), size + 2 * margin
        ).alias("units"),
    )
