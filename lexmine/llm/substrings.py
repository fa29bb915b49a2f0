"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Shuffling every window would move several times the corpus size. Instead, recompression assigns
identical windows the same high-level symbol as their anchor. An *anchor run* (the ``stretch``
column) is a run of about ten consecutive windows with the same anchor. Only anchor runs are
shuffled, and most are classified as a whole:

* if a run occurs more than once, all of its windows are duplicates;
* if no other run has the same anchor, all of its windows are unique;
* individual windows are compared only where different runs share an anchor, at the edges of duplicate spans.

Every step only tests what occurs exactly *once*, which allows map-side aggregation, so even a
passage in a third of all documents adds just one shuffle row per task. Word sequences are compared
by two 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.llm.arrays import (
    Batches,
    mark_run_starts,
    coverage_mask,
    from_bytes,
    map_batches,
    sizes_to_offsets,
    pieces,
    concat_ranges,
    slice_by_bytes,
    sums,
)
from lexmine.llm.recompression import find_anchors
from lexmine.llm.rows import field, wrap_with_row_key, shuffle_join_lookup, unwrap_rows
from lexmine.llm.words import Words
from lexmine.session import materialize

_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first: long, size: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs elsewhere, in any document.

    All occurrences are removed, each word with its trailing whitespace; the rest of the text is
    unchanged. Returns every row with its remaining text, ``n_words`` (before removal), ``n_removed``
    and the ``removed`` spans, each given by its 0-based ``first`` word index and its ``size``.

    Null and empty texts, and those shorter than a window, are unchanged; long texts are not
    truncated. Null and duplicate ids get no special treatment, so a duplicated row loses all its
    windows. Output columns overwrite existing columns of the same name, and all others are
    preserved. Empty input produces empty output.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    rows = wrap_with_row_key(docs, id_col)
    unique_runs = _find_unique_windows(
        rows.select("key", field(text_col).alias("text")), width
    )
    runs_by_text = (
        unique_runs.repartition("key")
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "size")).alias("unique"))
    )
    deduped = rows.join(runs_by_text, "key", "left")
    deduped = deduped.select(
        "row", _cut(field(text_col), F.col("unique"), width).alias("cut")
    )
    stats = {name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed")}
    return unwrap_rows(
        deduped,
        {text_col: F.when(field(text_col).isNotNull(), F.col("cut.text")), **stats},
    )


def _find_unique_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return runs of windows that occur exactly once, as text ``key``, ``first`` window and run ``size``."""
    schema = "anchor long, stretch long, key long, first int, size int"
    grouped_runs = map_batches(
        texts, partial(_extract_anchor_runs, width=width), schema
    ).groupBy("anchor", "stretch", "size")
    location_aggs = F.min("key").alias("key"), F.min_by("first", "key").alias("first")
    distinct_runs = materialize(
        grouped_runs.agg(F.count("*").alias("copies"), *location_aggs).drop("stretch")
    )
    shared_anchors = (
        distinct_runs.groupBy("anchor")
        .count()
        .filter("count > 1")
        .selectExpr("anchor", "anchor AS shared")
    )
    flagged_runs = materialize(
        shuffle_join_lookup(shared_anchors)
        .join(distinct_runs, ["anchor"], "left")
        .drop("anchor")
    )
    unique_runs = flagged_runs.filter("shared IS NULL AND copies = 1").select(
        "key", "first", "size"
    )

    ambiguous_runs = (
        flagged_runs.filter("shared IS NOT NULL")
        .withColumnRenamed("shared", "anchor")
        .groupBy("key")
    )
    ambiguous_runs = ambiguous_runs.agg(
        F.collect_list(F.struct("first", "size", "anchor", "copies")).alias("runs")
    )
    schema = "anchor long, window long, copies long, key long, first int"
    windows = map_batches(
        texts.join(ambiguous_runs, "key"),
        partial(_explode_windows, width=width),
        schema,
    )
    window_counts = windows.groupBy("anchor", "window").agg(
        F.sum("copies").alias("copies"),
        F.min("key").alias("key"),
        F.min("first").alias("first"),
    )
    return unique_runs.unionByName(
        materialize(
            window_counts.filter("copies = 1").selectExpr("key", "first", "1 AS size")
        )
    )


def _extract_anchor_runs(batches: Batches, width: int) -> Batches:
    for batch in pieces(batches):
        words = Words(batch["text"])
        windows = words.windows(width)
        symbols, context_starts, context_ends = find_anchors(words, windows, width)
        run_starts = np.flatnonzero(
            mark_run_starts(context_starts) | mark_run_starts(context_ends)
        )
        first_words = windows[run_starts]
        sizes = np.diff(run_starts, append=len(windows))
        text_idx = np.searchsorted(words.offsets, first_words, side="right") - 1
        # Combine each symbol with the context that determined it, so common phrases do not become shared anchors.
        anchors = symbols[run_starts] + words.fingerprints(
            context_starts[run_starts], context_ends[run_starts]
        )
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "stretch": words.fingerprints(
                    first_words, first_words + sizes + width - 1
                ).view(np.int64),
                "key": batch["key"].take(text_idx),
                "first": (first_words - words.offsets[text_idx]).astype(np.int32),
                "size": sizes.astype(np.int32),
            }
        )


def _explode_windows(batches: Batches, width: int) -> Batches:
    for batch in pieces(batches):
        words = Words(batch["text"])
        text_idx, first_words, sizes = _flatten_runs(batch["runs"], words)
        windows = concat_ranges(first_words, sizes)
        run_idx = np.repeat(np.arange(len(sizes)), sizes)
        runs = batch["runs"].flatten()
        yield pa.record_batch(
            {
                "anchor": runs.field("anchor").take(run_idx),
                "window": words.fingerprints(windows, windows + width).view(np.int64),
                "copies": runs.field("copies").take(run_idx),
                "key": batch["key"].take(text_idx[run_idx]),
                "first": (windows - words.offsets[text_idx[run_idx]]).astype(np.int32),
            }
        )


def _flatten_runs(
    runs_by_text: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text runs into arrays of text index, first word index in ``words``, and run size."""
    text_idx = np.repeat(
        np.arange(len(runs_by_text)),
        runs_by_text.value_lengths().fill_null(0).to_numpy(),
    )
    runs = runs_by_text.flatten()
    return (
        text_idx,
        words.offsets[text_idx] + runs.field("first").to_numpy(),
        runs.field("size").to_numpy(),
    )


def _cut(text: Column, unique_runs: Column, width: int) -> Column:
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(Words(texts[chunk]), runs[chunk], width)
                for chunk in slice_by_bytes(texts)
            ]
        )

    # Marked nondeterministic so that a filter on the result does not evaluate the UDF twice.
    return F.arrow_udf(remove_spans, _DEDUPED_TEXT_SCHEMA).asNondeterministic()(
        text, unique_runs
    )


def _remove_duplicate_spans(
    words: Words, unique_runs: pa.Array, width: int
) -> pa.StructArray:
    _, first_words, sizes = _flatten_runs(unique_runs, words)
    windows = words.windows(width)
    removed_idx = np.flatnonzero(
        coverage_mask(
            windows[~coverage_mask(first_words, sizes, len(words))[windows]],
            width,
            len(words),
        )
    )

    text_idx = np.searchsorted(words.offsets, removed_idx, side="right") - 1
    run_starts = np.flatnonzero(
        mark_run_starts(removed_idx - np.arange(len(removed_idx)))
        | mark_run_starts(text_idx)
    )
    text_idx = text_idx[run_starts]
    first_words = removed_idx[run_starts]
    sizes = np.diff(run_starts, append=len(removed_idx))
    span_offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    spans = pa.StructArray.from_arrays(
        [first_words - words.offsets[text_idx], sizes], ["first", "size"]
    )

    byte_starts = words.start[first_words]
    byte_ends = np.minimum(
        np.append(words.start, len(words.data))[first_words + sizes],
        words.byte_offsets[text_idx + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    columns = {
        "text": from_bytes(
            retained_bytes,
            words.byte_offsets
            - sizes_to_offsets(sums(byte_ends - byte_starts, span_offsets)),
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": sums(sizes, span_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return pa.record_batch(columns).to_struct_array()
