"""Convert Arrow batches of cleaned texts to NumPy arrays of bounded size."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmine.functions.text import BOUNDARY_MARKER

CHARACTERS_PER_BATCH = 1 << 17


def get_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHARACTERS_PER_BATCH`` characters. Spark batches by row count, not text length."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    slice_starts = (
        np.flatnonzero(np.diff((lengths.cumsum() - lengths) // CHARACTERS_PER_BATCH))
        + 1
    )
    return itertools.starmap(
        slice, itertools.pairwise([0, *slice_starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``get_text_slices`` to its ``clean`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in get_text_slices(batch["clean"])
    )


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-16 code units, with a boundary marker after each text, and each text's offset."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    return (
        np.frombuffer(
            BOUNDARY_MARKER.join([*texts.to_pylist(), ""]).encode("utf-16-le"), "<u2"
        ),
        lengths.cumsum() - lengths,
    )
