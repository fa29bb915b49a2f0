"""Trie-based matching of a broadcast lexicon against a batch of cleaned texts."""

import numpy as np
import pandas as pd
import pyarrow as pa

from lexmine.functions.batches import encode_texts
from lexmine.functions.text import BOUNDARY_MARKER


class Trie:
    """A lexicon trie with one hash index of edges per depth. Edges are keyed by parent node and character.

    Args:
        words: Distinct cleaned words.
        payload_columns: Per-word columns to include in each match.
    """

    def __init__(self, words: pa.Array, payload_columns: dict[str, pa.Array]) -> None:
        self._details, self._depths = payload_columns, []
        codes, positions = encode_texts(words)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        while len(word_ids):
            edges, nodes = np.unique(
                nodes << 16 | codes[positions], return_inverse=True
            )
            has_next = codes[positions + 1] != ord(BOUNDARY_MARKER)
            terminal_word_ids = np.full(len(edges), -1)
            terminal_word_ids[nodes[~has_next]] = word_ids[~has_next]
            self._depths.append((pd.Index(edges), terminal_word_ids))
            word_ids = word_ids[has_next]
            nodes = nodes[has_next]
            positions = positions[has_next] + 1

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the ``offset``, ``size`` and payload of all matches in each text, vectorized over start positions."""
        codes, text_starts = encode_texts(texts)
        starts = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int64)
        hits = [np.zeros((3, 0), np.int64)]
        for depth, (edges, terminal_word_ids) in enumerate(self._depths):
            nodes = edges.get_indexer(nodes << 16 | codes[starts + depth])
            active_idx = np.flatnonzero(nodes >= 0)
            starts = starts[active_idx]
            nodes = nodes[active_idx]
            word_ids = terminal_word_ids[nodes]
            terminal_idx = np.flatnonzero(word_ids >= 0)
            hits.append(
                np.stack(
                    [
                        starts[terminal_idx],
                        np.full_like(terminal_idx, depth + 1),
                        word_ids[terminal_idx],
                    ]
                )
            )

        hits = np.hstack(hits)
        starts, sizes, word_ids = hits[:, np.argsort(hits[0], kind="stable")]
        list_offsets = np.append(np.searchsorted(starts, text_starts), len(starts))
        offsets = starts - np.repeat(text_starts, np.diff(list_offsets))
        payload_columns = {
            name: column.take(word_ids) for name, column in self._details.items()
        }
        match_batch = pa.record_batch(
            {
                "offset": offsets.astype(np.int32),
                "size": sizes.astype(np.int32),
                **payload_columns,
            }
        )
        return pa.ListArray.from_arrays(list_offsets, match_batch.to_struct_array())
