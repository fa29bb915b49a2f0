"""Word lattice algorithms for resolving overlapping matches within a record.

Resolving the matches found by ``Matcher`` requires a left-to-right scan. Column expressions cannot
do this in linear time, so it runs on Arrow batches. Each text's ``matches`` are an unordered array
of ``offset`` and ``size`` structs. Matches never cross record boundaries, so each batch is scanned
as one concatenated text.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def longest_match_tokens(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Tokenize each text by forward maximum matching, falling back to single characters."""
    lattice = _Lattice.of_characters(texts, matches)
    return lattice.pieces(_trace_path(lattice.longest_steps()))


def longest_match_words(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Like ``longest_match_tokens``, but drop single-character tokens."""
    lattice = _Lattice.of_characters(texts, matches)
    boundaries = _trace_path(lattice.longest_steps())
    return lattice.pieces(boundaries, keep=np.diff(boundaries) > 1)


def postings(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Return each text's postings, sorted by word: each distinct ``word`` and its ascending 1-based ``positions``."""
    flat_matches = matches.flatten()
    record_idx = np.repeat(np.arange(len(texts)), matches.value_lengths())
    words = flat_matches.field("word").dictionary_encode()
    offsets = flat_matches.field("offset").to_numpy()
    keys = (
        record_idx << 32
        | pc.rank(words.dictionary)
        .to_numpy()
        .astype(np.int64)[words.indices.to_numpy()]
    )
    order = np.lexsort([offsets, keys])
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    positions = pa.ListArray.from_arrays(
        np.append(run_starts, len(order)), offsets[order] + 1
    )
    entries = pa.StructArray.from_arrays(
        [flat_matches.field("word").take(order[run_starts]), positions],
        ["word", "positions"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(record_idx[run_starts], np.arange(len(texts) + 1)), entries
    )


def distinct_words(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Return the distinct matched words of each text, in sorted order."""
    posting_lists = postings(texts, matches)
    return pa.ListArray.from_arrays(
        posting_lists.offsets, posting_lists.values.field("word")
    )


def merge_matched_tokens(tokens: Column | str, matches: Column | str) -> Column:
    """Like ``longest_match_tokens``, but for matches that span tokens rather than characters."""

    def merge_tokens(token_lists: pa.Array, matches: pa.Array) -> pa.Array:
        lattice = _Lattice.of_tokens(token_lists, matches)
        return lattice.pieces(_trace_path(lattice.longest_steps()))

    return F.arrow_udf(merge_tokens, "array<string>")(tokens, matches)


def stretches(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Split each text at every position that no match crosses.

    Every segmentation into matches and single characters shares these boundaries, so the resulting
    spans can be processed independently.
    """
    lattice = _Lattice.of_characters(texts, matches)
    return lattice.pieces(_find_forced_boundaries(lattice.longest_steps()))


def find_unmatched_runs(text: Column | str, matches: Column | str) -> Column:
    """Return the maximal runs of characters not covered by any match."""

    def find_runs(texts: pa.Array, matches: pa.Array) -> pa.Array:
        lattice = _Lattice.of_characters(texts, matches)
        start_counts, end_counts = (
            np.bincount(positions, minlength=lattice.size + 1)
            for positions in (lattice.begin, lattice.end)
        )
        is_covered = np.cumsum(start_counts - end_counts) > 0
        boundaries = np.union1d(lattice.bounds, np.flatnonzero(np.diff(is_covered)) + 1)
        return lattice.pieces(boundaries, keep=~is_covered[boundaries[:-1]])

    return F.arrow_udf(find_runs, "array<string>")(text, matches)


def min_cost_segmentation(
    text: Column | str,
    matches: Column | str,
    character_costs: Mapping[str, float],
    default_cost: float,
) -> Column:
    """Return the ``tokens`` and total ``cost`` of the minimum-cost segmentation. Each match must have a ``cost``."""
    cost_by_code = np.full(1 << 16, default_cost)
    cost_by_code[[ord(character) for character in character_costs]] = list(
        character_costs.values()
    )

    def segment_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
        lattice = _Lattice.of_characters(texts, matches)
        longest_steps = lattice.longest_steps()
        costs = np.full((lattice.size, longest_steps.max(initial=1)), np.inf)
        costs[:, 0] = cost_by_code[
            np.frombuffer(_concat_bytes(texts).decode().encode("utf-16-le"), "<u2")
        ]
        costs[lattice.begin, lattice.end - lattice.begin - 1] = lattice.detail("cost")
        boundaries = _trace_path(
            _find_min_cost_steps(costs, _find_forced_boundaries(longest_steps))
        )
        record_idx = np.searchsorted(lattice.bounds, boundaries[:-1], side="right") - 1
        total_costs = np.bincount(
            record_idx, costs[boundaries[:-1], np.diff(boundaries) - 1], len(texts)
        ).astype(float)
        return pa.StructArray.from_arrays(
            [lattice.pieces(boundaries), total_costs], ["tokens", "cost"]
        )

    return F.arrow_udf(segment_texts, "tokens array<string>, cost double")(
        text, matches
    )


def compute_match_marginals(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Return the marginal probability of each match, weighting segmentations by ``exp(-total cost)``.

    Every single character must also be a match, and each match must have a ``cost``. Uses the
    forward-backward algorithm in log space to avoid underflow on long texts.
    """
    lattice = _Lattice.of_characters(texts, matches)
    begin = lattice.begin
    end = lattice.end
    scores = -lattice.detail("cost")
    record_idx = matches.value_parent_indices().to_numpy()
    record_begin = lattice.bounds[record_idx]
    record_end = lattice.bounds[record_idx + 1]

    def sum_path_weights(
        source: np.ndarray, target: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log total path weight at each position and each match's source, vectorized across records."""
        log_weights = np.full(lattice.size + 1, -np.inf)
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for level, match_idx in enumerate(
            np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        ):
            np.logaddexp.at(
                log_weights,
                target[match_idx],
                scores[match_idx] + (log_weights[source[match_idx]] if level else 0),
            )
        return log_weights, np.where(depth > 0, log_weights[source], 0)

    log_forward, log_alpha = sum_path_weights(begin, end, begin - record_begin)
    _, log_beta = sum_path_weights(end, begin, record_end - end)
    marginals = np.exp(log_alpha + scores + log_beta - log_forward[record_end])
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(matches.value_lengths()), marginals
    )


def token_spans(tokens: Column | str) -> Column:
    """Return the ``offset`` and ``size`` of each token within the concatenated tokens."""

    def compute_spans(token_lists: pa.Array) -> pa.Array:
        sizes = pc.utf8_length(token_lists.flatten())
        char_offsets = _lengths_to_offsets(sizes)
        list_offsets = _lengths_to_offsets(token_lists.value_lengths())
        offsets = char_offsets[:-1] - np.repeat(
            char_offsets[list_offsets[:-1]], token_lists.value_lengths()
        )
        spans = pa.StructArray.from_arrays(
            [pa.array(offsets, pa.int32()), sizes.cast(pa.int32())], ["offset", "size"]
        )
        return pa.ListArray.from_arrays(list_offsets, spans)

    return F.arrow_udf(compute_spans, "array<struct<offset: int, size: int>>")(tokens)


class _Lattice:
    """A batch of concatenated records, with matches stored as position ranges.

    Attributes:
        size: The number of positions (characters or tokens).
        bounds: The start position of each record, followed by the end of the last record.
        begin, end: The range of each match.
    """

    def __init__(
        self,
        utf8: bytes,
        byte_offsets: np.ndarray,
        lengths: pa.Array,
        matches: pa.Array,
    ) -> None:
        self._utf8 = utf8
        self._byte_offsets = byte_offsets
        self._matches = matches.flatten()
        self.size = len(byte_offsets) - 1
        self.bounds = _lengths_to_offsets(lengths)
        self.begin = np.repeat(self.bounds[:-1], matches.value_lengths()) + self.detail(
            "offset"
        )
        self.end = self.begin + self.detail("size")

    @classmethod
    def of_characters(cls, texts: pa.Array, matches: pa.Array) -> _Lattice:
        utf8 = _concat_bytes(texts)
        is_lead_byte = np.frombuffer(utf8, np.uint8) & 0b1100_0000 != 0b1000_0000
        return cls(
            utf8,
            np.append(np.flatnonzero(is_lead_byte), len(utf8)),
            pc.utf8_length(texts),
            matches,
        )

    @classmethod
    def of_tokens(cls, token_lists: pa.Array, matches: pa.Array) -> _Lattice:
        utf8 = _concat_bytes(pc.binary_join(token_lists, ""))
        return cls(
            utf8,
            _lengths_to_offsets(pc.binary_length(token_lists.flatten())),
            token_lists.value_lengths(),
            matches,
        )

    def detail(self, name: str) -> np.ndarray:
        """Return the named field of every match."""
        return self._matches.field(name).to_numpy()

    def longest_steps(self) -> np.ndarray:
        """Return the length of the longest match starting at each position, or 1 if there is none."""
        steps = np.ones(self.size, dtype=np.int64)
        np.maximum.at(steps, self.begin, self.end - self.begin)
        return steps

    def pieces(
        self, boundaries: np.ndarray, keep: np.ndarray | None = None
    ) -> pa.Array:
        """Return each record's substrings between consecutive boundaries, optionally filtered by the ``keep`` mask."""
        offsets = pa.py_buffer(self._byte_offsets[boundaries].astype(np.int32))
        substrings = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(self._utf8)
        )
        starts = boundaries[:-1]
        if keep is not None:
            substrings = substrings.filter(keep)
            starts = starts[keep]
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds), substrings
        )


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths.to_numpy()))


def _concat_bytes(texts: pa.Array) -> bytes:
    return b"".join(texts.cast(pa.binary()).to_pylist())


def _find_forced_boundaries(steps: np.ndarray) -> np.ndarray:
    """Return the positions that no step crosses, including both ends."""
    positions = np.arange(len(steps))
    max_ends = np.maximum.accumulate(positions + steps)
    return np.append(0, max_ends[max_ends == positions + 1])


def _find_min_cost_steps(costs: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the first step of the minimum-cost path from each position to the next forced boundary.

    Uses dynamic programming vectorized across the spans between boundaries, working back from their ends.

    Args:
        costs: For each position, the cost of a step of length 1, 2 and so on.
    """
    step_sizes = np.arange(1, costs.shape[1] + 1)
    steps = np.ones(len(costs), np.int64)
    suffix_costs = np.zeros(len(costs) + len(step_sizes))
    span_starts = boundaries[:-1]
    positions = boundaries[1:] - 1
    while len(positions):
        path_costs = costs[positions] + suffix_costs[positions[:, None] + step_sizes]
        steps[positions], is_interior = (
            path_costs.argmin(axis=1) + 1,
            positions > span_starts,
        )
        # Leave the suffix cost at 0 at the start of a span, because the previous span ends there.
        suffix_costs[positions[is_interior]] = path_costs[is_interior].min(axis=1)
        span_starts = span_starts[is_interior]
        positions = positions[is_interior] - 1
    return steps


def _trace_path(steps: np.ndarray) -> np.ndarray:
    """Return the positions visited by following ``steps`` from position 0, including the end.

    Uses pointer jumping from all forced boundaries at once, doubling the steps per jump on each pass.
    """
    jumps = np.append(np.arange(len(steps)) + steps, len(steps))
    visited = np.zeros(len(steps) + 1, bool)
    frontier = _find_forced_boundaries(steps)
    while not visited[frontier].all():
        visited[frontier] = True
        frontier, jumps = jumps[visited], jumps[jumps]
    return np.flatnonzero(visited)
