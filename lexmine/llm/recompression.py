"""Recompression (Jez, 2015): iteratively replace runs and pairs of symbols with new symbols.

Whether two adjacent symbols merge depends only on their ids, and a new symbol's id is a hash of what
it replaces. Ids are therefore globally consistent without shuffling a dictionary at every level, and
identical passages get the same parse at any position, except near their boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lexmine.llm.arrays import GOLDEN_RATIO_64, mark_run_starts, mix_hash64
from lexmine.llm.words import Words

_OUT_OF_BOUNDS = 1 << 40
_INDEX_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ParseLevel:
    """One level of the parse of a word sequence into symbols.

    Attributes:
        names: Symbol ids.
        low: For each symbol boundary, including both ends, the index of the first word it depends on.
        high: Exclusive end of that word range. Any text containing those words has the same boundary.
    """

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merge_runs(self) -> ParseLevel:
        """Replace each run of a repeated symbol with a hash of the symbol and run length."""
        starts = np.flatnonzero(mark_run_starts(self.names))
        symbols = self.names[starts]
        run_lengths = np.diff(starts, append=len(self.names))
        runs = np.flatnonzero(run_lengths > 1)
        symbols[runs] = mix_hash64(symbols[runs] + run_lengths[runs].astype(np.uint64))
        return self._coarsened(starts, symbols)

    def merge_pairs(self, step: int) -> ParseLevel:
        """Partition symbols into left and right sets by bit ``step`` of their id and merge adjacent left-right pairs."""
        is_left = (self.names >> np.uint64(step) & np.uint64(1)).astype(bool)
        is_pair_end = np.zeros(len(is_left) + 1, bool)
        is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
        starts = np.flatnonzero(~is_pair_end[:-1])
        symbols = self.names[starts]
        pairs = np.flatnonzero(is_pair_end[starts + 1])
        symbols[pairs] = mix_hash64(
            symbols[pairs] * GOLDEN_RATIO_64 + self.names[starts[pairs] + 1]
        )
        return self._coarsened(starts, symbols)

    def _coarsened(self, starts: np.ndarray, symbols: np.ndarray) -> ParseLevel:
        """Build the merged level. Each remaining boundary depends on both adjacent symbols, and so on their boundaries."""
        boundaries = np.append(starts, len(self.names))
        return ParseLevel(
            symbols,
            np.append(-_OUT_OF_BOUNDS, self.low)[boundaries],
            np.append(self.high, _OUT_OF_BOUNDS)[boundaries + 1],
        )


def build_parse_levels(symbols: np.ndarray, n_steps: int) -> list[ParseLevel]:
    """Return the word-level parse, followed by the parse after each round of merging runs and then pairs."""
    positions = np.arange(len(symbols) + 1)
    levels = [ParseLevel(symbols, positions, positions)]
    for step in range(n_steps):
        levels.append(levels[-1].merge_runs().merge_pairs(step))
    return levels


def depth_for_width(width: int) -> int:
    """Return the level whose symbols depend on about half a window, so they are selective but fit in many windows.

    Symbols grow by a third per level, so a level-k symbol depends on about ``13 * (4/3)**k - 12`` words.
    """
    return max(1, round(math.log((width / 2 + 12) / 13, 4 / 3)))


def find_anchors(
    words: Words, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's *anchor*: a symbol id and the range of words that the symbol depends on.

    A symbol is interior to a window if all words that it depends on are in the window. The anchor
    is the highest-level interior symbol, with ties broken by smallest id and then by position.
    Identical windows have the same interior symbols, and therefore the same anchor at the same offset.
    """
    anchors = np.empty(len(windows), np.uint64)
    low = np.empty_like(windows)
    high = np.empty_like(windows)
    pending = np.arange(len(windows))
    for level in reversed(build_parse_levels(words.names, depth_for_width(width))):
        if not len(pending):
            break
        starts = np.searchsorted(level.low[:-1], windows[pending])
        stops = np.searchsorted(level.high[1:], windows[pending] + width, side="right")
        has_interior = starts < stops
        chosen = _range_argmin(level.names, starts[has_interior], stops[has_interior])
        anchored = pending[has_interior]
        pending = pending[~has_interior]
        anchors[anchored], low[anchored], high[anchored] = (
            level.names[chosen],
            level.low[chosen],
            level.high[chosen + 1],
        )
    return anchors, low, high


def _range_argmin(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each range's argmin by the ids' upper 32 bits. Consecutive ranges often repeat and are computed once."""
    packed_keys = np.append(
        symbols & ~_INDEX_MASK | np.arange(len(symbols), dtype=np.uint64), np.uint64(0)
    )
    is_new_range = mark_run_starts(starts) | mark_run_starts(stops)
    minima = np.minimum.reduceat(
        packed_keys,
        np.column_stack([starts[is_new_range], stops[is_new_range]]).ravel(),
    )[::2]
    return (minima & _INDEX_MASK).astype(np.int64)[np.cumsum(is_new_range) - 1]
