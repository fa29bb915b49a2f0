"""Frequency-rank encoding: likely characters get small codes, which compress well even in short blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Alphabet:
    """All UTF-16 code units ranked by descending frequency. Also encodes characters absent from the sample.

    Attributes:
        units: Lookup table from rank to code unit.
        ranks: Lookup table from code unit to rank.
        followers: The most frequent successor of each rank.
    """

    units: np.ndarray
    ranks: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> Alphabet:
        """Fit an alphabet to a sample whose rows are sequences of code units."""
        units = np.argsort(
            -np.bincount(sample.ravel(), minlength=1 << 16), kind="stable"
        ).astype(np.uint16)
        ranks = np.argsort(units, kind="stable").astype(np.uint16)
        followers = np.zeros_like(units)
        sample_ranks = ranks[sample].astype(np.int64)
        bigrams, counts = np.unique(
            sample_ranks[:, :-1] << 16 | sample_ranks[:, 1:], return_counts=True
        )
        bigrams = bigrams[np.argsort(-counts, kind="stable")]
        prev_ranks, top_bigram_idx = np.unique(bigrams >> 16, return_index=True)
        followers[prev_ranks] = bigrams[top_bigram_idx] & 0xFFFF
        return cls(units, ranks, followers)

    def swap_expected(self, prev_ranks: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Swap 0 with the rank predicted to follow ``prev_ranks``. This operation is its own inverse."""
        expected = self.followers.take(prev_ranks)
        return ranks ^ expected * ((ranks == expected) | (ranks == 0))
