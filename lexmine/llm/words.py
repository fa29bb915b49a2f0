"""Vectorised word splitting and hashing for a batch of texts, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from lexmine.llm.arrays import GOLDEN_RATIO_64, as_bytes, concat_ranges, mix_hash64

# Regular expressions that match word separators and words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: Concatenated UTF-8 bytes of the texts.
        solid: Boolean mask of the non-whitespace bytes in ``data``.
        byte_offsets: Text boundaries, as byte offsets into ``data``.
        start: Start offset of each word in ``data``.
        end: Exclusive end offset of each word in ``data``.
        offsets: Text boundaries, as word indices.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = as_bytes(texts)
        self.solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = ~(self.solid[1:] & self.solid[:-1])
        is_boundary[self.byte_offsets] = True
        self.start = np.flatnonzero(self.solid & is_boundary[:-1])
        self.end = np.flatnonzero(self.solid & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.start, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def names(self) -> np.ndarray:
        """The 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.end - self.start
        hashes = mix_hash64(
            sizes.astype(np.uint64) * GOLDEN_RATIO_64
            ^ uint64_view[self.start] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        pending_idx = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_idx] - offset
            next_blocks = (
                uint64_view[self.start[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix_hash64(hashes[pending_idx] ^ next_blocks)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.start[word_idx] : self.end[word_idx]]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range in constant time. It depends only on the range's words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.names * np.full(len(self), GOLDEN_RATIO_64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self) + 1, _GOLDEN_RATIO_INVERSE).cumprod()
