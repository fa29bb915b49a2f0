"""Byte-level BPE as a monoid: the tokens of two texts can be joined into the tokens of their concatenation.

Joining re-encodes a window around the join point, expanding it until neither end can have been
affected. That is guaranteed at two kinds of boundary:

* a *stable boundary*, where the split pattern ends a match regardless of the surrounding text;
* a boundary well inside one match, if re-encoding preserves the window's outermost token. A token
  sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
  (Berglund and van der Merwe, 2023), and the pair across the boundary is then unchanged.
"""

import base64
import functools
import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken

from lexmine.llm.arrays import as_bytes

# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER, _NUMBER, _BLANK, _SIGN, _UNKNOWN = range(5)
# Contractions have up to three characters, so a boundary with three of one class on both sides is inside a match.
_CONTEXT_SIZE = 3
_MAX_CHARACTER_BYTES = 4


class TokenMonoid:
    """Encodes, joins and decodes token sequences for one vocabulary.

    Args:
        rank_file: The contents of a ``.tiktoken`` file. All tokens must arise from merges, as in trained vocabularies.
        leaf_size: The number of characters or ids at which recursive splitting stops.
    """

    def __init__(self, rank_file: bytes, leaf_size: int) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._leaf_size = leaf_size
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._table = pa.array(self._bytes, pa.large_binary())
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encode_directly = encoding.encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Encode a text by recursively encoding its halves and joining their tokens."""
        if len(text) <= self._leaf_size:
            return self._encode_directly(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids by recursively decoding each half and concatenating the bytes. Unknown ids are skipped."""
        if len(ids) <= self._leaf_size:
            return as_bytes(self._table.take(ids[ids < len(self._table)]))[0].tobytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine the tokens of two texts into the tokens of their concatenation."""
        radius = 1
        while left and right:
            start, start_is_stable = self._safe_cut(
                left, max(len(left) - radius, 0), -1
            )
            end, end_is_stable = self._safe_cut(right, min(radius, len(right)), 1)
            window = self._encode_directly(
                self._spell(left[start:] + right[:end]).decode()
            )
            if (start_is_stable or window[0] == left[start]) and (
                end_is_stable or window[-1] == right[end - 1]
            ):
                return left[:start] + window + right[end:]
            radius = 2 * max(len(left) - start, end)
        return left or right

    def _safe_cut(self, ids: list[int], pos: int, step: int) -> tuple[int, bool]:
        """Return the nearest valid window boundary in the direction of ``step``, and whether it is stable."""
        while 0 < pos < len(ids):
            if self._bytes[ids[pos]][0] & 0xC0 != 0x80:
                span = _CONTEXT_SIZE * _MAX_CHARACTER_BYTES
                before = self._spell(ids[max(pos - span, 0) : pos]).decode(
                    errors="ignore"
                )[-_CONTEXT_SIZE:]
                after = self._spell(ids[pos : pos + span]).decode(errors="ignore")[
                    :_CONTEXT_SIZE
                ]
                if _is_stable_boundary(before[-1], after[0]):
                    return pos, True
                classes = set(map(_classify_character, before + after))
                if (
                    len(before + after) == 2 * _CONTEXT_SIZE
                    and len(classes) == 1
                    and _UNKNOWN not in classes
                ):
                    return pos, False
            pos += step
        return pos, True

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def token_monoid(rank_file: bytes, leaf_size: int) -> TokenMonoid:
    """Return the ``TokenMonoid`` for a vocabulary, cached per process."""
    return TokenMonoid(rank_file, leaf_size)


def _is_stable_boundary(before: str, after: str) -> bool:
    """Check for a class change, which ends a match unless whitespace or an apostrophe may start the next one."""
    classes = _classify_character(before), _classify_character(after)
    if classes[0] in (classes[1], _BLANK) or _UNKNOWN in classes:
        return False
    return (before, classes[1]) != ("'", _LETTER)


@functools.lru_cache(maxsize=1 << 16)
def _classify_character(character: str) -> int:
    """Return a character's split-pattern class. Unassigned code points are unknown: Unicode may assign them later."""
    category = unicodedata.category(character)
    if category == "Cn":
        return _UNKNOWN
    if character in "\t\n\v\f\r\x85":
        return _BLANK
    return {"L": _LETTER, "N": _NUMBER, "Z": _BLANK}.get(category[0], _SIGN)
