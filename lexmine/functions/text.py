"""Column expressions for text cleaning, normalization and script detection."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in words: ASCII digits, ASCII letters and the common Han block.
# Java matches the named class several times faster than the equivalent three explicit ranges.
WORD_CHARACTERS = r"\x{4E00}-\x{9FA5}\p{Alnum}"

# Marks a text boundary. Cleaning removes this character, so it never collides with content.
BOUNDARY_MARKER = "\0"

_HALF_WIDTH_CHARS = string.digits + string.ascii_letters
_FULL_WIDTH_CHARS = "".join(
    chr(ord(character) + 0xFEE0) for character in _HALF_WIDTH_CHARS
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def clean(text: Column | str) -> Column:
    """Remove all non-word characters."""
    return F.regexp_replace(null_to_empty(text), f"[^{WORD_CHARACTERS}]+", "")


def phrases(text: Column | str) -> Column:
    """Extract the contiguous runs of word characters."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def clean_keeping_wide(text: Column | str) -> Column:
    """Like ``clean``, but keep full-width letters and digits too."""
    return F.regexp_replace(
        null_to_empty(text), f"[^{WORD_CHARACTERS}０-９Ａ-Ｚａ-ｚ]+", ""
    )


def normalize_case_and_width(text: Column | str) -> Column:
    """Map full- and half-width letters and digits to lower-case ASCII, preserving character positions."""
    return F.translate(
        text, _FULL_WIDTH_CHARS + _HALF_WIDTH_CHARS, _HALF_WIDTH_CHARS.lower() * 2
    )


def is_clean(text: Column | str) -> Column:
    """Return whether the text contains only word characters, or null for null input."""
    return ~F.rlike(text, F.lit(f"[^{WORD_CHARACTERS}]"))


def script(word: Column | str) -> Column:
    """Classify the script of a cleaned string as ``han``, ``digits``, ``ascii`` or ``mixed``."""
    num_chars = F.length(word)
    num_bytes = F.octet_length(word)
    return (
        F.when(num_bytes == 3 * num_chars, "han")
        .when(num_bytes > num_chars, "mixed")
        .when(F.rlike(word, F.lit("[^0-9]")), "ascii")
        .otherwise("digits")
    )


def raw_size_bytes(text: Column | str) -> Column:
    """Return the size in bytes of a record written as a line of text, including the newline."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1
