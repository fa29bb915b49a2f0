"""Column functions for cleaned text encoded as fixed-width binary.

Spark finds the n-th character of a string by scanning from its start, which makes slicing at
every position quadratic. Every word character is a single UTF-16 code unit, so in that encoding
slicing only needs byte offsets, and big-endian bytes sort in code point order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmine.functions.text import BOUNDARY_MARKER

ENCODING = "UTF-16BE"


def to_units(text: Column | str) -> Column:
    """Encode cleaned text as big-endian UTF-16 code units."""
    return F.encode(text, ENCODING)


def to_text(units: Column | str) -> Column:
    """Decode code units to a string and remove boundary markers."""
    return F.replace(F.decode(units, ENCODING), F.lit(BOUNDARY_MARKER))


def code_to_unit(code_point: Column) -> Column:
    """Convert a code point below 65,536 to a two-byte code unit."""
    return F.unhex(F.lpad(F.hex(code_point), 4, "0"))


def unit_count(units: Column | str) -> Column:
    """Return the number of characters in the encoded text."""
    return F.shiftright(F.length(units), 1)


def slice_units(
    units: Column | str, offset: Column | int, length: Column | int
) -> Column:
    """Return ``length`` code units starting at the zero-based ``offset``."""
    return F.substring(
        units, F.lit(offset * 2 + 1).cast("int"), F.lit(length * 2).cast("int")
    )


def pad_units(units: Column, margin: int) -> Column:
    """Pad each side with ``margin`` boundary markers."""
    padding = F.lit((BOUNDARY_MARKER * margin).encode(ENCODING))
    return F.concat(padding, units, padding)
