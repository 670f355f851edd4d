"""Splitting delimited lines and typing their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# A number is an optional sign, digits with an optional point (or a point and
# digits), and an optional exponent. Anything else is not a number: empty
# text, "n/a", "-", "NULL", "1,5e2", "NaN", "Infinity", padded text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters removed from both ends of a line before it is sent or checked:
# space, tab, line feed, carriage return, vertical tab, form feed.
BLANKS = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary record value as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def split_fields(line: Column | str) -> Column:
    """Split on ';' with no quoting, keeping empty fields, trailing ones too."""
    return F.split(_col(line), SEPARATOR, -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is too short."""
    return F.get(fields, index)


def number(text: Column) -> Column:
    """Strictly typed double: null unless the whole text is a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def cut_lane(text: Column) -> Column:
    """Road id of a lane id: the text before the first '#', or all of it."""
    return F.substring_index(text, "#", 1)


def strip_blanks(text: Column | str) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.btrim(_col(text), F.lit(BLANKS))
