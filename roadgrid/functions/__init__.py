"""Column-expression helpers shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""

from roadgrid.functions.fields import (
    NUMBER_PATTERN,
    cut_lane,
    decode_utf8,
    field,
    number,
    split_fields,
    strip_blanks,
)
from roadgrid.functions.clock import epoch_millis, parse_calendar_utc, utc_text
from roadgrid.functions.rounding import round_half_even_2
from roadgrid.functions.render import jvm_number_text, two_place_text

__all__ = [
    "NUMBER_PATTERN",
    "cut_lane",
    "decode_utf8",
    "epoch_millis",
    "field",
    "jvm_number_text",
    "number",
    "parse_calendar_utc",
    "round_half_even_2",
    "split_fields",
    "strip_blanks",
    "two_place_text",
    "utc_text",
]
