"""Result rows as text: window bounds, topic payloads and console lines.

All are projections over typed result tables, so they run in the same
stage as the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.clock import epoch_millis, utc_text
from roadgrid.functions.render import jvm_number_text, two_place_text
from roadgrid.operators.metrics import MEAN_COLUMNS


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def window_bounds_text(df: DataFrame) -> DataFrame:
    """Replace ``window_start``/``window_end`` by 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return df.withColumns({"window_start": utc_text("window_start"), "window_end": utc_text("window_end")})


def window_bounds_ms(df: DataFrame) -> DataFrame:
    """Replace ``window_start``/``window_end`` by epoch milliseconds."""
    return df.withColumns({"window_start": epoch_millis("window_start"), "window_end": epoch_millis("window_end")})


def emission_result_value(df: DataFrame) -> Column:
    """zone;start;end;CO;CO2;HC;NOx;PMx, a null mean written as an empty field."""
    return F.concat_ws(
        ";",
        _text("zone"),
        utc_text("window_start"),
        utc_text("window_end"),
        *[jvm_number_text(F.col(m)) for m in MEAN_COLUMNS],
    )


def count_result_value(df: DataFrame) -> Column:
    """zone;start;end;lane;count; with a trailing separator."""
    return F.concat_ws(
        ";", _text("zone"), utc_text("window_start"), utc_text("window_end"), _text("lane"), _text("count"), F.lit("")
    )


def emission_console_line(df: DataFrame) -> Column:
    """'Zone: Z, Window Start: S, Window End: E, Avg CO: a, ...'."""
    return F.format_string(
        "Zone: %s, Window Start: %s, Window End: %s, Avg CO: %s, Avg CO2: %s, Avg HC: %s, Avg NOx: %s, Avg PMx: %s",
        _text("zone"),
        utc_text("window_start"),
        utc_text("window_end"),
        *[jvm_number_text(F.col(m)) for m in MEAN_COLUMNS],
    )


def count_console_line(df: DataFrame) -> Column:
    """'Zone: Z, Window Start: S, Window End: E, Lane: L, Count: N'."""
    return F.format_string(
        "Zone: %s, Window Start: %s, Window End: %s, Lane: %s, Count: %s",
        _text("zone"),
        utc_text("window_start"),
        utc_text("window_end"),
        _text("lane"),
        _text("count"),
    )


def emission_framed_line(df: DataFrame) -> Column:
    """'|Zone: Z;\\tWindowStart: S;\\tWindowEnd: E;\\tCO: a;...|' over rounded means and ms bounds."""
    return F.format_string(
        "|Zone: %s;\tWindowStart: %s;\tWindowEnd: %s;\tCO: %s;\tCO2: %s;\tHC: %s;\tNOx: %s;\tPMx: %s|",
        _text("zone"),
        _text("window_start"),
        _text("window_end"),
        *[F.coalesce(two_place_text(F.col(m)), F.lit("")) for m in MEAN_COLUMNS],
    )


def count_framed_line(df: DataFrame) -> Column:
    """'|Zone: Z;\\tWindowStart:S;\\tWindowEnd: E;\\tLane: L;\\tCount: N|' (no space after 'WindowStart:')."""
    return F.format_string(
        "|Zone: %s;\tWindowStart:%s;\tWindowEnd: %s;\tLane: %s;\tCount: %s|",
        _text("zone"),
        _text("window_start"),
        _text("window_end"),
        _text("lane"),
        _text("count"),
    )
