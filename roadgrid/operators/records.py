"""Typing emission (EMS) and position (FCD) lines by fixed field positions.

Layouts (zero-based, ';'-separated, no quoting):

* EMS, 20 fields (some writers add a 21st): 0 time, 1 CO, 2 CO2, 3 HC,
  4 NOx, 5 PMx, ..., 18 x, 19 y.
* FCD, 10 fields: 0 time, 1 angle, 2 vehicle id, 3 lane, ..., 8 x, 9 y.

Parsing never drops a row: unusable fields become null and ``n_fields``
records how many fields the line had, so callers decide what to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgrid.functions.clock import parse_calendar_utc
from roadgrid.functions.fields import cut_lane, decode_utf8, field, number, split_fields

EMS_FIELD_COUNT = 20
FCD_FIELD_COUNT = 10

# Pollutant columns of an EMS line, in field order 1 to 5.
POLLUTANTS = ("CO", "CO2", "HC", "NOx", "PMx")
EMS_VEHICLE, EMS_LANE, EMS_SPEED, EMS_TYPE, EMS_X, EMS_Y = 10, 11, 15, 16, 18, 19
FCD_VEHICLE, FCD_LANE, FCD_SPEED, FCD_TYPE, FCD_X, FCD_Y = 2, 3, 6, 7, 8, 9

TIME_FORMATS = ("calendar", "elapsed_ms")
RECORD_KEY = ["msg_partition", "msg_offset"]


def record_lines(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Record key, any ``keep`` columns and the decoded ``line`` of each message."""
    return messages.select(*RECORD_KEY, *keep, decode_utf8("msg_value").alias("line"))


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_records(df: DataFrame, key: list[str] = RECORD_KEY) -> DataFrame:
    """One row per ``key`` (by default one per landed record).

    Rows that share a key are one record landed twice and are identical,
    so any survivor is exact. Text and binary columns, which follow from
    the key, are grouped on together with it, and fixed-width columns are
    carried with ``first``: that keeps the whole step a hash aggregate (a
    ``first`` over text would force a sort-based one). Copies are merged
    map-side before the shuffle, so even a record copied many times costs
    one row per task after the combine. Filters on the carried columns stay
    above the aggregate instead of being re-evaluated inside the parse.
    """
    rest = [f for f in df.schema.fields if f.name not in key]
    grouped = [f.name for f in rest if not isinstance(f.dataType, _FIXED_WIDTH)]
    carried = [f.name for f in rest if isinstance(f.dataType, _FIXED_WIDTH)]
    if not grouped:
        return df.dropDuplicates(key)
    if not carried:
        return df.dropDuplicates([*key, *grouped])
    deduped = df.groupBy(*key, *grouped).agg(*[F.first(c).alias(c) for c in carried])
    return deduped.select(*df.columns)


def event_time(text: Column, time_format: str = "calendar") -> Column:
    """Event time from field 0: calendar text in UTC, or elapsed milliseconds."""
    if time_format == "calendar":
        return parse_calendar_utc(text)
    if time_format == "elapsed_ms":
        return F.timestamp_millis(number(text).try_cast("long"))
    raise ValueError(f"time_format must be one of {TIME_FORMATS}, got {time_format!r}")


FIELD_TYPES = ("string", "double", "calendar", "elapsed_ms", "lane")


def _typed_field(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "double":
        return number(text)
    if kind in TIME_FORMATS:
        return event_time(text, kind)
    if kind == "lane":
        return cut_lane(text)
    raise ValueError(f"field type must be one of {FIELD_TYPES}, got {kind!r}")


def parse_delimited(
    lines: DataFrame, spec: list[tuple[int, str, str]], line: str = "line", sep: str = ";"
) -> DataFrame:
    """Add one typed column per ``(index, name, type)`` entry, plus ``n_fields``.

    The line is split once on ``sep`` with no quoting, empty fields kept.
    Types: ``string`` (as is), ``double`` (strict number), ``calendar`` or
    ``elapsed_ms`` (event time), ``lane`` (text before the first '#'). A
    field past the end of the line, or one that does not parse, is null.
    """
    split = F.split(F.col(line), sep, -1) if sep != ";" else split_fields(line)
    with_fields = lines.withColumn("_fields", split)
    f = F.col("_fields")
    typed = [_typed_field(field(f, i), kind).alias(name) for i, name, kind in spec]
    return with_fields.select(*[c for c in lines.columns], *typed, F.size(f).alias("n_fields"))


def emission_spec(time_format: str = "calendar") -> list[tuple[int, str, str]]:
    """Fields an emission line is read for: time, five pollutants, x and y."""
    return [
        (0, "event_time", time_format),
        *[(i + 1, name, "double") for i, name in enumerate(POLLUTANTS)],
        (EMS_X, "x", "double"),
        (EMS_Y, "y", "double"),
    ]


def position_spec(time_format: str = "calendar", lane_index: int = FCD_LANE) -> list[tuple[int, str, str]]:
    """Fields a position line is read for: time, raw and cut lane, x, y, field 1, vehicle and speed."""
    return [
        (0, "event_time", time_format),
        (lane_index, "raw_lane", "string"),
        (lane_index, "lane", "lane"),
        (FCD_X, "x", "double"),
        (FCD_Y, "y", "double"),
        (1, "step_field", "string"),
        (FCD_VEHICLE, "vehicle", "string"),
        (FCD_SPEED, "speed", "double"),
    ]


def parse_emissions(lines: DataFrame, time_format: str = "calendar", line: str = "line") -> DataFrame:
    """Add ``event_time, CO, CO2, HC, NOx, PMx, x, y, n_fields`` to each line."""
    return parse_delimited(lines, emission_spec(time_format), line)


def parse_positions(
    lines: DataFrame, time_format: str = "calendar", lane_index: int = FCD_LANE, line: str = "line"
) -> DataFrame:
    """Add ``event_time, raw_lane, lane, x, y, step_field, vehicle, speed, n_fields`` to each line.

    ``lane_index`` picks the lane field: 3 holds the lane id; 1 (the heading
    angle in this layout) is what one consumer variant keys on. ``lane`` is
    the raw value cut before its first '#'. ``step_field`` is field 1,
    which is empty on an empty time step.
    """
    return parse_delimited(lines, position_spec(time_format, lane_index), line)


def normalize_lane(df: DataFrame, column: str = "lane", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a lane id column by its road id: '12#3_0' -> '12'."""
    return df.withColumn(out or column, cut_lane(F.col(column)))


def emissions_complete() -> Column:
    """A record every field of which the closed-window jobs read is usable."""
    ok = F.col("n_fields") >= EMS_FIELD_COUNT
    for name in (*POLLUTANTS, "x", "y"):
        ok = ok & F.col(name).isNotNull()
    return ok


def positions_complete() -> Column:
    """A position record long enough and with a numeric position."""
    return (F.col("n_fields") >= FCD_FIELD_COUNT) & F.col("x").isNotNull() & F.col("y").isNotNull()


def has_time_and_position() -> Column:
    """What the running jobs need: an event time and both coordinates."""
    return F.col("event_time").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()


def keep_or_fail(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    """Keep rows where ``ok`` holds; under ``"fail"`` stop the job at the first other row.

    ``"drop"`` (quarantine) leaves bad rows out. ``"fail"`` raises from the
    executor that meets one, naming its partition and offset when known.
    """
    if on_error == "drop":
        return df.where(ok)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', got {on_error!r}")
    where = (
        F.concat_ws(" ", F.lit("at partition"), F.col("msg_partition").cast("string"),
                    F.lit("offset"), F.col("msg_offset").cast("string"))
        if "msg_offset" in df.columns
        else F.lit("")
    )
    failure = F.raise_error(F.concat(F.lit(f"malformed {what} record "), where))
    return df.where(F.when(ok, F.lit(True)).otherwise(failure.cast("boolean")))
