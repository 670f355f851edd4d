"""Quarantine reasons for records and trace lines that cannot be used in full.

Each check returns the first reason that applies, or null for a clean row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.fields import field, number, split_fields, strip_blanks
from roadgrid.operators.records import (
    EMS_FIELD_COUNT,
    EMS_X,
    EMS_Y,
    FCD_FIELD_COUNT,
    FCD_X,
    FCD_Y,
    POLLUTANTS,
    distinct_records,
)


def _blank_body(fields: Column) -> Column:
    """Fields 1 to 19 all empty: an emission line for a time step with no vehicle."""
    return F.array_join(F.slice(fields, 2, EMS_FIELD_COUNT - 1), "") == F.lit("")


def emission_problem(parsed: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason``: short, bad_time, empty_step, no_position or bad_number."""
    parsed = parsed.withColumn("_fields", split_fields(line))
    fields = F.col("_fields")
    any_bad_number = F.lit(False)
    for name in POLLUTANTS:
        any_bad_number = any_bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("n_fields") < EMS_FIELD_COUNT, "short")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(_blank_body(fields), "empty_step")
        .when(F.col("x").isNull() | F.col("y").isNull(), "no_position")
        .when(any_bad_number, "bad_number")
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def position_problem(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: short, bad_time, empty_step or no_position."""
    reason = (
        F.when(F.col("n_fields") < FCD_FIELD_COUNT, "short")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("step_field") == F.lit(""), "empty_step")
        .when(F.col("x").isNull() | F.col("y").isNull(), "no_position")
    )
    return parsed.withColumn("reason", reason)


def trace_line_problem(lines: DataFrame, feed: str, line: str = "line") -> DataFrame:
    """Add ``reason`` for an archived trace line of ``feed`` ('ems' or 'fcd').

    The line is stripped of surrounding blanks first. Checks, first match
    wins: too few fields; field 0 not a number; empty time step; a read
    field not a number.
    """
    lines = lines.withColumn("_fields", split_fields(strip_blanks(line)))
    fields = F.col("_fields")
    if feed == "ems":
        width, empty_step = EMS_FIELD_COUNT, _blank_body(fields)
        numeric = [1, 2, 3, 4, 5, EMS_X, EMS_Y]
    elif feed == "fcd":
        width, empty_step = FCD_FIELD_COUNT, field(fields, 1) == F.lit("")
        numeric = [FCD_X, FCD_Y]
    else:
        raise ValueError(f"feed must be 'ems' or 'fcd', got {feed!r}")
    bad_number = F.lit(False)
    for i in numeric:
        bad_number = bad_number | number(field(fields, i)).isNull()
    reason = (
        F.when(F.size(fields) < width, "short")
        .when(number(field(fields, 0)).isNull(), "bad_time")
        .when(empty_step, "empty_step")
        .when(bad_number, "bad_number")
    )
    return lines.withColumn("reason", reason).drop("_fields")


# Every quarantine reason, in the order the checks apply.
REASONS = ("short", "bad_time", "empty_step", "no_position", "bad_number")


def flagged_once(checked: DataFrame, key: list[str], payload: list[str] = ()) -> DataFrame:
    """Rows with a reason, one per key.

    The reason is computed where the data is read and travels through the
    de-duplicating shuffle as a small code, with the payload columns filled
    for flagged rows only. Filtering on the code after the aggregate keeps
    the checks from being evaluated a second time inside the scan.
    """
    names = F.array(*[F.lit(r) for r in REASONS])
    carried = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in payload]
    narrow = checked.select(*key, F.array_position(names, F.col("reason")).cast("int").alias("_code"), *carried)
    deduped = distinct_records(narrow, key).where(F.col("_code") > 0)
    return deduped.select(*key, F.element_at(names, F.col("_code")).alias("reason"), *payload)
