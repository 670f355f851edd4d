"""Event-time lateness against a watermark, computed on a batch.

A stream advances its watermark between micro-batches: after each batch it
becomes the largest event time seen so far minus a delay, and rows of the
next batches whose window has already ended by then are late. Here the
arrival clock is cut into ticks of ``tick_seconds`` (the trigger interval)
and each tick plays the part of one micro-batch.

Everything is an aggregate or a join, never an ordered scan over rows:

1. the largest event time of each tick (one row per tick);
2. a prefix maximum over ticks, in two levels so no task orders more than
   one hour of ticks: first over hours, then over the ticks of each hour;
3. a join of each row with the watermark of its tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.operators.windows import TimeWindows

TICK_SECONDS = 1
_HOUR_US = 3600 * 1_000_000


def tick_watermarks(df: DataFrame, ts: str = "event_time", arrival: str = "msg_ts",
                    tick_seconds: float = TICK_SECONDS) -> DataFrame:
    """``_tick, max_seen``: the largest ``ts`` of all rows that arrived in earlier ticks."""
    tick_us = round(tick_seconds * 1_000_000)
    if tick_us <= 0 or _HOUR_US % tick_us:
        raise ValueError("tick_seconds must be positive and divide an hour")
    ticks = df.groupBy(F.floor(F.unix_micros(F.col(arrival)) / F.lit(tick_us)).alias("_tick")).agg(
        F.max(ts).alias("_tick_max")
    )
    ticks = ticks.withColumn("_hour", F.floor(F.col("_tick") * F.lit(tick_us) / F.lit(_HOUR_US)))
    hours = ticks.groupBy("_hour").agg(F.max("_tick_max").alias("_hour_max"))
    before_hour = hours.select(
        "_hour",
        F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_hour"),
    )
    earlier_in_hour = Window.partitionBy("_hour").orderBy("_tick").rowsBetween(Window.unboundedPreceding, -1)
    within = ticks.withColumn("_before_tick", F.max("_tick_max").over(earlier_in_hour))
    return within.join(before_hour, "_hour").select(
        "_tick", F.greatest("_before_hour", "_before_tick").alias("max_seen")
    )


def flag_late_rows(
    df: DataFrame,
    windows: TimeWindows,
    delay_s: float,
    ts: str = "event_time",
    arrival: str = "msg_ts",
    tick_seconds: float = TICK_SECONDS,
) -> DataFrame:
    """Add ``late``: the row's tumbling window had closed when its tick began.

    A row is late when ``window_end <= max_seen - delay``; rows of the first
    tick, before any watermark exists, are never late.
    """
    size_us = round(windows.size * 1_000_000)
    delay_us = round(delay_s * 1_000_000)
    tick_us = round(tick_seconds * 1_000_000)
    t = F.unix_micros(F.col(ts))
    window_end = t - F.pmod(t, F.lit(size_us)) + F.lit(size_us)
    marks = tick_watermarks(df, ts, arrival, tick_seconds)
    tagged = df.withColumn("_tick", F.floor(F.unix_micros(F.col(arrival)) / F.lit(tick_us)))
    late = F.coalesce(window_end <= F.unix_micros(F.col("max_seen")) - F.lit(delay_us), F.lit(False))
    return tagged.join(marks, "_tick").withColumn("late", late).drop("_tick", "max_seen")


def drop_late_rows(
    df: DataFrame,
    windows: TimeWindows,
    delay_s: float,
    ts: str = "event_time",
    arrival: str = "msg_ts",
    tick_seconds: float = TICK_SECONDS,
) -> DataFrame:
    """Rows whose tumbling window had not closed when their tick began (see :func:`flag_late_rows`)."""
    flagged = flag_late_rows(df, windows, delay_s, ts, arrival, tick_seconds)
    return flagged.where(~F.col("late")).drop("late")
