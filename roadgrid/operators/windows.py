"""Time windows: tumbling, sliding, and spaced ("gap") windows.

A window is half-open ``[start, end)`` and aligned to the epoch. The
grouping key is always Spark's own ``window()`` column, so a watermark on
the time column carries through and streaming append mode can close
windows. When the slide is longer than the size, rows are bucketed by the
slide and only those in the first ``size`` of each bucket are kept; the
published end is then ``start + size``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _interval(seconds: float) -> str:
    millis = round(seconds * 1000)
    if millis <= 0 or abs(millis - seconds * 1000) > 1e-6:
        raise ValueError(f"window lengths must be positive whole milliseconds, got {seconds!r} s")
    return f"{millis} milliseconds"


@dataclass(frozen=True)
class TimeWindows:
    """Windows ``size`` seconds long that start every ``slide`` seconds.

    ``slide=None`` (or equal to ``size``) means tumbling windows.
    """

    size: float = 5
    slide: float | None = None

    def __post_init__(self) -> None:
        _interval(self.size)
        if self.slide is not None:
            _interval(self.slide)

    @property
    def step(self) -> float:
        return self.size if self.slide is None else self.slide

    @property
    def has_gaps(self) -> bool:
        return self.step > self.size

    def assign(self, df: DataFrame, ts: str) -> DataFrame:
        """Add the ``window`` grouping column; rows in a gap are dropped."""
        if self.has_gaps:
            bucketed = df.withColumn("window", F.window(ts, _interval(self.step)))
            size_us = round(self.size * 1_000_000)
            offset = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("window.start"))
            return bucketed.where(offset < F.lit(size_us))
        if self.step == self.size:
            return df.withColumn("window", F.window(ts, _interval(self.size)))
        return df.withColumn("window", F.window(ts, _interval(self.size), _interval(self.step)))

    def start(self) -> Column:
        return F.col("window.start")

    def end(self) -> Column:
        if self.has_gaps:
            return F.timestamp_micros(F.unix_micros(F.col("window.start")) + F.lit(round(self.size * 1_000_000)))
        return F.col("window.end")


TUMBLING_5S = TimeWindows(5)
SLIDING_5S_BY_1S = TimeWindows(5, 1)


def processing_clock(df: DataFrame, clock: str | None = None, name: str = "proc_time") -> DataFrame:
    """Add the wall-clock column that processing-time windows group on.

    Without ``clock`` it is ``current_timestamp()``, which is fixed for one
    query run (one micro-batch on a stream). ``clock`` names an existing
    timestamp column to use instead, which makes runs repeatable.
    """
    return df.withColumn(name, F.current_timestamp() if clock is None else F.col(clock))


def with_event_time(df: DataFrame, ms_col: str, delay_s: float = 10, out: str = "event_time") -> DataFrame:
    """Event time from a column of elapsed milliseconds, with ``delay_s`` of allowed lateness.

    On a stream the watermark lets append-mode windows close and drops rows
    that arrive behind it; on a batch it has no effect.
    """
    if delay_s < 0:
        raise ValueError("a watermark delay cannot be negative")
    stamped = df.withColumn(out, F.timestamp_millis(F.col(ms_col).cast("long")))
    return stamped.withWatermark(out, f"{round(delay_s * 1000)} milliseconds")
