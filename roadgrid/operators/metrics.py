"""Windowed aggregates: pollutant means per zone, observation counts per lane."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.rounding import round_half_even_2
from roadgrid.operators.records import POLLUTANTS
from roadgrid.operators.windows import TimeWindows

MEAN_COLUMNS = tuple(f"avg_{p}" for p in POLLUTANTS)


def zone_means(
    df: DataFrame,
    windows: TimeWindows,
    ts: str = "event_time",
    keys: Sequence[str] = ("zone",),
    rounded: bool = False,
) -> DataFrame:
    """Mean of each pollutant per key and window, nulls skipped column by column.

    Columns: ``*keys, window_start, window_end, avg_CO ... avg_PMx``. A mean
    is null when the group has no value for that pollutant. ``rounded``
    rounds each mean to two decimals by its exact binary value.
    """
    windowed = windows.assign(df, ts)
    agg = windowed.groupBy(*keys, "window").agg(*[F.avg(p).alias(f"avg_{p}") for p in POLLUTANTS])
    means = [
        (round_half_even_2(F.col(m)) if rounded else F.col(m)).alias(m) for m in MEAN_COLUMNS
    ]
    return agg.select(
        *keys, windows.start().alias("window_start"), windows.end().alias("window_end"), *means
    )


def lane_counts(
    df: DataFrame,
    windows: TimeWindows,
    ts: str = "event_time",
    keys: Sequence[str] = ("lane", "zone"),
) -> DataFrame:
    """Number of observations (not distinct vehicles) per key and window."""
    windowed = windows.assign(df, ts)
    agg = windowed.groupBy(*keys, "window").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(
        *keys, windows.start().alias("window_start"), windows.end().alias("window_end"), "count"
    )


def busiest_order() -> list:
    """Count descending, then window start, zone and lane ascending."""
    return [F.desc("count"), F.asc("window_start"), F.asc("zone"), F.asc("lane")]


def order_busiest(counts: DataFrame) -> DataFrame:
    """Whole result by count descending, then window start, zone and lane.

    A range-partitioned distributed sort; the key order is total because
    (lane, zone, window_start) identifies a row.
    """
    return counts.orderBy(*busiest_order())
