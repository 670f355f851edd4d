"""Typed, de-duplicated observation tables that the window jobs aggregate.

Each builder takes a messages DataFrame (batch or stream) and returns only
the columns its aggregate needs. Lines are parsed where they are read, so
the de-duplicating shuffle carries narrow typed rows; validity filters run
after it, on the typed columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.records import (
    POLLUTANTS,
    RECORD_KEY,
    distinct_records,
    emissions_complete,
    has_time_and_position,
    keep_or_fail,
    parse_emissions,
    parse_positions,
    positions_complete,
    record_lines,
)
from roadgrid.operators.zones import assign_zone
from roadgrid.sources.tables import read_table


def messages(spark, data_dir: str, feed: str) -> DataFrame:
    """The landed records of one feed: ``ems_messages`` or ``fcd_messages``."""
    if feed not in ("ems", "fcd"):
        raise ValueError(f"feed must be 'ems' or 'fcd', got {feed!r}")
    return read_table(spark, data_dir, f"{feed}_messages")


Dedupe = bool | Callable[[DataFrame], DataFrame]


def _dedupe(df: DataFrame, dedupe: Dedupe) -> DataFrame:
    """Keep each record once (True), all rows (False), or what a given function keeps."""
    if callable(dedupe):
        return dedupe(df)
    return distinct_records(df) if dedupe else df


def emission_events(
    msgs: DataFrame,
    grid: Grid | None = DEFAULT_GRID,
    time_format: str = "calendar",
    dedupe: Dedupe = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Emission records with an event time and a position, placed on ``grid``.

    Columns: ``msg_partition, msg_offset, *keep, event_time, CO..PMx, zone``
    (``x, y`` instead of ``zone`` when ``grid`` is None). Records without a
    usable time or position are dropped; a bad pollutant stays as null and
    is skipped by the means.

    The filter runs on the typed columns after de-duplication: the
    de-duplicating aggregate keeps the optimizer from pushing it below the
    parse, where it would split and decode every line once per condition.
    """
    parsed = parse_emissions(record_lines(msgs, keep=keep), time_format)
    typed = _dedupe(parsed.select(*RECORD_KEY, *keep, "event_time", *POLLUTANTS, "x", "y"), dedupe)
    kept = typed.where(has_time_and_position())
    if grid is None:
        return kept
    placed = assign_zone(kept, grid).where(F.col("zone").isNotNull())
    return placed.select(*RECORD_KEY, *keep, "event_time", *POLLUTANTS, "zone")


def position_events(
    msgs: DataFrame,
    grid: Grid = DEFAULT_GRID,
    time_format: str = "calendar",
    lane_index: int = 3,
    dedupe: Dedupe = True,
    keep: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Position records with an event time and a position: ``..., *keep, event_time, lane, *extra, zone``.

    ``keep`` names columns of the messages, ``extra`` more columns of :func:`parse_positions`.
    """
    parsed = parse_positions(record_lines(msgs, keep=keep), time_format, lane_index)
    typed = _dedupe(parsed.select(*RECORD_KEY, *keep, "event_time", "lane", *extra, "x", "y"), dedupe)
    placed = assign_zone(typed.where(has_time_and_position()), grid).where(F.col("zone").isNotNull())
    return placed.select(*RECORD_KEY, *keep, "event_time", "lane", *extra, "zone")


def emission_arrivals(
    msgs: DataFrame, grid: Grid = DEFAULT_GRID, on_error: str = "drop", dedupe: Dedupe = True,
    keep: tuple[str, ...] = ("msg_ts",),
) -> DataFrame:
    """Complete emission records with their clock columns: ``..., *keep, CO..PMx, zone``.

    A record needs at least 20 fields and numeric pollutants and position;
    field 0 is not read. ``on_error="fail"`` stops at the first other one.
    """
    parsed = parse_emissions(record_lines(msgs, keep=keep))
    typed = _dedupe(parsed.select(*RECORD_KEY, *keep, *POLLUTANTS, "x", "y", "n_fields"), dedupe)
    kept = assign_zone(keep_or_fail(typed, emissions_complete(), on_error, "emission"), grid)
    return kept.where(F.col("zone").isNotNull()).select(*RECORD_KEY, *keep, *POLLUTANTS, "zone")


def position_arrivals(
    msgs: DataFrame, grid: Grid = DEFAULT_GRID, lane_index: int = 3, on_error: str = "drop", dedupe: Dedupe = True,
    keep: tuple[str, ...] = ("msg_ts",),
) -> DataFrame:
    """Complete position records with their clock columns: ``..., *keep, lane, zone``."""
    parsed = parse_positions(record_lines(msgs, keep=keep), lane_index=lane_index)
    typed = _dedupe(parsed.select(*RECORD_KEY, *keep, "lane", "x", "y", "n_fields"), dedupe)
    kept = assign_zone(keep_or_fail(typed, positions_complete(), on_error, "position"), grid)
    return kept.where(F.col("zone").isNotNull()).select(*RECORD_KEY, *keep, "lane", "zone")
