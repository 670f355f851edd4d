"""Pollutant means per map zone and time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.formats import window_bounds_ms
from roadgrid.operators.metrics import zone_means
from roadgrid.operators.records import (
    POLLUTANTS,
    RECORD_KEY,
    distinct_records,
    emissions_complete,
    parse_emissions,
    record_lines,
)
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S, TimeWindows, processing_clock
from roadgrid.operators.zones import assign_zone, assign_zones_for_grids
from roadgrid.plans.lateness import drop_late_rows
from roadgrid.plans.observations import emission_arrivals, emission_events, messages

GRID_SWEEP_SIZES = (2, 4, 8, 16)


def running_means(msgs: DataFrame, windows: TimeWindows = SLIDING_5S_BY_1S, grid: Grid = DEFAULT_GRID,
                  dedupe: bool = True) -> DataFrame:
    """Unrounded means per zone and event-time window; the running result of the emission stream."""
    return zone_means(emission_events(msgs, grid, dedupe=dedupe), windows)


def emissions_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the five pollutants per zone over 5 s event-time windows sliding by 1 s.

    Every record with an event time and a position counts, however late it
    arrived; a re-sent record counts again, a record landed twice once.
    """
    return running_means(messages(spark, data_dir, "ems"))


def zone_emission_means_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per zone over tumbling 5 s event-time windows."""
    return running_means(messages(spark, data_dir, "ems"), TUMBLING_5S)


def zone_emission_means_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling 5 s event-time means rounded to two decimals by their exact binary value."""
    events = emission_events(messages(spark, data_dir, "ems"))
    return zone_means(events, TUMBLING_5S, rounded=True)


def gap_window_emission_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means over 2 s event-time windows that start every 5 s; rows in the gaps count nowhere."""
    return running_means(messages(spark, data_dir, "ems"), TimeWindows(2, 5))


def emission_grid_sweep(spark: SparkSession, data_dir: str, sizes=GRID_SWEEP_SIZES) -> DataFrame:
    """Tumbling 5 s means on several square grids (2, 4, 8, 16 cells a side) in one job.

    Records are parsed and de-duplicated once; each is then placed on every
    grid and a single aggregation keyed by ``grid_n`` computes all means.
    """
    points = emission_events(messages(spark, data_dir, "ems"), grid=None)
    placed = assign_zones_for_grids(points, sizes).where(F.col("zone").isNotNull())
    return zone_means(placed, TUMBLING_5S, keys=("grid_n", "zone"))


def final_means(msgs: DataFrame, windows: TimeWindows = TUMBLING_5S, grid: Grid = DEFAULT_GRID,
                on_error: str = "drop", dedupe: bool = True) -> DataFrame:
    """Rounded means per zone and arrival-time window with epoch-millisecond bounds."""
    arrivals = emission_arrivals(msgs, grid, on_error, dedupe)
    return window_bounds_ms(zone_means(arrivals, windows, ts="msg_ts", rounded=True))


def emissions_final_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded means per zone over tumbling 5 s windows of arrival (broker) time.

    Only complete records count (20 fields or more, every pollutant and both
    coordinates numeric); the others are quarantined.
    """
    return final_means(messages(spark, data_dir, "ems"))


def arrival_sliding_emission_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded means per zone over 5 s arrival-time windows sliding by 1 s."""
    return final_means(messages(spark, data_dir, "ems"), SLIDING_5S_BY_1S)


def elapsed_time_emission_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded means per zone and 5 s window for records that carry elapsed milliseconds in field 0.

    Only complete records whose field 0 is 1 to 15 digits count; windows are in milliseconds since the runs began.
    """
    parsed = parse_emissions(record_lines(messages(spark, data_dir, "ems")), "elapsed_ms")
    elapsed = F.when(F.substring_index("line", ";", 1).rlike(r"^[0-9]{1,15}\z"), F.col("event_time"))
    typed = distinct_records(parsed.select(*RECORD_KEY, elapsed.alias("event_time"), *POLLUTANTS, "x", "y", "n_fields"))
    placed = assign_zone(typed.where(F.col("event_time").isNotNull() & emissions_complete())).where("zone is not null")
    return window_bounds_ms(zone_means(placed, TUMBLING_5S, rounded=True))


def wall_clock_emission_windows(spark: SparkSession, data_dir: str, clock: str | None = None) -> DataFrame:
    """Rounded means per zone over tumbling 5 s windows of the processing machine's clock.

    Without ``clock`` the clock is the query's own ``current_timestamp()``,
    fixed for one run, so a batch run falls in a single window; ``clock``
    names a recorded timestamp column to window on instead.
    """
    arrivals = emission_arrivals(messages(spark, data_dir, "ems"))
    clocked = processing_clock(arrivals, clock)
    return window_bounds_ms(zone_means(clocked, TUMBLING_5S, ts="proc_time", rounded=True))


def watermarked_final_means(spark: SparkSession, data_dir: str, delay_s: float = 10) -> DataFrame:
    """Means per zone and tumbling 5 s event-time window, rows behind a 10 s watermark dropped.

    Arrival time is cut into 1 s ticks, as a stream's micro-batches; a
    record is late when its window ended at or before the largest event
    time of earlier ticks minus ``delay_s``.
    """
    events = emission_events(messages(spark, data_dir, "ems"), keep=("msg_ts",))
    on_time = drop_late_rows(events, TUMBLING_5S, delay_s)
    return zone_means(on_time, TUMBLING_5S)
