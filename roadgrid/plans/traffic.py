"""Observation counts per lane, map zone and time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.formats import window_bounds_ms
from roadgrid.operators.metrics import lane_counts, order_busiest
from roadgrid.operators.ranking import rank_busiest
from roadgrid.operators.records import FCD_FIELD_COUNT, FCD_LANE, RECORD_KEY, distinct_records, parse_positions, record_lines
from roadgrid.operators.spells import assign_spells
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S, TimeWindows
from roadgrid.plans.emissions import zone_emission_means_tumbling
from roadgrid.plans.lateness import drop_late_rows
from roadgrid.plans.observations import messages, position_arrivals, position_events

# Field 1 of a position line; one consumer variant keys its counts on it.
HEADING_FIELD = 1


def running_counts(msgs: DataFrame, windows: TimeWindows = SLIDING_5S_BY_1S, grid: Grid = DEFAULT_GRID,
                   lane_index: int = FCD_LANE, dedupe: bool = True) -> DataFrame:
    """Counts per lane, zone and event-time window; the running result of the position stream."""
    return lane_counts(position_events(msgs, grid, lane_index=lane_index, dedupe=dedupe), windows)


def traffic_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per lane and zone over 5 s event-time windows sliding by 1 s, busiest first."""
    return order_busiest(running_counts(messages(spark, data_dir, "fcd")))


def lane_zone_counts_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per lane and zone over tumbling 5 s event-time windows."""
    return running_counts(messages(spark, data_dir, "fcd"), TUMBLING_5S)


def lane_zone_counts_field1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling 5 s event-time counts keyed by field 1 of the line (the heading angle) cut at '#'."""
    return running_counts(messages(spark, data_dir, "fcd"), TUMBLING_5S, lane_index=HEADING_FIELD)


def busiest_lane_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tumbling lane-zone-window count with its 1-based position in the busiest-first order."""
    return rank_busiest(running_counts(messages(spark, data_dir, "fcd"), TUMBLING_5S))


def final_counts(msgs: DataFrame, windows: TimeWindows = TUMBLING_5S, grid: Grid = DEFAULT_GRID,
                 lane_index: int = FCD_LANE, on_error: str = "drop", dedupe: bool = True) -> DataFrame:
    """Counts per lane, zone and arrival-time window with epoch-millisecond bounds, unsorted."""
    arrivals = position_arrivals(msgs, grid, lane_index, on_error, dedupe)
    return window_bounds_ms(lane_counts(arrivals, windows, ts="msg_ts"))


def traffic_final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per lane and zone over tumbling 5 s windows of arrival (broker) time.

    Only complete records count (10 fields or more, numeric position).
    """
    return final_counts(messages(spark, data_dir, "fcd"))


def traffic_final_counts_field1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed arrival-time counts keyed by field 1 of the line cut at '#'."""
    return final_counts(messages(spark, data_dir, "fcd"), lane_index=HEADING_FIELD)


def arrival_sliding_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per lane and zone over 5 s arrival-time windows sliding by 1 s."""
    return final_counts(messages(spark, data_dir, "fcd"), SLIDING_5S_BY_1S)


def lane_counts_processing_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts keyed by field 1 of the line over 5 s arrival-time windows sliding by 1 s."""
    return final_counts(messages(spark, data_dir, "fcd"), SLIDING_5S_BY_1S, lane_index=HEADING_FIELD)


def arrival_gap_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over 2 s arrival-time windows starting every 5 s; records in the gaps count nowhere."""
    return final_counts(messages(spark, data_dir, "fcd"), TimeWindows(2, 5))


def watermarked_final_counts(spark: SparkSession, data_dir: str, delay_s: float = 10) -> DataFrame:
    """Counts per lane, zone and tumbling 5 s event-time window, rows behind a 10 s watermark dropped."""
    events = position_events(messages(spark, data_dir, "fcd"), keep=("msg_ts",))
    on_time = drop_late_rows(events, TUMBLING_5S, delay_s)
    return lane_counts(on_time, TUMBLING_5S)


def zone_traffic_and_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, distinct vehicles and mean pollutants side by side per zone and tumbling 5 s window.

    Zones and windows found in one feed only are kept: without positions the
    counts are 0, without emissions the means are null.
    """
    events = TUMBLING_5S.assign(position_events(messages(spark, data_dir, "fcd"), extra=("vehicle",)), "event_time")
    traffic = events.groupBy("zone", "window").agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct(F.nullif("vehicle", F.lit(""))).alias("vehicles")
    ).select("zone", TUMBLING_5S.start().alias("window_start"), TUMBLING_5S.end().alias("window_end"), "observations", "vehicles")
    joined = traffic.join(zone_emission_means_tumbling(spark, data_dir), ["zone", "window_start", "window_end"], "full")
    return joined.fillna(0, ["observations", "vehicles"])


def slow_traffic_episodes(spark: SparkSession, data_dir: str, below: float = 1.39, gap_s: int = 5) -> DataFrame:
    """Where and when traffic crawls: spells of records slower than ``below`` m/s (5 km/h) on each lane.

    A spell goes on while the next slow record of its lane is at most
    ``gap_s`` seconds later; faster records in between do not end it.
    """
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    records = distinct_records(parsed.select(*RECORD_KEY, "event_time", "lane", "vehicle", "speed", "n_fields"))
    slow = records.where((F.col("n_fields") >= FCD_FIELD_COUNT) & (F.col("lane") != "") & (F.col("speed") < below))
    spells = assign_spells(slow.select("lane", "event_time", "vehicle"), "lane", "event_time", gap_s, "episode_start")
    return spells.groupBy("lane", "episode_start").agg(
        F.max("event_time").alias("episode_end"), F.count(F.lit(1)).alias("observations"),
        F.countDistinct(F.nullif("vehicle", F.lit(""))).alias("vehicles"),
    )
