"""Record-level jobs: decoded lines, typed records, zones, lanes and quarantine lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.grid import Grid
from roadgrid.operators.audit import emission_problem, flagged_once, position_problem
from roadgrid.operators.records import (
    POLLUTANTS,
    RECORD_KEY,
    distinct_records,
    parse_emissions,
    parse_positions,
    record_lines,
)
from roadgrid.operators.zones import assign_zone
from roadgrid.plans.observations import messages
from roadgrid.sources.messages import decode_lines

FINE_GRID = Grid(8, 8)


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both input topics as text lines, one per landed record (copies landed twice count once)."""
    feeds = [
        decode_lines(distinct_records(messages(spark, data_dir, feed).select(*RECORD_KEY, "msg_ts", "msg_value")), feed)
        for feed in ("ems", "fcd")
    ]
    return feeds[0].unionByName(feeds[1])


def parsed_emission_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed emission records: event time, five pollutants, position and field count."""
    parsed = parse_emissions(record_lines(messages(spark, data_dir, "ems")))
    return distinct_records(parsed.select(*RECORD_KEY, "event_time", *POLLUTANTS, "x", "y", "n_fields"))


def parsed_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position records: event time, raw and cut lane, position and field count."""
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    return distinct_records(parsed.select(*RECORD_KEY, "event_time", "raw_lane", "lane", "x", "y", "n_fields"))


def emission_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emission record with a position, in its cell of the default 4 x 4 grid."""
    parsed = parse_emissions(record_lines(messages(spark, data_dir, "ems")))
    placed = distinct_records(parsed.select(*RECORD_KEY, "x", "y")).where("x is not null and y is not null")
    return assign_zone(placed).select(*RECORD_KEY, "x", "y", "zone")


def position_zones_8x8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position record with a position, in its cell of a finer 8 x 8 grid."""
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    placed = distinct_records(parsed.select(*RECORD_KEY, "lane", "x", "y")).where("x is not null and y is not null")
    return assign_zone(placed, FINE_GRID).select(*RECORD_KEY, "lane", "x", "y", "zone")


def lane_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw lane id seen, with the road id it is cut to and the records carrying it."""
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    records = distinct_records(parsed.select(*RECORD_KEY, "raw_lane")).where("raw_lane is not null")
    return records.groupBy("raw_lane").agg(F.count(F.lit(1)).alias("n_records")).select(
        "raw_lane", F.substring_index("raw_lane", "#", 1).alias("lane"), "n_records"
    )


def emission_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission records that cannot be used in full, each with the first reason that applies."""
    parsed = parse_emissions(record_lines(messages(spark, data_dir, "ems")))
    return flagged_once(emission_problem(parsed), RECORD_KEY, ["line"])


def position_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records that cannot be counted, each with the first reason that applies."""
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    return flagged_once(position_problem(parsed), RECORD_KEY, ["line"])
