"""Tables with one row per vehicle, or per vehicle and second, from the live feeds.

Every table here keeps the first or last record of a key: a batch ranks them, a
stored table that a stream keeps current folds them with a minimum or maximum.
A record that comes twice changes nothing, so landed or re-sent copies need no
step of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.records import (
    EMS_FIELD_COUNT,
    EMS_VEHICLE,
    FCD_FIELD_COUNT,
    POLLUTANTS,
    RECORD_KEY,
    emission_spec,
    parse_delimited,
    parse_positions,
    record_lines,
)
from roadgrid.operators.ranking import first_rows
from roadgrid.plans.observations import messages

OBSERVATION = ["vehicle_id", "event_time"]
ARRIVAL = ("msg_ts", *RECORD_KEY)


def observation_sides(ems: DataFrame, fcd: DataFrame) -> DataFrame:
    """Usable records of both feeds by vehicle and second: ``vehicle_id, event_time, position, emission``.

    One of the last two is null: a record fills the side of its own feed.
    Works on batches and streams.
    """
    positions = parse_positions(record_lines(fcd, keep=("msg_ts",))).withColumnRenamed("vehicle", "vehicle_id")
    spec = [*emission_spec(), (EMS_VEHICLE, "vehicle_id", "string")]
    emissions = parse_delimited(record_lines(ems, keep=("msg_ts",)), spec)
    position, emission = F.struct(*ARRIVAL, "lane", "x", "y", "speed"), F.struct(*ARRIVAL, *POLLUTANTS)
    usable = lambda width: (F.col("n_fields") >= width) & F.col("event_time").isNotNull() & (F.col("vehicle_id") != "")
    positions, emissions = positions.where(usable(FCD_FIELD_COUNT)), emissions.where(usable(EMS_FIELD_COUNT))
    return positions.select(*OBSERVATION, position.alias("position")).unionByName(
        emissions.select(*OBSERVATION, emission.alias("emission")), allowMissingColumns=True
    )


def first_of_each_side() -> list:
    """Aggregates that keep the first record to arrive from either feed."""
    return [F.min(side).alias(side) for side in ("position", "emission")]


def observation_columns(folded: DataFrame) -> DataFrame:
    """Folded sides as flat columns; nulls where a feed has no record."""
    return folded.select(
        *OBSERVATION, F.col("position").isNotNull().alias("has_position"), F.col("emission").isNotNull().alias("has_emissions"),
        *[F.col(f"position.{c}") for c in ("lane", "x", "y", "speed")], *[F.col(f"emission.{p}") for p in POLLUTANTS],
    )


def vehicle_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both live feeds side by side: one row per vehicle and second found in either.

    Of several records of a feed for one vehicle and second, the first to
    arrive counts. Gaps show as null columns and in ``has_position`` and ``has_emissions``.
    """
    sides = observation_sides(messages(spark, data_dir, "ems"), messages(spark, data_dir, "fcd"))
    first = lambda side: first_rows(sides.where(F.col(side).isNotNull()).select(*OBSERVATION, side), OBSERVATION, side)
    return observation_columns(first("position").join(first("emission"), OBSERVATION, "full"))


def sightings(fcd: DataFrame) -> DataFrame:
    """Position records that place a vehicle: ``vehicle_id`` and ``latest``, a struct that orders by event time, then arrival."""
    parsed = parse_positions(record_lines(fcd, keep=("msg_ts",)))
    placed = parsed.where(
        (F.col("n_fields") >= FCD_FIELD_COUNT) & F.col("event_time").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
        & (F.col("vehicle") != "")
    )
    return placed.select(F.col("vehicle").alias("vehicle_id"), F.struct("event_time", *ARRIVAL, "lane", "x", "y", "speed").alias("latest"))


def latest_sighting() -> list:
    """Aggregate that keeps the newest record; one that arrives late never replaces a newer one."""
    return [F.max("latest").alias("latest")]


def last_position_columns(folded: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The newest sighting of every vehicle as flat columns, with its map zone."""
    return folded.select("vehicle_id", "latest.*").select(
        "vehicle_id", "event_time", "lane", grid.zone("x", "y").alias("zone"), "x", "y", "speed"
    )


def vehicle_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each vehicle was last seen; a vehicle never leaves the board."""
    return last_position_columns(first_rows(sightings(messages(spark, data_dir, "fcd")), ["vehicle_id"], F.desc("latest")))
