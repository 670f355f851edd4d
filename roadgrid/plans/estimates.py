"""Emissions estimated from speed and vehicle type, learned from archived traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.operators.records import (
    EMS_FIELD_COUNT,
    EMS_SPEED,
    EMS_TYPE,
    EMS_VEHICLE,
    FCD_FIELD_COUNT,
    FCD_SPEED,
    FCD_TYPE,
    POLLUTANTS,
    RECORD_KEY,
    distinct_records,
    parse_delimited,
    record_lines,
)
from roadgrid.plans.observations import messages
from roadgrid.plans.trips import typed_trace_lines
from roadgrid.sources.saved import saved

#: Speeds of a vehicle type are learned in steps of 1 m/s up to this one; faster ones share the last.
TOP_SPEED = 60
#: So many lines with the type's mean are added to every step, which steadies steps with few lines.
PRIOR_LINES = 5.0


def speed_step(speed: Column) -> Column:
    """The step of a speed in m/s; standing vehicles have one of their own."""
    return F.when(speed <= 0, -1).otherwise(F.least(F.floor(speed), F.lit(TOP_SPEED))).cast("int")


def archived_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle lines of the archive with a numeric speed: trip, line, ``type``, ``step`` and finite pollutants."""
    spec = [(EMS_VEHICLE, "vehicle_id", "string"), (EMS_SPEED, "speed", "double"), (EMS_TYPE, "type", "string"),
            *[(i + 1, p, "double") for i, p in enumerate(POLLUTANTS)]]
    lines = distinct_records(typed_trace_lines(spark, data_dir, "ems", spec, EMS_FIELD_COUNT), ["trace_id", "line_no"])
    finite = {p: F.when(F.abs(p) < float("inf"), F.col(p)) for p in POLLUTANTS}
    return lines.where("speed IS NOT NULL").withColumns({"step": speed_step(F.col("speed")), **finite}).drop("speed")


def learn_emissions(lines: DataFrame) -> DataFrame:
    """Sums and counts of every pollutant by vehicle type and speed step: one small row for each pair, written once."""
    return saved(lines.groupBy("type", "step").agg(
        *[F.coalesce(F.sum(p), F.lit(0.0)).alias(p) for p in POLLUTANTS], *[F.count(p).alias(f"n_{p}") for p in POLLUTANTS]
    ))


def estimate_emissions(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the estimates ``CO`` to ``PMx`` to rows with a ``type`` and a ``step``.

    They are the mean of the type at that speed, drawn towards the type's own
    mean where few lines were learned from. Next come the type's mean, the
    mean of all types at that speed, and the overall mean; 0 if nothing was
    learned. Estimates are never null or negative.
    """
    def sums(*by: str) -> DataFrame:
        return model.groupBy(*by).agg(*[F.sum(c).alias(c) for p in POLLUTANTS for c in (p, f"n_{p}")])

    mean = lambda p: F.try_divide(F.col(p), F.col(f"n_{p}")).alias(p)
    by_type = sums("type").select("type", F.struct(*map(mean, POLLUTANTS)).alias("of_type"))
    by_step = sums("step").select("step", F.struct(*map(mean, POLLUTANTS)).alias("of_step"))
    steadied = lambda p: ((F.col(p) + PRIOR_LINES * F.col(f"of_type.{p}")) / (F.col(f"n_{p}") + PRIOR_LINES)).alias(p)
    by_both = model.join(by_type, "type").select("type", "step", F.struct(*map(steadied, POLLUTANTS)).alias("of_both"))
    overall = sums().select(*map(mean, POLLUTANTS)).first()
    best = lambda p: F.coalesce(*[F.col(f"{level}.{p}") for level in ("of_both", "of_type", "of_step")], F.lit(overall[p] or 0.0))
    found = rows.join(by_both, ["type", "step"], "left").join(by_type, "type", "left").join(by_step, "step", "left")
    return found.select(*[found[c] for c in rows.columns], *[F.greatest(best(p), F.lit(0.0)).alias(p) for p in POLLUTANTS])


def emissions_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated emissions of every position record with a speed, for times when the emission feed is down.

    :func:`emission_estimate_errors` says how far such estimates are off.
    """
    spec = [(FCD_SPEED, "speed", "double"), (FCD_TYPE, "type", "string")]
    parsed = parse_delimited(record_lines(messages(spark, data_dir, "fcd")), spec).select(*RECORD_KEY, "speed", "type", "n_fields")
    records = distinct_records(parsed).where((F.col("n_fields") >= FCD_FIELD_COUNT) & F.col("speed").isNotNull())
    rows = records.select(*RECORD_KEY, "type", speed_step(F.col("speed")).alias("step"))
    return estimate_emissions(rows, learn_emissions(archived_emissions(spark, data_dir))).drop("type", "step")


def emission_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimates are off, per pollutant, on every fifth archived trip, held back from learning.

    ``rms_error`` is in the pollutant's unit. ``error_share`` compares the
    squared errors with those of always guessing the held-back lines' mean: 0
    is perfect, 1 no better than that.
    """
    lines = archived_emissions(spark, data_dir).withColumn("held_back", F.pmod(F.xxhash64("trace_id", "vehicle_id"), F.lit(5)) == 0)
    seen = {p: f"seen_{p}" for p in POLLUTANTS}
    held_back = lines.where("held_back").select("type", "step", *[F.col(p).alias(name) for p, name in seen.items()])
    tested = estimate_emissions(held_back, learn_emissions(lines.where("NOT held_back")))
    pairs = tested.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(name).alias("seen"), F.col(p).alias("estimate")) for p, name in seen.items()
    ]))).where("seen IS NOT NULL")
    squares = F.sum(F.pow(F.col("seen") - F.col("estimate"), 2))
    return pairs.groupBy("pollutant").agg(
        F.count(F.lit(1)).alias("lines"), F.sqrt(squares / F.count(F.lit(1))).alias("rms_error"),
        F.try_divide(squares, F.var_pop("seen") * F.count(F.lit(1))).alias("error_share"),
    )
