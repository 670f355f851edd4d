"""Streams with two outputs: what a job can use, and what it cannot, under the same micro-batch number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.audit import emission_problem, position_problem
from roadgrid.operators.records import (
    emissions_complete,
    has_time_and_position,
    parse_emissions,
    parse_positions,
    positions_complete,
    record_lines,
)
from roadgrid.operators.retime import drop_empty_steps, elapsed_seconds, replay_values
from roadgrid.sources.messages import MESSAGE_SCHEMA
from roadgrid.sources.traces import TRACE_LINE_SCHEMA
from roadgrid.streaming.arrivals import first_arrivals
from roadgrid.streaming.sinks import TableSink, publish_replay

#: Which records a job uses: complete ones (closed windows of arrival time), or those with a time and a position.
USES = ("complete", "timed")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def with_problem(records: DataFrame, feed: str, use: str = "complete", grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``line`` and ``reason``: why a job leaves the record out, null if it counts it.

    ``use`` names the condition that the job itself filters by. The closed-window
    jobs do not read a record's own time, so a bad one is no reason there.
    """
    if use not in USES:
        raise ValueError(f"use must be one of {USES}, got {use!r}")
    if feed not in ("ems", "fcd"):
        raise ValueError(f"feed must be 'ems' or 'fcd', got {feed!r}")
    parse, problem, complete = {
        "ems": (parse_emissions, emission_problem, emissions_complete),
        "fcd": (parse_positions, position_problem, positions_complete),
    }[feed]
    columns = _names(MESSAGE_SCHEMA)
    parsed = parse(record_lines(records, keep=tuple(c for c in columns if c not in ("msg_partition", "msg_offset"))))
    if use == "complete":
        parsed = parsed.withColumn("event_time", F.col("msg_ts"))
    counted = (complete() if use == "complete" else has_time_and_position()) & grid.zone("x", "y").isNotNull()
    reason = F.when(~F.coalesce(counted, F.lit(False)), F.coalesce("reason", F.lit("no_position")))
    return problem(parsed).select(*columns, "line", reason.alias("reason"))


def _start(rows: DataFrame, write, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(**trigger) if trigger else writer
    return (writer.queryName(name) if name else writer).start()


def start_record_check(
    records: DataFrame, feed: str, usable_path: str, malformed_path: str, checkpoint: str, use: str = "complete",
    grid: Grid = DEFAULT_GRID, trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Write the records that a job counts to one table and all others, with the first reason that applies, to another.

    Every record is in exactly one of them, under the number of its
    micro-batch, also after a restart. Point the job at ``usable_path`` as
    landed records. Copies landed twice are written twice.
    """
    usable, malformed = TableSink(usable_path), TableSink(malformed_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = with_problem(batch, feed, use, grid).persist()
        try:
            malformed.write(checked.where("reason is not null").select("msg_partition", "msg_offset", "msg_ts", "reason", "line"), batch_id)
            usable.write(checked.where("reason is null").drop("line", "reason"), batch_id)
        finally:
            checked.unpersist()

    return _start(records, write, checkpoint, trigger, name)


def trace_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of archived trace lines (Parquet: trace_id, line_no, line), new files as they come."""
    reader = spark.readStream.schema(TRACE_LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_trace_replay(
    lines: DataFrame, runs: DataFrame, feed: str, unusable_path: str, checkpoint: str, servers: str | None = None,
    result_path: str | None = None, trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Publish new trace lines to the topics of their replay runs, re-timed for each run, and set unusable ones aside.

    ``lines`` is a stream of trace lines. Each line is published once however
    often it is loaded, with the runs known when the query starts. Lines
    without a usable time go to ``unusable_path``, empty time steps of
    position traces nowhere. The records go to the topics at ``servers`` and/or
    to a table at ``result_path``. A micro-batch that is repeated after a crash
    writes no table twice; its topic records carry the same headers (run and
    line), by which readers can drop repeats.
    """
    if feed not in ("ems", "fcd"):
        raise ValueError(f"feed must be 'ems' or 'fcd', got {feed!r}")
    if not servers and not result_path:
        raise ValueError("a replay needs bootstrap servers or a result path")
    own_runs = runs.where(F.col("feed") == feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = (drop_empty_steps(batch) if feed == "fcd" else batch).persist()
        try:
            TableSink(unusable_path).write(kept.where(elapsed_seconds(F.col("line")).isNull()), batch_id)
            values = replay_values(kept, own_runs)
            if result_path:
                TableSink(result_path).write(values, batch_id)
            if servers:
                publish_replay(values, servers)
        finally:
            kept.unpersist()

    return _start(first_arrivals(lines.where("line_no > 0"), "trace_id", "line_no"), write, checkpoint, trigger, name)
