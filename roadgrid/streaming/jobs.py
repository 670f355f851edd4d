"""Streaming jobs over topic records.

Input is a streaming DataFrame of records with ``msg_partition,
msg_offset, msg_ts, msg_value`` (see :mod:`roadgrid.sources.messages`),
from a live topic or from a landed-records folder. Every job needs a
``checkpoint`` folder on shared storage; a restarted query resumes from it
without losing or recounting input.

* running jobs re-emit the whole result after every micro-batch (complete
  mode) and never drop a late row; their state grows with the number of
  windows seen;
* final jobs emit each window once, when the watermark on the clock column
  passes its end (append mode), and then free its state.

Records that were landed twice (same partition and offset) count once: the
running and final jobs keep the ranges of offsets they have seen, so a copy is
known however late it comes. A live topic has unique offsets; pass
``landed_copies=False`` there. The final jobs lose records that arrive after
their window has closed. Partitions are read in order of arrival, so one
stream for each partition (:func:`~roadgrid.sources.messages.landed_partition_streams`)
loses none; :class:`LateRows` reports losses.
"""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.formats import (
    count_console_line,
    count_framed_line,
    count_result_value,
    emission_console_line,
    emission_framed_line,
    emission_result_value,
    window_bounds_ms,
)
from roadgrid.operators.metrics import busiest_order, lane_counts, zone_means
from roadgrid.operators.records import RECORD_KEY
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S, TimeWindows, processing_clock
from roadgrid.plans.observations import Dedupe, emission_arrivals, emission_events, position_arrivals, position_events
from roadgrid.streaming.arrivals import first_arrivals, with_own_clocks
from roadgrid.streaming.sinks import ConsoleSink, TableSink, TopicSink, file_system, tee

Records = DataFrame | Sequence[DataFrame]
# How long past a window's end its closing waits for records whose broker times trail the newest one seen.
DEFAULT_CLOSE_AFTER = "10 seconds"
CLOCKS = ("arrival", "processing")


def _new_records(rows: DataFrame) -> DataFrame:
    return first_arrivals(rows, *RECORD_KEY)


def _clocked(records: Records, clock: str, close_after: str, landed_copies: bool) -> tuple[DataFrame, str, Dedupe]:
    """Records with the clock column the windows group on, its name, and how to drop landed copies.

    ``arrival`` is the broker time ``msg_ts``. With one stream for each topic
    partition, the slowest one closes the windows. ``processing`` is the
    micro-batch's own ``current_timestamp()``, as a record-at-a-time
    consumer's wall clock.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")
    streams, ts = [records] if isinstance(records, DataFrame) else list(records), "msg_ts"
    if clock == "processing":
        streams, ts = [processing_clock(reduce(DataFrame.union, streams))], "proc_time"
    if not landed_copies:
        return with_own_clocks(streams, ts, close_after), ts, False
    # What the de-duplication returns has no watermark any more. The one it gets here is never the earliest.
    clocked = with_own_clocks(streams, ts, close_after) if len(streams) > 1 else streams[0]
    return clocked, ts, lambda rows: _new_records(rows).withWatermark(ts, close_after)


def _sinks(console, console_rows, servers, out_topic, result_path, text_console, text_topic) -> list:
    sinks = []
    if console:
        sinks.append(ConsoleSink(text_console, console_rows))
    if out_topic:
        sinks.append(TopicSink(text_topic, servers, out_topic))
    if result_path:
        sinks.append(TableSink(result_path))
    if not sinks:
        raise ValueError("a job needs at least one sink: console, an output topic or a result path")
    return sinks


def _start(result: DataFrame, mode: str, sinks: Sequence, checkpoint: str, trigger: dict | None,
           name: str | None) -> StreamingQuery:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint folder")
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(tee(sinks))
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_running_means(
    records: DataFrame,
    checkpoint: str,
    windows: TimeWindows = SLIDING_5S_BY_1S,
    grid: Grid = DEFAULT_GRID,
    servers: str | None = None,
    out_topic: str | None = None,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    landed_copies: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running pollutant means per zone and event-time window (complete mode).

    After every micro-batch the whole result is printed as console lines,
    published as ';'-joined lines to ``out_topic`` and/or written to
    ``result_path``.
    """
    events = emission_events(records, grid, dedupe=landed_copies and _new_records)
    result = zone_means(events, windows)
    sinks = _sinks(console, console_rows, servers, out_topic, result_path,
                   emission_console_line, emission_result_value)
    return _start(result, "complete", sinks, checkpoint, trigger, name)


def start_running_counts(
    records: DataFrame,
    checkpoint: str,
    windows: TimeWindows = SLIDING_5S_BY_1S,
    grid: Grid = DEFAULT_GRID,
    lane_index: int = 3,
    servers: str | None = None,
    out_topic: str | None = None,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    landed_copies: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running lane counts per zone and event-time window, whole result sorted busiest first."""
    events = position_events(records, grid, lane_index=lane_index, dedupe=landed_copies and _new_records)
    result = lane_counts(events, windows).orderBy(*busiest_order())
    sinks = _sinks(console, console_rows, servers, out_topic, result_path,
                   count_console_line, count_result_value)
    return _start(result, "complete", sinks, checkpoint, trigger, name)


def start_final_means(
    records: Records,
    checkpoint: str,
    windows: TimeWindows = TUMBLING_5S,
    grid: Grid = DEFAULT_GRID,
    on_error: str = "fail",
    close_after: str = DEFAULT_CLOSE_AFTER,
    servers: str | None = None,
    out_topic: str | None = None,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    landed_copies: bool = True,
    clock: str = "arrival",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Rounded means per zone and window of ``clock``, each window emitted once when it closes.

    On the arrival clock (``msg_ts``) a window closes once records that
    arrived ``close_after`` past its end have been seen: give one stream for
    each topic partition, and it waits for every partition. On the processing
    clock it closes once a later micro-batch starts after it. ``on_error="fail"``
    stops the query at the first malformed record, ``"drop"`` leaves
    it out (:func:`~roadgrid.streaming.sorting.start_record_check` keeps it). Rows are written as bar-framed lines to the console and output topic.
    """
    clocked, ts, dedupe = _clocked(records, clock, close_after, landed_copies)
    arrivals = emission_arrivals(clocked, grid, on_error, dedupe, keep=(ts,))
    result = window_bounds_ms(zone_means(arrivals, windows, ts=ts, rounded=True))
    sinks = _sinks(console, console_rows, servers, out_topic, result_path,
                   emission_framed_line, emission_framed_line)
    return _start(result, "append", sinks, checkpoint, trigger, name)


def start_final_counts(
    records: Records,
    checkpoint: str,
    windows: TimeWindows = TUMBLING_5S,
    grid: Grid = DEFAULT_GRID,
    lane_index: int = 3,
    on_error: str = "fail",
    close_after: str = DEFAULT_CLOSE_AFTER,
    servers: str | None = None,
    out_topic: str | None = None,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    landed_copies: bool = True,
    clock: str = "arrival",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Lane counts per zone and window of ``clock``, each window emitted once when it closes."""
    clocked, ts, dedupe = _clocked(records, clock, close_after, landed_copies)
    arrivals = position_arrivals(clocked, grid, lane_index, on_error, dedupe, keep=(ts,))
    result = window_bounds_ms(lane_counts(arrivals, windows, ts=ts))
    sinks = _sinks(console, console_rows, servers, out_topic, result_path,
                   count_framed_line, count_framed_line)
    return _start(result, "append", sinks, checkpoint, trigger, name)


def _event_watermarked(events: DataFrame, delay: str) -> DataFrame:
    return events.withWatermark("event_time", delay)


def start_watermarked_means(
    records: DataFrame,
    checkpoint: str,
    delay: str = "10 seconds",
    windows: TimeWindows = TUMBLING_5S,
    grid: Grid = DEFAULT_GRID,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Means per zone and event-time window, final once a ``delay`` watermark passes; late rows dropped.

    Landed copies are removed within the watermark on event time (copies
    carry the same event time).
    """
    events = emission_events(records, grid, dedupe=False)
    deduped = _event_watermarked(events, delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    result = zone_means(deduped, windows)
    sinks = _sinks(console, console_rows, None, None, result_path, emission_console_line, emission_result_value)
    return _start(result, "append", sinks, checkpoint, trigger, name)


def start_watermarked_counts(
    records: DataFrame,
    checkpoint: str,
    delay: str = "10 seconds",
    windows: TimeWindows = TUMBLING_5S,
    grid: Grid = DEFAULT_GRID,
    lane_index: int = 3,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Lane counts per zone and event-time window, final once a ``delay`` watermark passes."""
    events = position_events(records, grid, lane_index=lane_index, dedupe=False)
    deduped = _event_watermarked(events, delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    result = lane_counts(deduped, windows)
    sinks = _sinks(console, console_rows, None, None, result_path, count_console_line, count_result_value)
    return _start(result, "append", sinks, checkpoint, trigger, name)


def start_window_summaries(
    records: DataFrame,
    checkpoint: str,
    feed: str = "ems",
    delay: str = "10 seconds",
    windows: TimeWindows = TUMBLING_5S,
    grid: Grid = DEFAULT_GRID,
    result_path: str | None = None,
    console: bool = True,
    console_rows: int | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """The per-window Python summaries of ``window_function_apply`` on a stream.

    Event-time windows close when a ``delay`` watermark passes their end;
    each group's summary is emitted once. Landed copies are removed within
    the same watermark.
    """
    from pyspark.sql import functions as F

    from roadgrid.operators.apply import stream_apply_window
    from roadgrid.plans.windowing import (
        RESULT_SCHEMA,
        SUMMARY_SCHEMA,
        describe_emissions,
        describe_positions,
        merge_pieces,
        summarize_piece,
    )

    if feed == "ems":
        events, keys, describe = emission_events(records, grid, dedupe=False), ["zone"], describe_emissions
    elif feed == "fcd":
        events, keys, describe = position_events(records, grid, dedupe=False), ["lane", "zone"], describe_positions
    else:
        raise ValueError(f"feed must be 'ems' or 'fcd', got {feed!r}")
    deduped = _event_watermarked(events, delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    result = stream_apply_window(deduped, keys, windows, "event_time", describe, RESULT_SCHEMA,
                                 partial=summarize_piece, partial_schema=SUMMARY_SCHEMA, merge=merge_pieces)
    sinks = _sinks(console, console_rows, None, None, result_path,
                   lambda d: F.concat_ws(" ", *[F.col(c).cast("string") for c in d.columns]), None)
    return _start(result, "append", sinks, checkpoint, trigger, name)


class LateRows(StreamingQueryListener):
    """Reports and keeps how many rows each micro-batch left out because they came behind the watermark.

    Rows of one task, window and key count as one, as they are added up first.

    Add it to ``spark.streams`` before the query starts. The counts are the
    names of empty files in the query's checkpoint folder, so they cover every
    micro-batch of every run on that checkpoint.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.folder = f"{checkpoint.rstrip('/')}/late_rows"
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if late:
            logging.getLogger(__name__).warning("micro-batch %s lost %s rows behind the watermark", progress.batchId, late)
            fs, path = file_system(self.spark, f"{self.folder}/{progress.id}_{progress.batchId}_{late}")
            fs.create(path, True).close()

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def rows_behind_watermark(query: StreamingQuery, late_rows: LateRows) -> int:
    """Rows that a finished query left out behind the watermark, in this run and earlier ones."""
    if not late_rows.ended[str(query.runId)].wait(600):
        raise TimeoutError("the end of the query was not reported, so its late rows are not known")
    fs, folder = file_system(late_rows.spark, late_rows.folder)
    batches: dict[str, int] = {}
    for status in fs.listStatus(folder) if fs.exists(folder) else ():
        query_id, batch, late = status.getPath().getName().split("_")
        if query_id == str(query.id):
            batches[batch] = max(int(late), batches.get(batch, 0))  # a micro-batch can run again after a crash
    return sum(batches.values())


def stream_watermark_ms(query: StreamingQuery) -> int | None:
    """The event-time watermark a stopped or finished query reached, in epoch milliseconds."""
    import datetime as dt

    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    stamp = dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    return int(stamp.timestamp() * 1000)


def open_windows(batch_result: DataFrame, watermark_ms: int | None) -> DataFrame:
    """Rows of a batch result (epoch-ms bounds) for windows a stream has not closed yet.

    After a bounded replay (``availableNow``) a closed-window stream keeps
    the windows ending after its final watermark open. Computing those
    from the same input as a batch job and emitting them once completes
    the result: every window, the last included, each exactly once.
    """
    from pyspark.sql import functions as F

    if watermark_ms is None:
        return batch_result
    return batch_result.where(F.col("window_end") > F.lit(int(watermark_ms)))
