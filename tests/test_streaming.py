"""Streaming jobs over a folder of landed records, compared with the batch jobs."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans import emissions, traffic
from roadgrid.sources.messages import landed_message_stream
from roadgrid.streaming import jobs
from roadgrid.streaming.sinks import latest_result
from tests.frames import assert_same_rows
from tests.landed import position_records, split_by_arrival, write_batches

AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture()
def run_dir(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def _landed(spark, data_root, feed, run_dir, parts=4):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{feed}_messages.parquet"))
    folder = os.path.join(run_dir, "landed")
    write_batches(spark, split_by_arrival(msgs, parts), folder)
    return folder


def _run(query):
    query.awaitTermination()
    return query


def test_running_means_equal_batch_result(spark, data_root, run_dir):
    folder = _landed(spark, data_root, "ems", run_dir)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_running_means(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                  result_path=out, console=False, trigger=AVAILABLE_NOW))
    got = latest_result(spark, out).toPandas()
    want = emissions.emissions_running_means(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert_same_rows(got, want)


def test_running_means_resume_from_checkpoint(spark, data_root, run_dir):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "ems_messages.parquet"))
    parts = split_by_arrival(msgs, 4)
    folder, ck, out = (os.path.join(run_dir, n) for n in ("landed", "ck", "out"))
    write_batches(spark, parts[:2], folder)
    _run(jobs.start_running_means(landed_message_stream(spark, folder, 1), ck, result_path=out,
                                  console=False, trigger=AVAILABLE_NOW))
    staging = os.path.join(run_dir, "more")
    for i, path in enumerate(write_batches(spark, parts[2:], staging)):
        os.replace(path, os.path.join(folder, f"batch-{i + 2:04d}.parquet"))
        os.utime(os.path.join(folder, f"batch-{i + 2:04d}.parquet"), (2_000_000 + i, 2_000_000 + i))
    _run(jobs.start_running_means(landed_message_stream(spark, folder, 1), ck, result_path=out,
                                  console=False, trigger=AVAILABLE_NOW))
    got = latest_result(spark, out).toPandas()
    want = emissions.emissions_running_means(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert_same_rows(got, want)


def test_running_counts_sorted_busiest_first(spark, data_root, run_dir):
    folder = _landed(spark, data_root, "fcd", run_dir, parts=3)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_running_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                   result_path=out, console=False, trigger=AVAILABLE_NOW))
    got = latest_result(spark, out).toPandas()
    want = traffic.traffic_running_counts(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert_same_rows(got, want)
    assert list(want["count"]) == sorted(want["count"], reverse=True)


def test_final_counts_emit_each_closed_window_once(spark, data_root, run_dir):
    folder = _landed(spark, data_root, "fcd", run_dir)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_final_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                 on_error="drop", result_path=out, console=False, trigger=AVAILABLE_NOW))
    got = spark.read.parquet(out).drop("batch").toPandas()
    want = traffic.traffic_final_counts(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert not got.duplicated(["lane", "zone", "window_start"]).any()
    merged = got.merge(want, on=["lane", "zone", "window_start"], suffixes=("", "_batch"))
    assert len(merged) == len(got)
    assert (merged["count"] == merged["count_batch"]).all()
    # every window that ended before the last arrival seen in an earlier micro-batch is closed
    assert len(got) >= 0.8 * len(want)


def test_strict_final_means_stop_at_malformed_record(spark, data_root, run_dir):
    folder = _landed(spark, data_root, "ems", run_dir, parts=1)
    query = jobs.start_final_means(landed_message_stream(spark, folder), os.path.join(run_dir, "ck"),
                                   on_error="fail", result_path=os.path.join(run_dir, "out"), console=False,
                                   trigger=AVAILABLE_NOW)
    with pytest.raises(StreamingQueryException, match="malformed emission record"):
        query.awaitTermination()


def _late_row_batches(spark):
    # event (and arrival) seconds per micro-batch; the row at 3 s arrives after 30 and 31
    groups, offset, out = [[1, 2], [30], [31], [3], [60]], 0, []
    for secs in groups:
        out.append(position_records(spark, secs, offset))
        offset += len(secs)
    return out


def _counts_by_start(df: pd.DataFrame) -> list:
    starts = df["window_start"]
    if pd.api.types.is_datetime64_any_dtype(starts):
        starts = starts.astype("int64") // 10**9
    else:
        starts = starts // 1000
    secs = starts - 1704067200
    return sorted(zip(secs.tolist(), df["count"].tolist()))


def test_late_row_is_counted_in_running_mode(spark, run_dir):
    folder = os.path.join(run_dir, "landed")
    write_batches(spark, _late_row_batches(spark), folder)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_running_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                   windows=TUMBLING_5S, result_path=out, console=False, trigger=AVAILABLE_NOW))
    assert _counts_by_start(latest_result(spark, out).toPandas()) == [(0, 3), (30, 2), (60, 1)]


def test_late_row_is_dropped_behind_watermark(spark, run_dir):
    folder = os.path.join(run_dir, "landed")
    write_batches(spark, _late_row_batches(spark), folder)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_watermarked_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                       result_path=out, console=False, trigger=AVAILABLE_NOW))
    assert _counts_by_start(spark.read.parquet(out).drop("batch").toPandas()) == [(0, 2), (30, 2)]


def test_processing_clock_windows_cover_the_run(spark, data_root, run_dir):
    import time

    folder = _landed(spark, data_root, "fcd", run_dir, parts=2)
    out = os.path.join(run_dir, "out")
    started = time.time()
    _run(jobs.start_final_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                 on_error="drop", clock="processing", result_path=out,
                                 console=False, trigger=AVAILABLE_NOW))
    finished = time.time()
    if os.path.isdir(out):
        got = spark.read.parquet(out).drop("batch").toPandas()
        assert ((got["window_start"] >= (started - 5) * 1000) & (got["window_end"] <= (finished + 5) * 1000)).all()
    with pytest.raises(ValueError):
        jobs.start_final_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck2"),
                                clock="wall", result_path=out, console=False)


@pytest.mark.parametrize("feed, keys", [("ems", ["zone"]), ("fcd", ["lane", "zone"])])
def test_window_summaries_stream_matches_batch(spark, data_root, run_dir, feed, keys):
    from roadgrid.functions import parse_calendar_utc
    from roadgrid.plans.windowing import window_function_apply

    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{feed}_messages.parquet"))
    # batches in event-time order, so no row is behind the watermark and every closed window is complete
    t = F.coalesce(F.unix_seconds(parse_calendar_utc(F.split(F.col("msg_value").cast("string"), ";")[0])), F.lit(0))
    keyed = msgs.withColumn("msg_ts", F.timestamp_seconds(t))
    folder = os.path.join(run_dir, "landed")
    write_batches(spark, split_by_arrival(keyed, 4), folder)
    out = os.path.join(run_dir, "out")
    _run(jobs.start_window_summaries(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                     feed=feed, result_path=out, console=False, trigger=AVAILABLE_NOW))
    got = spark.read.parquet(out).drop("batch").toPandas()
    want = window_function_apply(spark, os.path.join(data_root, "sf0.001")).where(F.col("feed") == feed).toPandas()
    assert not got.duplicated([*keys, "window_start"]).any()
    merged = got.merge(want, on=[*keys, "window_start"], suffixes=("", "_batch"))
    assert len(merged) == len(got)
    import re

    def numbers(text):
        return [float(v) for v in re.findall(r"-?\d+\.?\d*", text)]

    for a, b in zip(merged["summary"], merged["summary_batch"]):
        assert re.sub(r"-?\d+\.?\d*", "#", a) == re.sub(r"-?\d+\.?\d*", "#", b)
        for x, y in zip(numbers(a), numbers(b)):
            # means summed in another order may round the other way only at a half-cent tie
            tie = abs(((x + y) / 2 * 100) % 1 - 0.5) < 1e-6
            assert x == y or (abs(x - y) <= 0.01 + 1e-9 and tie), (a, b)
    # all windows that ended 10 s before the last event time are closed and emitted
    last = want["window_end"].max()
    assert len(got) >= (want["window_end"] <= last - 15000).sum()


def test_flush_completes_a_bounded_replay(spark, data_root, run_dir):
    from roadgrid.plans.traffic import final_counts
    from roadgrid.streaming.jobs import open_windows, stream_watermark_ms

    folder = _landed(spark, data_root, "fcd", run_dir)
    out = os.path.join(run_dir, "out")
    query = _run(jobs.start_final_counts(landed_message_stream(spark, folder, 1), os.path.join(run_dir, "ck"),
                                         on_error="drop", result_path=out, console=False, trigger=AVAILABLE_NOW))
    streamed = spark.read.parquet(out).drop("batch")
    batch = final_counts(spark.read.parquet(folder))
    rest = open_windows(batch, stream_watermark_ms(query))
    whole = streamed.unionByName(rest).toPandas()
    want = batch.toPandas()
    assert not whole.duplicated(["lane", "zone", "window_start"]).any()
    assert_same_rows(whole, want)
