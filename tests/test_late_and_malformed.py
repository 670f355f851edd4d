"""Streams fed out of order, quarantined records, values that only look like numbers, and elapsed-time windows."""

import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadgrid.cli import main
from roadgrid.functions.fields import number
from roadgrid.plans.emissions import elapsed_time_emission_means, emissions_running_means
from roadgrid.plans.texts import zone_emission_running_text
from roadgrid.plans.traffic import lane_counts_processing_sliding, running_counts, traffic_final_counts_field1
from roadgrid.sources.messages import landed_message_stream
from roadgrid.streaming import latest_result
from roadgrid.streaming.jobs import start_running_counts
from tests.landed import position_records, write_batches

AVAILABLE_NOW = {"availableNow": True}


def test_running_stream_counts_records_that_arrive_much_later(spark, scratch):
    run = tempfile.mkdtemp(dir=scratch)
    newest, older = position_records(spark, [5000, 5001]), position_records(spark, [0, 1, 2, 3], start_offset=2)
    folder = os.path.join(run, "landed")
    write_batches(spark, [newest, older.union(newest)], folder)
    out = os.path.join(run, "out")
    start_running_counts(landed_message_stream(spark, folder, 1), os.path.join(run, "ck"), result_path=out,
                         console=False, trigger=AVAILABLE_NOW).awaitTermination()
    expected = running_counts(spark.read.parquet(folder))
    got = latest_result(spark, out).select(expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0 and got.count() > 0


def test_command_line_fails_for_rows_lost_in_any_micro_batch_or_run(spark, scratch):
    run = tempfile.mkdtemp(dir=scratch)
    folder = os.path.join(run, "landed")
    seconds = [[5000], [5100], [0, 1], [5200], [5300], [5400]]
    write_batches(spark, [position_records(spark, s, start_offset=10 * i) for i, s in enumerate(seconds)], folder)
    command = ["stream", "final-counts", "--landed", folder, "--checkpoint", os.path.join(run, "ck"),
               "--result", os.path.join(run, "out"), "--once", "--max-files", "1"]
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    try:
        for _ in range(2):
            with pytest.raises(SystemExit, match="came behind the watermark and are missing"):
                main(command)
    finally:
        spark.conf.unset(kept)


def test_line_breaks_end_no_number(spark):
    rows = spark.createDataFrame([("5.0",), ("5.0\r",), ("5.0\n",), ("5.0 ",), (" 5",)], "t string")
    assert [r[0] for r in rows.select(number(F.col("t"))).collect()] == [5.0, None, None, None, None]


def test_running_text_follows_the_running_means(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = zone_emission_running_text(spark, folder).collect()
    assert len(rows) == emissions_running_means(spark, folder).count()
    for r in rows:
        parts = r.value.split(";")
        assert len(parts) == 8 and int(parts[0]) == r.zone and parts[1] == f"{r.window_start:%Y-%m-%d %H:%M:%S}"


def test_sliding_counts_hold_every_record_five_times(spark, data_root):
    folder = os.path.join(data_root, "odd")
    total = lambda df: df.agg(F.sum("count")).first()[0]
    assert total(lane_counts_processing_sliding(spark, folder)) == 5 * total(traffic_final_counts_field1(spark, folder))


def test_elapsed_time_means(spark, data_root):
    folder = os.path.join(data_root, "odd")
    is_number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    records = {(r.msg_partition, r.msg_offset): bytes(r.msg_value).decode("utf-8", "replace")
               for r in spark.read.parquet(f"{folder}/ems_messages.parquet").collect()}
    windows = defaultdict(list)
    for line in records.values():
        f = line.split(";")
        if len(f) >= 20 and re.fullmatch("[0-9]{1,15}", f[0]) and all(is_number.fullmatch(f[i]) for i in (1, 2, 3, 4, 5, 18, 19)):
            windows[int(f[0]) // 5000 * 5000].append(float(f[1]))
    got = elapsed_time_emission_means(spark, folder).collect()
    assert got and {r.window_start for r in got} <= set(windows) and all(r.window_end == r.window_start + 5000 for r in got)
    for r in got:
        assert min(windows[r.window_start]) - 0.01 <= r.avg_CO <= max(windows[r.window_start]) + 0.01
