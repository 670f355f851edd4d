"""Operators on small hand-computed inputs."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadgrid.operators.formats import (
    count_console_line,
    count_framed_line,
    count_result_value,
    emission_console_line,
    emission_framed_line,
    emission_result_value,
    window_bounds_ms,
)
from roadgrid.operators.metrics import lane_counts, zone_means
from roadgrid.operators.ranking import rank_busiest
from roadgrid.operators.records import keep_or_fail, parse_emissions, record_lines
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S, TimeWindows
from roadgrid.plans.emissions import final_means
from roadgrid.plans.observations import emission_events, position_events
from roadgrid.plans.traffic import final_counts
from roadgrid.sources.traces import scan_trace_file
from tests.helpers import EMS_TRACE, EPOCH_START, FCD_TRACE, records, retimed


def _window_starts(spark, t, windows):
    df = spark.createDataFrame([(t,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    got = windows.assign(df, "ts").select(F.unix_seconds(windows.start()).alias("s")).collect()
    return sorted(r.s for r in got)


@pytest.mark.parametrize(
    "t,size,slide,starts",
    [(7, 5, 1, [3, 4, 5, 6, 7]), (7, 5, 2, [4, 6]), (7, 5, None, [5]), (6, 2, 5, [5]), (7, 2, 5, []), (8, 2, 5, [])],
)
def test_window_membership(spark, t, size, slide, starts):
    assert _window_starts(spark, t, TimeWindows(size, slide)) == starts


def test_window_lengths_must_be_positive():
    with pytest.raises(ValueError):
        TimeWindows(0)
    with pytest.raises(ValueError):
        TimeWindows(5, -1)


def _ems_events(spark):
    return emission_events(records(spark, retimed(EMS_TRACE)))


def test_tumbling_zone_means(spark):
    got = zone_means(_ems_events(spark), TUMBLING_5S).toPandas()
    got["s"] = got["window_start"].astype("int64") // 10**9 - EPOCH_START
    rows = sorted(zip(got.zone, got.s, got.avg_CO, got.avg_CO2, got.avg_HC, got.avg_NOx, got.avg_PMx))
    assert rows == [(0, 0, 2.0, 20.0, 1.0, 3.0, 0.5), (0, 5, 5.0, 50.0, 2.5, 6.0, 1.25), (10, 0, 7.0, 70.0, 3.5, 8.0, 1.75)]


def test_sliding_zone_means_row_count(spark):
    assert zone_means(_ems_events(spark), SLIDING_5S_BY_1S).count() == 15


def test_sliding_counts_sum_to_rows_times_size_over_slide(spark):
    events = position_events(records(spark, retimed(FCD_TRACE)))
    counts = lane_counts(events, SLIDING_5S_BY_1S)
    assert counts.agg(F.sum("count")).first()[0] == events.count() * 5


def test_lane_counts_on_field3_and_field1(spark):
    msgs = records(spark, retimed(FCD_TRACE))
    by_lane = lane_counts(position_events(msgs), TUMBLING_5S).select("lane", "zone", "count").collect()
    assert sorted(map(tuple, by_lane)) == [("12", 0, 2), ("12_0", 0, 1)]
    by_angle = lane_counts(position_events(msgs, lane_index=1), TUMBLING_5S).select("lane", "count").collect()
    assert sorted(map(tuple, by_angle)) == [("45", 1), ("90", 2)]


def test_result_text_forms(spark):
    means = zone_means(_ems_events(spark), TUMBLING_5S).where("zone = 0").orderBy("window_start").limit(1)
    row = means.select(emission_result_value(means), emission_console_line(means)).first()
    assert row[0] == "0;2024-01-01 00:00:00;2024-01-01 00:00:05;2.0;20.0;1.0;3.0;0.5"
    assert row[1] == ("Zone: 0, Window Start: 2024-01-01 00:00:00, Window End: 2024-01-01 00:00:05, "
                      "Avg CO: 2.0, Avg CO2: 20.0, Avg HC: 1.0, Avg NOx: 3.0, Avg PMx: 0.5")
    counts = lane_counts(position_events(records(spark, retimed(FCD_TRACE))), TUMBLING_5S).where("lane = '12'")
    row = counts.select(count_result_value(counts), count_console_line(counts)).first()
    assert row[0] == "0;2024-01-01 00:00:00;2024-01-01 00:00:05;12;2;"
    assert row[1] == "Zone: 0, Window Start: 2024-01-01 00:00:00, Window End: 2024-01-01 00:00:05, Lane: 12, Count: 2"


def test_null_mean_leaves_an_empty_field(spark):
    lines = ["2024-01-01 00:00:01;n/a;10;1;1;1;;;;;;;;;;;;;100;100"]
    means = zone_means(emission_events(records(spark, lines)), TUMBLING_5S)
    assert means.select(emission_result_value(means)).first()[0] == "0;2024-01-01 00:00:00;2024-01-01 00:00:05;;10.0;1.0;1.0;1.0"


def test_framed_text_forms(spark):
    # elapsed-time windows: arrival at 0-2 s and 5 s after the epoch
    ems = records(spark, retimed(EMS_TRACE), arrival_seconds=[0, 1, 2, 5])
    ems = ems.withColumn("msg_ts", F.timestamp_seconds(F.unix_seconds("msg_ts") - EPOCH_START))
    means = final_means(ems).where("zone = 0 AND window_start = 0")
    assert means.select(emission_framed_line(means)).first()[0] == (
        "|Zone: 0;\tWindowStart: 0;\tWindowEnd: 5000;\tCO: 2.0;\tCO2: 20.0;\tHC: 1.0;\tNOx: 3.0;\tPMx: 0.5|"
    )
    fcd = records(spark, retimed(FCD_TRACE), arrival_seconds=[0, 1, 2, 3])
    fcd = fcd.withColumn("msg_ts", F.timestamp_seconds(F.unix_seconds("msg_ts") - EPOCH_START))
    counts = final_counts(fcd).where("lane = '12'")
    assert counts.select(count_framed_line(counts)).first()[0] == (
        "|Zone: 0;\tWindowStart:0;\tWindowEnd: 5000;\tLane: 12;\tCount: 2|"
    )


def test_window_bounds_in_milliseconds(spark):
    means = window_bounds_ms(zone_means(_ems_events(spark), TUMBLING_5S))
    assert all(r.window_end - r.window_start == 5000 for r in means.collect())


def test_bad_records_are_quarantined_or_fatal(spark):
    lines = ["2024-01-01 00:00:01;1;1;1;1;1;;;;;;;;;;;;;1;1", "2024-01-01 00:00:02;abc;1;1;1;1;;;;;;;;;;;;;1;1", "short;1"]
    parsed = parse_emissions(record_lines(records(spark, lines)))
    kept = keep_or_fail(parsed, F.col("n_fields") >= 20, "drop", "emission")
    assert kept.count() == 2
    assert kept.where(F.col("CO").isNull()).count() == 1
    with pytest.raises(Exception, match="malformed emission record at partition 0 offset 2"):
        keep_or_fail(parsed, F.col("n_fields") >= 20, "fail", "emission").collect()
    with pytest.raises(ValueError):
        keep_or_fail(parsed, F.lit(True), "ignore", "emission")


def test_rank_busiest_equals_global_row_number(spark):
    rng = random.Random(5)
    rows = []
    for w in range(40):
        for zone in range(-1, 4):
            for lane in ["a", "B", "a b", "-12", ":j1_0", "b"]:
                if rng.random() < 0.6:
                    rows.append((lane, zone, w * 5, w * 5 + 5, rng.choice([1, 1, 1, 2, 2, 3, 7])))
    df = spark.createDataFrame(rows, "lane string, zone int, s long, e long, count long").select(
        "lane", "zone", F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds("e").alias("window_end"), "count"
    )
    got = rank_busiest(df).toPandas().sort_values("position").reset_index(drop=True)
    order = Window.orderBy(F.desc("count"), "window_start", "zone", "lane")
    want = df.withColumn("position", F.row_number().over(order)).toPandas().sort_values("position").reset_index(drop=True)
    assert list(got["position"]) == list(range(1, len(rows) + 1))
    pd.testing.assert_frame_equal(got[want.columns.tolist()], want, check_dtype=False)


def test_scan_trace_file_skips_only_the_header(spark, scratch, tmp_path):
    folder = tmp_path / "traces"
    folder.mkdir()
    (folder / "a.csv").write_text("step;co\n0.00;1\n1.00;2 \n")
    (folder / "b.csv").write_text("step;co\r\n5.00;\"3\"\r\n")
    got = sorted(r.line for r in scan_trace_file(spark, str(folder)).collect())
    assert got == ["0.00;1", "1.00;2 ", '5.00;"3"']


def test_parse_delimited_by_spec(spark):
    from roadgrid.operators.records import normalize_lane, parse_delimited

    lines = spark.createDataFrame([("1500;12#3_0;x;2.5",), ("abc;;",), ("7",)], "line string")
    spec = [(0, "t", "elapsed_ms"), (1, "lane", "lane"), (2, "tag", "string"), (3, "v", "double")]
    got = [tuple(r) for r in parse_delimited(lines, spec).select("lane", "tag", "v", "n_fields", F.unix_millis("t")).collect()]
    assert got == [("12", "x", 2.5, 4, 1500), ("", "", None, 3, None), (None, None, None, 1, 7)]
    with pytest.raises(ValueError):
        parse_delimited(lines, [(0, "t", "int")])
    lanes = spark.createDataFrame([("12#3_0",), (":j1_0",)], "lane string")
    assert [r.lane for r in normalize_lane(lanes).collect()] == ["12", ":j1_0"]


def test_elapsed_ms_event_time(spark):
    from roadgrid.operators.windows import with_event_time

    df = spark.createDataFrame([(1500,), (1000,)], "ms long")
    got = [r.s for r in with_event_time(df, "ms").select(F.unix_millis("event_time").alias("s")).collect()]
    assert got == [1500, 1000]


def test_processing_windows_over_an_injected_clock(spark):
    from roadgrid.operators.windows import processing_clock

    df = spark.range(10).select(F.timestamp_seconds("id").alias("clock"), F.lit("12").alias("lane"), F.lit(0).alias("zone"))
    counts = lane_counts(processing_clock(df, clock="clock"), TimeWindows(2, 5), ts="proc_time")
    got = sorted((r.s, r.e, r["count"]) for r in counts.select(
        F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "count").collect())
    assert got == [(0, 2, 2), (5, 7, 2)]


def test_wall_clock_puts_one_run_in_one_window(spark):
    from roadgrid.operators.windows import processing_clock

    df = spark.range(50).select(F.lit("12").alias("lane"), F.lit(0).alias("zone"))
    counts = lane_counts(processing_clock(df), TUMBLING_5S, ts="proc_time").collect()
    assert len(counts) == 1 and counts[0]["count"] == 50
