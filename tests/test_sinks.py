"""Sources and sinks that need no broker: options, payloads, console and table writes."""

import os

import pytest
from pyspark.sql import functions as F

from roadgrid.operators.formats import count_result_value
from roadgrid.operators.metrics import lane_counts
from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans.observations import position_events
from roadgrid.sources.messages import decode_lines, topic_stream_options
from roadgrid.streaming.sinks import ConsoleSink, TableSink, kafka_write_options, replay_payload, tee, topic_payload
from tests.helpers import FCD_TRACE, records, retimed


def test_topic_subscription_starts_at_earliest():
    opts = topic_stream_options("broker:9092", "fcd-raw", group_id="fcd-group", min_partitions=16)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "fcd-raw",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "kafka.group.id": "fcd-group",
        "minPartitions": "16",
    }
    with pytest.raises(ValueError):
        topic_stream_options("", "t")


def test_topic_write_waits_for_all_replicas():
    assert kafka_write_options("b:9092") == {"kafka.bootstrap.servers": "b:9092", "kafka.acks": "all", "kafka.linger.ms": "10"}


def test_payload_is_unkeyed_utf8_value(spark):
    counts = lane_counts(position_events(records(spark, retimed(FCD_TRACE))), TUMBLING_5S)
    payload = topic_payload(counts, count_result_value, topic="fcd-out")
    assert payload.schema.simpleString() == "struct<value:binary,topic:string>"
    values = sorted(bytes(r.value).decode("utf-8") for r in payload.collect())
    assert values == ["0;2024-01-01 00:00:00;2024-01-01 00:00:05;12;2;", "0;2024-01-01 00:00:00;2024-01-01 00:00:05;12_0;1;"]


def test_decoding_replaces_invalid_bytes(spark):
    # made-up record bytes: a Latin-1 byte that is not valid UTF-8, then valid multi-byte text
    raw = spark.createDataFrame(
        [(0, 1, None, bytearray(b"caf\xe9;x")), (0, 2, None, bytearray("straße;y".encode()))],
        "msg_partition int, msg_offset long, msg_ts timestamp, msg_value binary",
    )
    lines = [r.line for r in decode_lines(raw, "ems").orderBy("msg_offset").collect()]
    assert lines == ["caf�;x", "straße;y"]


def test_console_and_table_sinks_through_tee(spark, tmp_path, capfd):
    from roadgrid.streaming.sinks import latest_result

    df = spark.range(3).select(F.col("id").alias("n"))
    out = str(tmp_path / "table")
    write = tee([ConsoleSink(lambda d: F.format_string("row %d", F.col("n")), max_rows=5), TableSink(out)])
    write(df, 0)
    write(df.where("n > 0"), 1)
    printed = capfd.readouterr().out
    assert "row 0" in printed and "row 2" in printed
    assert sorted(r.n for r in latest_result(spark, out).collect()) == [1, 2]


def test_table_sink_skips_a_replayed_batch_and_never_overwrites(spark, tmp_path):
    out = str(tmp_path / "batches")
    sink = TableSink(out)
    sink.write(spark.range(2), 0)
    sink.write(spark.range(3), 1)
    sink.write(spark.range(5), 1)  # replayed after a restart: already complete, so skipped
    got = spark.read.parquet(out).groupBy("batch").count().orderBy("batch").collect()
    assert [(r.batch, r["count"]) for r in got] == [(0, 2), (1, 3)]
    os.makedirs(os.path.join(out, "batch=2"))  # left behind by a failed attempt
    with pytest.raises(RuntimeError, match="incomplete earlier write"):
        sink.write(spark.range(1), 2)
def test_replay_payload_addresses_each_record_to_its_run_topic(spark):
    values = spark.createDataFrame([(1, 1, "ems-a", "2024-01-01 00:00:01;1"), (2, 1, "ems-b", "1000;1")],
                                   "run_id long, line_no long, topic string, value string")
    got = sorted((r.topic, bytes(r.value).decode()) for r in replay_payload(values).collect())
    assert got == [("ems-a", "2024-01-01 00:00:01;1"), ("ems-b", "1000;1")]
    assert replay_payload(values).schema.simpleString() == (
        "struct<value:binary,topic:string,headers:array<struct<key:string,value:binary>>>")


def test_console_prints_every_row_unless_limited(spark, capsys):
    rows = spark.range(50).withColumnRenamed("id", "n")
    ConsoleSink(lambda d: F.format_string("row %d", F.col("n"))).write(rows)
    assert capsys.readouterr().out.splitlines() == [f"row {i}" for i in range(50)]
    ConsoleSink(lambda d: F.col("n").cast("string"), max_rows=3).write(rows)
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_table_sink_resumes_after_a_crash_during_a_write(spark, tmp_path):
    out = str(tmp_path / "batches")
    sink = TableSink(out)

    class Crash(Exception):
        pass

    def fail(batches):
        yield from batches
        raise Crash("made up for the test")

    sink.write(spark.range(2), 0)
    with pytest.raises(Exception, match="made up for the test"):
        sink.write(spark.range(3).repartition(1).mapInPandas(fail, "id long"), 1)
    assert spark.read.parquet(out).count() == 2
    sink.write(spark.range(3), 1)
    assert spark.read.parquet(out).count() == 5
