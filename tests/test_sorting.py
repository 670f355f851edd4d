"""Streams with two outputs: every record or line is used or set aside, once, also over several runs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadgrid.cli import main
from roadgrid.operators.records import RECORD_KEY
from roadgrid.plans.observations import emission_arrivals, emission_events, position_arrivals, position_events
from roadgrid.streaming.sinks import replay_payload, topic_payload
from tests.landed import write_batches


def add_file(spark, rows, folder, number):
    """Put one more file into a folder that a stream reads."""
    staging = tempfile.mkdtemp(dir=os.path.dirname(folder))
    (path,) = write_batches(spark, [rows], os.path.join(staging, "files"))
    os.makedirs(folder, exist_ok=True)
    os.replace(path, os.path.join(folder, f"file-{number}.parquet"))


@pytest.mark.parametrize("feed, use, used", [
    ("ems", "complete", emission_arrivals), ("fcd", "complete", position_arrivals), ("ems", "timed", emission_events), ("fcd", "timed", position_events),
])
def test_used_and_malformed_records_are_all_records(spark, data_root, scratch, feed, use, used):
    run = tempfile.mkdtemp(dir=scratch)
    records = spark.read.parquet(os.path.join(data_root, "odd", f"{feed}_messages.parquet"))
    folder, usable, malformed = (os.path.join(run, name) for name in ("landed", "usable", "malformed"))
    for number, part in enumerate(records.randomSplit([1.0, 1.0], 7)):
        add_file(spark, part, folder, number)
        assert main(["check-records", feed, "--use", use, "--landed", folder, "--usable", usable, "--malformed", malformed,
                     "--checkpoint", os.path.join(run, "ck"), "--once"]) == 0
    good, bad = spark.read.parquet(usable), spark.read.parquet(malformed)
    assert good.count() + bad.count() == records.count() and bad.count() > 0
    keys = lambda rows: {tuple(r) for r in rows.select(*RECORD_KEY).collect()}
    assert keys(good) == keys(used(records)) and keys(good).isdisjoint(keys(bad))
    assert {r.batch for r in good.select("batch").distinct().collect()} == {r.batch for r in bad.select("batch").distinct().collect()}
    assert bad.where("reason is null").count() == 0


def test_records_that_are_sent_again_have_equal_headers(spark):
    rows = spark.createDataFrame([(i, i, "t", f"line {i}") for i in range(4)], "run_id long, line_no long, topic string, value string")
    headers = lambda df: sorted(tuple((h.key, bytes(h.value)) for h in r.headers) for r in df.collect())
    for payload in (replay_payload, lambda df: topic_payload(df, lambda d: F.col("value"), batch_id=3)):
        first, again = headers(payload(rows)), headers(payload(rows.repartition(3)))
        assert first == again and len(set(first)) == 4
