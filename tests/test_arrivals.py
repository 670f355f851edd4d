"""Closed windows over several topic partitions, and records known by ranges of offsets."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgrid.cli import main
from roadgrid.operators.formats import window_bounds_ms
from roadgrid.operators.metrics import zone_means
from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans.emissions import final_means
from roadgrid.plans.observations import emission_arrivals
from roadgrid.plans.traffic import final_counts
from roadgrid.sources.messages import landed_message_stream, topic_stream_options
from roadgrid.streaming.arrivals import add_seen, with_own_clocks
from roadgrid.streaming.jobs import start_running_counts
from tests.frames import assert_same_rows
from tests.landed import position_records, write_batches


def test_seen_numbers_are_kept_as_ranges():
    seen, edges = set(), np.zeros(0, dtype=np.int64)
    made_up = np.random.default_rng(4)
    for _ in range(50):
        numbers = made_up.integers(0, 120, 15)
        new, edges = add_seen(edges, numbers)
        assert sorted(numbers[new]) == sorted(set(numbers.tolist()) - seen)
        seen |= set(numbers.tolist())
        assert [n for n in range(121) if np.searchsorted(edges, n, side="right") % 2] == sorted(seen)
    assert list(add_seen(np.array([0, 5]), np.array([5, 7, 6]))[1]) == [0, 8]


@pytest.mark.parametrize("kind, feed, batch", [("final-counts", "fcd", final_counts), ("final-means", "ems", final_means)])
def test_final_windows_are_whole_with_one_file_for_each_partition(spark, data_root, scratch, kind, feed, batch):
    run = tempfile.mkdtemp(dir=scratch)
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{feed}_messages.parquet"))
    partitions = sorted(r[0] for r in records.select("msg_partition").distinct().collect())
    assert len(partitions) > 1
    # one partition after the other; the last file lands old records a second time
    files = [records.where(F.col("msg_partition") == p) for p in partitions] + [records.orderBy("msg_ts").limit(50)]
    folder, out = os.path.join(run, "landed"), os.path.join(run, "out")
    write_batches(spark, files, folder)
    assert main(["stream", kind, "--landed", folder, "--checkpoint", os.path.join(run, "ck"), "--result", out,
                 "--once", "--max-files", "1", "--finish"]) == 0
    written = spark.read.parquet(out)
    assert written.where("batch >= 0").count() > 0
    want = batch(spark.read.parquet(folder)).toPandas()
    keys = [c for c in want.columns if not c.startswith("avg_")]
    got = written.toPandas()[want.columns].sort_values(keys, ignore_index=True)
    want = want.sort_values(keys, ignore_index=True)
    assert_same_rows(got[keys], want[keys])
    if kind == "final-means":  # a mean between two cents may be rounded either way
        exact = window_bounds_ms(zone_means(emission_arrivals(records), TUMBLING_5S, ts="msg_ts")).toPandas()
        exact, means = exact.sort_values(keys, ignore_index=True), want.columns.difference(keys)
        assert (got[means].isna() == exact[means].isna()).all(axis=None)
        assert ((got[means] - exact[means]).abs().fillna(0) < 0.005 + 1e-9).all(axis=None)
    else:
        assert_same_rows(got, want)


def test_state_of_seen_records_stays_small(spark, scratch):
    run = tempfile.mkdtemp(dir=scratch)
    folder = os.path.join(run, "landed")
    write_batches(spark, [position_records(spark, list(range(100 * i, 100 * i + 120)), start_offset=100 * i) for i in range(3)], folder)
    query = start_running_counts(landed_message_stream(spark, folder, 1), os.path.join(run, "ck"), result_path=os.path.join(run, "out"),
                                 console=False, trigger={"availableNow": True})
    query.awaitTermination()
    rows = {o["operatorName"]: o["numRowsTotal"] for o in query.lastProgress["stateOperators"]}
    assert rows["applyInPandasWithState"] == 1


def test_clocks_need_the_earliest_watermark(spark, scratch):
    policy = "spark.sql.streaming.multipleWatermarkPolicy"
    spark.conf.set(policy, "max")
    try:
        with pytest.raises(ValueError, match="fastest"):
            with_own_clocks([spark.range(1)], "id", "1 second")
    finally:
        spark.conf.unset(policy)


def test_one_partition_of_a_topic():
    options = topic_stream_options("host:9092", "cars", partition=3)
    assert options["assign"] == '{"cars": [3]}' and "subscribe" not in options
