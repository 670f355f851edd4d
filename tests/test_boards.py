"""Stored tables that streams keep current equal the batch result, and do not grow with the micro-batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans import vehicles
from roadgrid.plans.emissions import running_means
from roadgrid.plans.traffic import running_counts
from roadgrid.sources.messages import landed_message_stream
from roadgrid.streaming import boards
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import calendar, records
from tests.landed import write_batches


def fcd(second, vehicle, lane="12#1", x="100", speed="5"):
    """A made-up position line."""
    return f"{calendar(second)};90;{vehicle};{lane};0;0;{speed};car;{x};100"


def ems(second, vehicle, co="1"):
    """A made-up emission line."""
    return f"{calendar(second)};{co};2;3;4;5;0;e;0;0;{vehicle};12#1;0;0;r;5;car;0;100;100"


FCD = [
    [fcd(9, "a"), fcd(3, "b"), fcd(3, "b", speed="7")],
    [fcd(4, "a", "late#0"), fcd(4000, "b", "13#2"), "", fcd(5, "")],
    [fcd(9, "a", "14"), fcd(1, "c", speed="n/a"), fcd(2, "c", x="no number")],
]
EMS = [[ems(9, "a")], [ems(9, "a", "7"), ems(4000, "b", "x")], [ems(77, "d"), "short;line"]]


@pytest.fixture
def landed(spark, scratch):
    """Both feeds in three files each, the second file landed twice."""
    folder = tempfile.mkdtemp(dir=scratch)
    found = {}
    for feed, batches in (("fcd", FCD), ("ems", EMS)):
        frames = [records(spark, lines, partition=i) for i, lines in enumerate(batches)]
        write_batches(spark, [*frames, frames[1]], f"{folder}/{feed}")
        found[feed] = f"{folder}/{feed}"
    return folder, found


def run(start, *streams, folder):
    start(*streams, f"{folder}/checkpoint", f"{folder}/board", trigger={"availableNow": True}).awaitTermination()


def test_last_positions_follow_the_newest_event(spark, landed):
    folder, path = landed
    run(boards.start_last_positions, landed_message_stream(spark, path["fcd"], 1), folder=folder)
    board = vehicles.last_position_columns(boards.last_positions_board(f"{folder}/board").read(spark))
    got = {r.vehicle_id: (r.event_time.timestamp() % 86400, r.lane, r.speed) for r in board.collect()}
    assert got == {"a": (9, "14", 5), "b": (4000, "13", 5), "c": (1, "12", None)}


def test_observations_join_both_feeds(spark, landed):
    folder, path = landed
    run(boards.start_vehicle_observations, *(landed_message_stream(spark, path[f], 1) for f in ("ems", "fcd")), folder=folder)
    board = vehicles.observation_columns(boards.observations_board(f"{folder}/board").read(spark))
    got = {(r.vehicle_id, r.event_time.timestamp() % 86400): (r.has_position, r.has_emissions, r.speed, r.CO) for r in board.collect()}
    assert got == {
        ("a", 4): (True, False, 5, None), ("a", 9): (True, True, 5, 1), ("b", 3): (True, False, 5, None), ("b", 4000): (True, True, 5, None),
        ("c", 1): (True, False, None, None), ("c", 2): (True, False, 5, None), ("d", 77): (False, True, None, 1),
    }


@pytest.mark.parametrize("feed", ["ems", "fcd"])
def test_changed_windows_make_the_whole_running_result(spark, landed, feed):
    folder, path = landed
    start, board, batch = {
        "ems": (boards.start_current_means, boards.means_board, running_means),
        "fcd": (boards.start_current_counts, boards.counts_board, running_counts),
    }[feed]
    run(start, landed_message_stream(spark, path[feed], 1), folder=folder)
    want = batch(spark.read.parquet(path[feed]))
    assert_same_rows(spark_rows(board(f"{folder}/board").read(spark).select(want.columns)), spark_rows(want))


def test_storage_does_not_grow_with_writes(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch) + "/board"
    board = boards.Board(path, ["k"], boards.newest("v"), F.col("k") % 4)
    for i in range(6):
        board.write(spark.createDataFrame([(k, i) for k in range(8)], "k long, v long"))
    board.write(spark.createDataFrame([(1, 99)], "k long, v long"))
    files = [f for _, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * 4
    again = boards.Board(path, ["k"], boards.newest("v"), F.col("k") % 4)
    again.write(spark.createDataFrame([], "k long, v long"))
    assert sorted(map(tuple, again.read(spark).collect())) == [(k, 99 if k == 1 else 5) for k in range(8)]


def test_windows_are_tumbling_too(spark, landed):
    folder, path = landed
    boards.start_current_counts(landed_message_stream(spark, path["fcd"]), f"{folder}/checkpoint", f"{folder}/board", TUMBLING_5S,
                                trigger={"availableNow": True}).awaitTermination()
    want = running_counts(spark.read.parquet(path["fcd"]), TUMBLING_5S)
    assert_same_rows(spark_rows(boards.counts_board(f"{folder}/board").read(spark).select(want.columns)), spark_rows(want))
