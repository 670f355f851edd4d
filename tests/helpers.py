"""Small made-up inputs shared by operator tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadgrid.sources.messages import MESSAGE_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EPOCH_START = 1704067200


def calendar(seconds: float) -> str:
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def records(spark: SparkSession, lines: list[str], arrival_seconds: list[float] | None = None,
            partition: int = 0) -> DataFrame:
    """Made-up landed records holding ``lines``, one offset each, arriving at the given seconds."""
    arrival_seconds = arrival_seconds or [float(i) for i in range(len(lines))]
    rows = [
        (partition, i, START + dt.timedelta(seconds=a), "topic", None, bytearray(line.encode()))
        for i, (line, a) in enumerate(zip(lines, arrival_seconds))
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def retimed(trace_lines: list[str]) -> list[str]:
    """Trace lines (elapsed seconds in field 0) with a calendar field 0 from START."""
    out = []
    for line in trace_lines:
        head, _, tail = line.partition(";")
        out.append(calendar(float(head)) + ";" + tail)
    return out


# Made-up emission trace body lines: CO, CO2, HC, NOx, PMx in fields 1-5, x and y in fields 18-19.
EMS_TRACE = [
    "0.00;1;10;0.5;2;0.25;;;;;;;;;;;;;100;100",
    "1.00;3;30;1.5;4;0.75;;;;;;;;;;;;;200;200",
    "2.00;7;70;3.5;8;1.75;;;;;;;;;;;;;13000;19000",
    "5.00;5;50;2.5;6;1.25;;;;;;;;;;;;;100;100",
]

# Made-up position trace body lines: angle in field 1, lane in field 3, x and y in fields 8-9.
FCD_TRACE = [
    "0.00;;;;;;;;;",
    "1.00;90;;12#0_0;;;;;100;100",
    "2.00;45;;12#3_1;;;;;200;200",
    "3.00;90;;12_0;;;;;100;100",
]
