"""Building landed-record folders for streaming tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.sources.messages import MESSAGE_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_batches(spark: SparkSession, batches: list[DataFrame], folder: str) -> list[str]:
    """Write each DataFrame as one Parquet file, oldest first, so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, df in enumerate(batches):
        staging = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(folder))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "x"))
        src = glob.glob(os.path.join(staging, "x", "*.parquet"))[0]
        dst = os.path.join(folder, f"batch-{i:04d}.parquet")
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
        paths.append(dst)
    return paths


def split_by_arrival(msgs: DataFrame, parts: int) -> list[DataFrame]:
    """Cut landed records into ``parts`` slices of increasing arrival time."""
    if parts == 1:
        return [msgs]
    qs = [i / parts for i in range(1, parts)]
    edges = msgs.select(F.percentile_approx(F.unix_micros("msg_ts"), qs, 100000).alias("q")).first()["q"]
    bounds = [None, *edges, None]
    out = []
    t = F.unix_micros("msg_ts")
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = msgs
        if lo is not None:
            part = part.where(t > lo)
        if hi is not None:
            part = part.where(t <= hi)
        out.append(part)
    return out


def position_records(spark: SparkSession, seconds: list[int], start_offset: int = 0) -> DataFrame:
    """Made-up position records on one lane in zone 0, arriving when they happen."""
    rows = []
    for i, s in enumerate(seconds):
        t = EPOCH + dt.timedelta(seconds=s)
        line = f"{t:%Y-%m-%d %H:%M:%S};90.00;veh{i};12#0_0;1.00;0.00;5.00;car;100.00;100.00"
        rows.append((0, start_offset + i, t, "fcd", None, bytearray(line.encode())))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
