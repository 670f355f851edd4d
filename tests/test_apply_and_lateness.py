"""apply_window and batch lateness against plain-Python versions of the same work."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadgrid.operators.apply import apply_window
from roadgrid.operators.windows import TUMBLING_5S, TimeWindows
from roadgrid.plans.lateness import drop_late_rows, tick_watermarks


def _rows(spark, n=3000, seed=1):
    rng = random.Random(seed)
    data = []
    for i in range(n):
        key = "hot" if rng.random() < 0.35 else rng.choice(["a", "b", None, "c d"])
        data.append((i, key, rng.randint(0, 120), rng.choice([rng.uniform(0, 10), None])))
    df = spark.createDataFrame(data, "id long, k string, s long, v double")
    return df.withColumn("ts", F.timestamp_seconds("s")).repartition(6), data


def _brute(data, size, slide):
    groups = {}
    for i, k, s, v in data:
        start = s - s % slide
        if s - start < size:
            groups.setdefault((k, start * 1000), []).append(v)
    return groups


def test_whole_group_form_calls_once_per_group(spark):
    df, data = _rows(spark)

    def fn(key, window, rows):
        vals = rows["v"].dropna()
        return {"n": len(rows), "total": float(vals.sum()), "span": window[1] - window[0]}

    got = apply_window(df, ["k"], TimeWindows(2, 5), "ts", fn, "n long, total double, span long").toPandas()
    want = _brute(data, 2, 5)
    assert len(got) == len(want)
    for r in got.itertuples():
        key = None if pd.isna(r.k) else r.k
        vals = want[(key, r.window_start)]
        assert r.n == len(vals) and r.span == 2000
        assert np.isclose(r.total, sum(v for v in vals if v is not None))


def test_split_group_form_combines_partial_summaries(spark):
    df, data = _rows(spark, seed=2)

    def partial(rows):
        vals = rows["v"].dropna()
        return {"n": len(rows), "total": float(vals.sum())}

    def fn(key, window, parts):
        return {"n": int(parts["n"].sum()), "total": float(parts["total"].sum())}

    got = apply_window(df, ["k"], TUMBLING_5S, "ts", fn, "n long, total double",
                       partial=partial, partial_schema="n long, total double").toPandas()
    want = _brute(data, 5, 5)
    assert len(got) == len(want)
    assert not got.duplicated(["k", "window_start"]).any()
    for r in got.itertuples():
        vals = want[(None if pd.isna(r.k) else r.k, r.window_start)]
        assert r.n == len(vals)
        assert np.isclose(r.total, sum(v for v in vals if v is not None))


def _arrivals(spark, n=2500, seed=3, span=9000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = rng.uniform(0, span)
        late = rng.random() < 0.1
        event = arrival - (rng.uniform(20, 200) if late else rng.uniform(0, 3))
        rows.append((i % 3, i, int(arrival * 1e6), int(event)))
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, a long, e long").select(
        "msg_partition", "msg_offset", F.timestamp_micros("a").alias("msg_ts"), F.timestamp_seconds("e").alias("event_time")
    )
    return df, rows


def _brute_marks(rows, tick_us):
    """Largest event time of earlier ticks, by a plain loop over ticks in order."""
    per_tick = {}
    for _, _, a, e in rows:
        per_tick[a // tick_us] = max(per_tick.get(a // tick_us, e), e)
    marks, best = {}, None
    for tick in sorted(per_tick):
        marks[tick] = best
        best = per_tick[tick] if best is None else max(best, per_tick[tick])
    return marks


def test_tick_watermarks_are_prefix_maxima_across_hours(spark):
    df, rows = _arrivals(spark, span=9000)  # two and a half hours of arrivals
    got = {r._tick: r.m for r in tick_watermarks(df, tick_seconds=10).select("_tick", F.unix_seconds("max_seen").alias("m")).collect()}
    assert got == _brute_marks(rows, 10_000_000)


def test_late_rows_are_those_behind_the_watermark(spark):
    df, rows = _arrivals(spark, seed=4, span=600)
    kept = {(r.msg_partition, r.msg_offset) for r in drop_late_rows(df, TUMBLING_5S, 10).collect()}
    marks = _brute_marks(rows, 1_000_000)
    want = set()
    for p, o, a, e in rows:
        mark = marks[a // 1_000_000]
        if mark is None or e - e % 5 + 5 > mark - 10:
            want.add((p, o))
    assert kept == want
    assert 0 < len(rows) - len(kept) < len(rows)


def test_groups_spanning_many_arrow_batches(spark):
    """The hot key's groups run across batch boundaries; each is still seen whole, once."""
    df, data = _rows(spark, n=4000, seed=9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        for rows_as in ("pandas", "numpy"):
            def fn(key, window, rows):
                ids = rows["id"] if rows_as == "numpy" else rows["id"].to_numpy()
                return {"n": len(ids), "ids": int(np.sum(ids))}

            got = apply_window(df, ["k"], TUMBLING_5S, "ts", fn, "n long, ids long", rows_as=rows_as).toPandas()
            want = {}
            for i, k, s, v in data:
                n, ids = want.get((k, (s - s % 5) * 1000), (0, 0))
                want[(k, (s - s % 5) * 1000)] = (n + 1, ids + i)
            assert len(got) == len(want)
            for r in got.itertuples():
                assert (r.n, r.ids) == want[(None if pd.isna(r.k) else r.k, r.window_start)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
