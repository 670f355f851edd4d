"""Jams against a plain search over all records; emission estimates by their error."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgrid.grid import MAX_X, MAX_Y, MIN_X, MIN_Y
from roadgrid.operators.records import POLLUTANTS
from roadgrid.plans.estimates import emission_estimate_errors, emissions_from_positions, estimate_emissions, learn_emissions
from roadgrid.plans.jams import traffic_jams
from tests.helpers import calendar, records


def plain_jams(rows):
    """Jams of ``(second, x, y, speed, vehicle)`` rows by flood fill."""
    cells = defaultdict(list)
    for second, x, y, speed, vehicle in rows:
        xi, yi = int((x - MIN_X) / ((MAX_X - MIN_X) / 100)), int((y - MIN_Y) / ((MAX_Y - MIN_Y) / 100))
        cells[second // 60, yi, xi].append((speed, vehicle))
    jammed = {c for c, seen in cells.items() if 2 * sum(speed < 1.39 for speed, _ in seen) > len(seen)}
    jams = set()
    while jammed:
        area, todo = set(), [jammed.pop()]
        while todo:
            m, y, x = cell = todo.pop()
            area.add(cell)
            near = {(m + 1, y, x), (m - 1, y, x), (m, y + 1, x), (m, y - 1, x), (m, y, x + 1), (m, y, x - 1)} & jammed
            jammed -= near
            todo += near
        first, seen = min(area), [s for c in area for s in cells[c]]
        jams.add((first[0] * 60, first[2], first[1], max(area)[0] * 60 + 60, len({c[1:] for c in area}), len(seen),
                  len({v for _, v in seen} - {""})))
    return jams


def found_jams(jams):
    return [(r.jam_start.timestamp(), r.xi, r.yi, r.jam_end.timestamp(), r.cells, r.observations, r.vehicles) for r in jams.collect()]


def test_jams_over_a_made_up_map(spark, scratch):
    """Half the cells of a small map are jammed in each of eight minutes, so areas wind through space and time."""
    rng = np.random.default_rng(3)
    rows = [(int(s), float(x) * 258 + 5, float(y) * 365 + 5, float(v), f"v{k}" if k else "")
            for s, x, y, v, k in zip(rng.integers(0, 480, 900), rng.integers(0, 12, 900), rng.integers(0, 12, 900),
                                     rng.choice([0, 1.39, 9], 900, p=[.45, .1, .45]), rng.integers(0, 40, 900))]
    lines = [f"{calendar(s)};90;{k};12#1;0;0;{v};car;{x};{y}" for s, x, y, v, k in rows]
    folder = f"{scratch}/jams"
    landed = records(spark, [*lines, "", "short;line", f"{calendar(0)};90;a;1;0;0;n/a;car;5;5"])
    landed.union(landed.limit(50)).write.parquet(f"{folder}/fcd_messages.parquet")
    got = found_jams(traffic_jams(spark, folder))
    start = int(records(spark, ["x"]).first().msg_ts.timestamp())
    want = {(a + start, x, y, b + start, *rest) for a, x, y, b, *rest in plain_jams(rows)}
    assert len(got) == len(set(got)) and set(got) == want and max(w[4] for w in want) > 5


def test_no_jams_without_records(spark, scratch):
    records(spark, ["x"]).limit(0).write.parquet(f"{scratch}/empty/fcd_messages.parquet")
    assert traffic_jams(spark, f"{scratch}/empty").count() == 0


def test_estimates_for_seen_and_unseen_types(spark):
    columns = f"type string, step int, {', '.join(f'{p} double' for p in POLLUTANTS)}"
    lines = spark.createDataFrame([("car", 3, 10., None, 0., -4., 1.)] * 5 + [("car", 4, 20., None, 0., -4., 1.)] * 5 + [("bus", 3, 70., None, 0., 0., 1.)] * 10, columns)
    rows = spark.createDataFrame([(t, s) for t in ("car", "tram", None) for s in (3, 9)], "type string, step int")
    got = {(r.type, r.step): (r.CO, r.CO2, r.NOx) for r in estimate_emissions(rows, learn_emissions(lines)).collect()}
    assert got == {("car", 3): (12.5, 0, 0), ("car", 9): (15, 0, 0), ("tram", 3): (50, 0, 0), ("tram", 9): (42.5, 0, 0),
                   (None, 3): (50, 0, 0), (None, 9): (42.5, 0, 0)}
    nothing = estimate_emissions(rows, learn_emissions(lines.limit(0)))
    assert nothing.where(" OR ".join(f"{p} IS NULL OR {p} <> 0" for p in POLLUTANTS)).count() == 0


@pytest.mark.slow
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_explain_most_of_what_was_measured(spark, data_root, size):
    """Estimates of positions against the emission records of the same vehicle and second."""
    folder = os.path.join(data_root, size)
    estimates = emissions_from_positions(spark, folder)
    fields = lambda feed: spark.read.parquet(f"{folder}/{feed}_messages.parquet").select(
        "msg_partition", "msg_offset", F.split(F.col("msg_value").cast("string"), ";", -1).alias("f")).distinct()
    seen = fields("ems").where("size(f) >= 20").groupBy(F.expr("f[0]").alias("at"), F.expr("f[10]").alias("vehicle")).agg(
        F.count("*").alias("n"), *[F.first(F.expr(f"try_cast(f[{i + 1}] as double)")).alias(f"seen_{p}") for i, p in enumerate(POLLUTANTS)])
    pairs = estimates.join(fields("fcd"), ["msg_partition", "msg_offset"]).withColumn("at", F.expr("f[0]")).withColumn(
        "vehicle", F.expr("f[2]")).join(seen.where("n = 1"), ["at", "vehicle"]).toPandas()
    assert np.isfinite(estimates.select(*POLLUTANTS).toPandas()).all().all()
    if size == "sf0.01":
        assert len(pairs) > 1000
        for p in POLLUTANTS:
            both = pairs[[p, f"seen_{p}"]].dropna()
            error = ((both[p] - both[f"seen_{p}"]) ** 2).sum() / ((both[f"seen_{p}"] - both[f"seen_{p}"].mean()) ** 2).sum()
            assert error <= 0.7, (p, error)


@pytest.mark.slow
def test_reported_errors_are_of_held_back_lines(spark, data_root):
    found = {r.pollutant: r for r in emission_estimate_errors(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(found) == set(POLLUTANTS) and all(r.lines > 300 and r.rms_error > 0 and r.error_share < 0.8 for r in found.values())
