"""Column helpers on small hand-made inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadgrid.functions import (
    cut_lane,
    number,
    parse_calendar_utc,
    round_half_even_2,
    two_place_text,
    utc_text,
)
from roadgrid.grid import DEFAULT_GRID, Grid


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "x,y,zone",
    [
        (-74.273621, -1.68, 0),
        (13000, 19000, 10),
        (25447, 36412, 15),
        (25447.74, 0, 4),
        (0, 36412.67, 16),
        (25447.74, 36412.67, 20),
        (-100, 0, 0),
        (-7000, 0, -1),
        (-7000, 10000, 3),
    ],
)
def test_zone_of_point(spark, x, y, zone):
    assert _one(spark, [(float(x), float(y))], "x double, y double", DEFAULT_GRID.zone("x", "y")) == [zone]


def test_zone_of_missing_or_huge_coordinate_is_null(spark):
    got = _one(spark, [(None, 1.0), (1e300, 1.0), (float("inf"), 1.0)], "x double, y double", DEFAULT_GRID.zone("x", "y"))
    assert got == [None, None, None]


def test_points_inside_the_box_get_a_cell_id(spark):
    rng = random.Random(7)
    g = Grid(8, 8)
    rows = [(rng.uniform(g.min_x, g.max_x - 1e-6), rng.uniform(g.min_y, g.max_y - 1e-6)) for _ in range(2000)]
    got = _one(spark, rows, "x double, y double", g.zone("x", "y"))
    assert all(0 <= z < 64 for z in got)
    want = [int((x - g.min_x) / g.cell_width) + 8 * int((y - g.min_y) / g.cell_height) for x, y in rows]
    assert got == want


def test_grid_rejects_empty_box():
    with pytest.raises(ValueError):
        Grid(0, 4)


@pytest.mark.parametrize(
    "raw,lane", [("12#3_0", "12"), ("12_0", "12_0"), ("-12#3#4", "-12"), ("#1", ""), (":j101210_7_2", ":j101210_7_2")]
)
def test_lane_is_cut_before_first_hash(spark, raw, lane):
    assert _one(spark, [(raw,)], "s string", cut_lane(F.col("s"))) == [lane]


@pytest.mark.parametrize(
    "text,value",
    [
        ("1.50", 1.5),
        ("-2", -2.0),
        ("+3.", 3.0),
        (".5", 0.5),
        ("1e3", 1000.0),
        ("2.5E-2", 0.025),
        ("", None),
        ("n/a", None),
        ("-", None),
        ("NULL", None),
        ("1,5e2", None),
        ("NaN", None),
        ("Infinity", None),
        (" 1.0", None),
        ("1.0 ", None),
        ("1.5d", None),
        ("0x10", None),
        (None, None),
    ],
)
def test_number_grammar(spark, text, value):
    assert _one(spark, [(text,)], "s string", number(F.col("s"))) == [value]


@pytest.mark.parametrize(
    "text,epoch",
    [
        ("2026-03-02 06:00:05", 1772431205),
        ("2024-01-01 00:00:00", 1704067200),
        ("1800000", None),
        ("1000", None),
        ("2026-13-02 06:00:05", None),
        ("2026-03-02 6:00:05", None),
        (" 2026-03-02 06:00:05", None),
        ("2026-03-02T06:00:05", None),
        ("2026-03-02 06:00:05.5", None),
    ],
)
def test_calendar_time_is_strict_and_utc(spark, text, epoch):
    got = _one(spark, [(text,)], "s string", F.unix_seconds(parse_calendar_utc(F.col("s"))))
    assert got == [epoch]


def test_calendar_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, [("2026-03-02 06:00:05",)], "s string",
                   utc_text(parse_calendar_utc(F.col("s"))))
        assert got == ["2026-03-02 06:00:05"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_text_of_epoch_seconds(spark):
    secs = [0, 59, 3600, 86399, 86400, 1772431205, 951782400]  # 951782400 is 2000-02-29
    got = _one(spark, [(s,) for s in secs], "s long", utc_text(F.timestamp_seconds(F.col("s"))))
    import datetime as dt

    want = [dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for s in secs]
    assert got == want


@pytest.mark.parametrize("v,r", [(2.675, 2.67), (2.665, 2.67), (0.125, 0.12), (0.375, 0.38), (-2.675, -2.67), (1.005, 1.0)])
def test_round_to_two_places_by_exact_value(spark, v, r):
    assert _one(spark, [(v,)], "v double", round_half_even_2(F.col("v"))) == [r]
    assert r == round(v, 2)


def test_round_matches_python_on_many_values(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 10**7) / 1000 for _ in range(5000)]  # three decimals: many ties in text form
    values += [rng.uniform(-1e6, 1e6) for _ in range(5000)]
    values += [k / 8 for k in range(-400, 400)]  # exact binary ties
    got = _one(spark, [(v,) for v in values], "v double", round_half_even_2(F.col("v")))
    want = [round(v, 2) for v in values]
    assert got == want


def test_round_keeps_null(spark):
    assert _one(spark, [(None,)], "v double", round_half_even_2(F.col("v"))) == [None]


def test_two_place_text_is_shortest_form(spark):
    values = [2.67, 20.0, 10000000.0, 0.0, -0.0, 0.1, -0.05, 1234.5, 3.1]
    got = _one(spark, [(v,) for v in values], "v double", two_place_text(F.col("v")))
    assert got == [repr(v) for v in values]


def test_two_place_text_matches_python_repr_of_rounded_values(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-1e5, 1e5), 2) for _ in range(3000)]
    got = _one(spark, [(v,) for v in values], "v double", two_place_text(F.col("v")))
    assert got == [repr(v) for v in values]
    assert not any(math.isnan(v) for v in values)
