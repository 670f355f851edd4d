"""Properties that must hold whatever the data: copies, partitioning, formulas."""

import math
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadgrid.functions import number
from roadgrid.grid import Grid
from roadgrid.operators.metrics import lane_counts, zone_means
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S
from roadgrid.plans.observations import emission_events, position_events
from tests.frames import assert_same_rows

_GRAMMAR = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def ems(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "ems_messages.parquet"))


@pytest.fixture(scope="module")
def fcd(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "fcd_messages.parquet"))


def test_landed_copies_do_not_change_means(ems):
    copies = ems.sample(fraction=0.3, seed=1)
    base = zone_means(emission_events(ems), SLIDING_5S_BY_1S).toPandas()
    doubled = zone_means(emission_events(ems.unionByName(copies).unionByName(copies)), SLIDING_5S_BY_1S).toPandas()
    assert_same_rows(doubled, base)


def test_resent_records_count_again(fcd):
    resent = fcd.limit(50).withColumn("msg_offset", F.col("msg_offset") + F.lit(10**12))
    base = lane_counts(position_events(fcd), TUMBLING_5S).agg(F.sum("count")).first()[0]
    more = lane_counts(position_events(fcd.unionByName(resent)), TUMBLING_5S).agg(F.sum("count")).first()[0]
    kept = position_events(resent).count()
    assert more == base + kept


def test_results_do_not_depend_on_partitioning(fcd):
    a = lane_counts(position_events(fcd), SLIDING_5S_BY_1S).toPandas()
    b = lane_counts(position_events(fcd.repartition(13, "msg_offset")), SLIDING_5S_BY_1S).toPandas()
    c = lane_counts(position_events(fcd.coalesce(1)), SLIDING_5S_BY_1S).toPandas()
    assert_same_rows(b, a)
    assert_same_rows(c, a)


def test_sliding_counts_are_five_times_the_observations(fcd):
    events = position_events(fcd)
    total = lane_counts(events, SLIDING_5S_BY_1S).agg(F.sum("count")).first()[0]
    assert total == 5 * events.count()


_coords = st.floats(min_value=-1e5, max_value=1e5, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_coords, _coords), min_size=1, max_size=40), st.integers(1, 20), st.integers(1, 20))
def test_zone_matches_plain_arithmetic(spark, points, cols, rows):
    g = Grid(cols, rows)
    got = [r[0] for r in spark.createDataFrame(points, "x double, y double").select(g.zone("x", "y")).collect()]
    want = [int((y - g.min_y) / g.cell_height) * cols + int((x - g.min_x) / g.cell_width) for x, y in points]
    assert got == want


_texts = st.text(alphabet="0123456789.eE+- a,/xNL", max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_texts, min_size=1, max_size=60))
def test_number_matches_grammar_then_float(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(number(F.col("s"))).collect()]
    want = [float(t) if _GRAMMAR.fullmatch(t) else None for t in texts]
    assert all((a is None and b is None) or (a is not None and b is not None and (a == b or (math.isinf(a) and math.isinf(b))))
               for a, b in zip(got, want)), list(zip(texts, got, want))
