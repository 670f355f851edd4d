"""Spells that span hours, compared with a plain walk over each key's times."""

import datetime as dt
import random

from roadgrid.operators.spells import assign_spells

EPOCH = dt.datetime(2024, 1, 1)


def test_spells_across_hours_match_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [("long", t) for t in range(0, 9000, 4)]  # one spell over three hours
    rows += [("long", t) for t in range(9010, 11000, 50)]
    rows += [("edge", t) for t in (3595, 3600, 3606, 7199, 7204, 7204, 7210, 20000)]
    rows += [("random", rng.randrange(20000)) for _ in range(4000)]
    want = {}
    for key in {k for k, _ in rows}:
        start = before = None
        for t in sorted({t for k, t in rows if k == key}):
            start = t if before is None or t - before > 5 else start
            want[key, t], before = start, t
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(seconds=t)) for k, t in rows] + [(None, EPOCH), ("edge", None)], "key string, at timestamp"
    )
    got = assign_spells(df, "key", "at", 5).selectExpr("key", "unix_seconds(at) at", "unix_seconds(spell_start) start").collect()
    base = min(r.at for r in got if r.key == "long")
    assert sorted((r.key, r.at - base, r.start - base) for r in got) == sorted((k, t, want[k, t]) for k, t in rows)
