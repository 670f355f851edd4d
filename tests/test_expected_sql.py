"""Every job against its DuckDB statement, over the sf0.01 tables and the odd-rows copy."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from roadgrid.plans.catalog import JOBS
from roadgrid.plans.expected_sql import expected_sql, unrounded_twin
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

ROUNDED = sorted(n for n in expected_sql() if unrounded_twin(n) is not None)
EXACT = sorted(n for n in expected_sql() if n not in ROUNDED)
MEANS = ["avg_CO", "avg_CO2", "avg_HC", "avg_NOx", "avg_PMx"]
_NUM = re.compile(r"-?\d+\.\d+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.slow
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_expected_sql(spark, dataset, name):
    path, con = dataset
    got = spark_rows(JOBS[name](spark, path))
    want = duck_rows(con, expected_sql()[name])
    assert_same_rows(got, want)


def _near_tie(v: pd.Series) -> pd.Series:
    scaled = v * 100
    return ((scaled - np.floor(scaled) - 0.5).abs() * 0.01) <= 1e-9


def _rounded_ok(got: pd.Series, want: pd.Series, raw: pd.Series) -> pd.Series:
    same = ((got - want).abs() <= 1e-9 * np.maximum(got.abs(), 1)) | (got.isna() & want.isna())
    tie_flip = _near_tie(raw) & ((got - want).abs() <= 0.01 + 1e-9)
    return same | tie_flip


@pytest.mark.slow
@pytest.mark.parametrize("name", ROUNDED)
def test_rounded_job_matches_expected_sql(spark, dataset, name):
    """Rounded means equal the expected ones, except that means within 1e-9 of a tie may round either way."""
    path, con = dataset
    got = spark_rows(JOBS[name](spark, path))
    want = duck_rows(con, expected_sql()[name])
    raw = duck_rows(con, unrounded_twin(name))
    assert len(got) == len(want) == len(raw)
    keys = ["zone", "window_start"]
    merged = got.merge(want, on=keys, suffixes=("", "_want")).merge(raw, on=keys, suffixes=("", "_raw"))
    assert len(merged) == len(got)
    if "line" in got.columns:
        assert (merged["line"].map(lambda s: _NUM.sub("#", s)) == merged["line_want"].map(lambda s: _NUM.sub("#", s))).all()
        parsed = merged["line"].map(lambda s: [float(x) for x in _NUM.findall(s)]).tolist()
        parsed_want = merged["line_want"].map(lambda s: [float(x) for x in _NUM.findall(s)]).tolist()
        for i, m in enumerate(MEANS):
            ok = _rounded_ok(pd.Series([p[i] for p in parsed]), pd.Series([p[i] for p in parsed_want]), merged[m])
            assert ok.all(), f"{m}: {(~ok).sum()} values differ beyond rounding ties"
    else:
        for m in MEANS:
            ok = _rounded_ok(merged[m], merged[f"{m}_want"], merged[f"{m}_raw"])
            assert ok.all(), f"{m}: {(~ok).sum()} values differ beyond rounding ties"
