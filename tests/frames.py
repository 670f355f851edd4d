"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import re

import duckdb
import pandas as pd

TABLES = ("ems_messages", "fcd_messages", "ems_trace_lines", "fcd_trace_lines", "replay_runs")
_NUMBER = re.compile(r"[-+]?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _skeleton(s):
    """Text with every number replaced by '#'; numbers are compared by value separately."""
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return None
    return _NUMBER.sub("#", s)


def _numbers(s) -> list[float]:
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return []
    return [float(m.group()) for m in _NUMBER.finditer(s)]


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.astype("datetime64[us]")
        elif col.dtype == object:
            out[c] = col.map(lambda v: bytes(v).decode("utf-8") if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return out


def spark_rows(df) -> pd.DataFrame:
    return _normalize(df.toPandas())


def duck_rows(con, sql: str) -> pd.DataFrame:
    return _normalize(con.execute(sql).df())


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, text_numbers: bool = True, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows; doubles to relative ``rel``, numbers inside text by value."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c])]
    others = [c for c in got.columns if c not in floats]

    texts = [c for c in others if text_numbers and got[c].dtype == object and want[c].dtype == object]

    def keyed(df):
        k = df.copy()
        for c in texts:
            k[f"_n_{c}"] = k[c].map(_numbers)
            k[c] = k[c].map(_skeleton)
        k["_k"] = k[others].astype(str).agg("\x1f".join, axis=1) if others else ""
        # rows equal in every key and skeleton are ordered by their numbers, rounded well above the tolerance
        k["_order"] = k[[f"_n_{c}" for c in texts]].apply(
            lambda r: "|".join(format(v, ".6g") for ns in r for v in ns), axis=1) if texts else ""
        return k.sort_values(["_k", "_order", *floats], kind="stable").reset_index(drop=True)

    a, b = keyed(got), keyed(want)
    bad_keys = (a["_k"] != b["_k"]).sum()
    assert bad_keys == 0, f"{bad_keys} rows differ in their non-float columns; first:\n{a[a['_k'] != b['_k']].head(3)}\n{b[a['_k'] != b['_k']].head(3)}"
    for c in texts:
        for i, (xs, ys) in enumerate(zip(a[f"_n_{c}"], b[f"_n_{c}"])):
            assert len(xs) == len(ys), (c, i, xs, ys)
            for x, y in zip(xs, ys):
                assert abs(x - y) <= rel * max(abs(x), abs(y)) + 1e-12, f"column {c} row {i}: {x} != {y}"
    for c in floats:
        x, y = a[c].astype(float), b[c].astype(float)
        both_null = x.isna() & y.isna()
        close = (x - y).abs() <= rel * pd.concat([x.abs(), y.abs()], axis=1).max(axis=1) + 1e-12
        bad = ~(both_null | close.fillna(False))
        assert bad.sum() == 0, f"column {c}: {bad.sum()} values differ; first:\n{a[bad].head(3)}\n{b[bad].head(3)}"
