"""Calling a user function once per key and time window.

``apply_window`` hands a Python function the rows of one key and window
and emits exactly one result row per group. Two forms:

* whole-group: ``fn(key, window, rows)`` sees every row of the group.
  Rows are shuffled by key and window, sorted within each partition, and
  streamed through ``mapInPandas``, which cuts the sorted stream into
  groups, so there is no per-group task overhead. A group must fit in one
  Python worker; with time windows it is bounded by the window length and
  the input rate of one key.
* split-group: ``partial(rows)`` first summarises each group's rows within
  every input batch, before any shuffle (a map-side combine), and
  ``fn(key, window, partials)`` then combines the summaries of one group.
  A hot key is thus spread over every task that read it.

``key`` is a tuple of the key values and ``window`` a ``(start_ms,
end_ms)`` tuple. ``rows`` is a pandas DataFrame, or with
``rows_as="numpy"`` a dict of column name to numpy array, which is much
cheaper to hand out per group. ``fn`` and ``partial`` return a mapping of
their output columns; key and window columns are added around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from roadgrid.operators.windows import TimeWindows

GroupFn = Callable[[tuple, tuple, object], Mapping]
PartialFn = Callable[[object], Mapping]


def _struct(schema: str | StructType) -> StructType:
    parsed = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not isinstance(parsed, StructType):
        raise ValueError("schema must describe a struct of output columns")
    return parsed


def _plain(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    return v.item() if isinstance(v, np.generic) else v


class _Frame:
    """A batch (or one carried group) with its columns as numpy arrays."""

    def __init__(self, pdf: pd.DataFrame, rows_as: str):
        self.pdf = pdf.reset_index(drop=True)
        self.arrays = {c: self.pdf[c].to_numpy() for c in self.pdf.columns}
        self.rows_as = rows_as

    def rows(self, a: int, b: int, cols: Sequence[str] | None = None):
        if self.rows_as == "numpy":
            names = self.pdf.columns if cols is None else cols
            return {c: self.arrays[c][a:b] for c in names}
        part = self.pdf.iloc[a:b]
        return part if cols is None else part[list(cols)]

    def key(self, cols: Sequence[str], a: int) -> tuple:
        return tuple(_plain(self.arrays[c][a]) for c in cols)


def _run_starts(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Start offsets of the runs of equal ``cols`` in a batch whose groups are contiguous."""
    codes = pdf.groupby(cols, sort=False, dropna=False).ngroup().to_numpy()
    return np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1)), codes


def _sorted_groups(batches: Iterator[pd.DataFrame], cols: list[str], rows_as: str):
    """Yield ``(frame, start, end)`` per group of a stream of batches sorted by ``cols``.

    A group that runs across batches is collected as pieces and joined
    once when it ends.
    """
    carried: list[pd.DataFrame] = []
    carried_key = None
    for pdf in batches:
        if pdf.empty:
            continue
        frame = _Frame(pdf, rows_as)
        starts, _ = _run_starts(frame.pdf, cols)
        ends = np.append(starts[1:], len(frame.pdf))
        first = 0
        if carried and frame.key(cols, 0) == carried_key:
            carried.append(frame.pdf.iloc[starts[0]:ends[0]])
            first = 1
        if carried and (first == 0 or len(starts) > 1):
            joined = _Frame(pd.concat(carried, ignore_index=True), rows_as)
            yield joined, 0, len(joined.pdf)
            carried = []
        if first >= len(starts):
            continue
        for a, b in zip(starts[first:-1], ends[first:-1]):
            yield frame, int(a), int(b)
        carried = [frame.pdf.iloc[starts[-1]:]]
        carried_key = frame.key(cols, int(starts[-1]))
    if carried:
        joined = _Frame(pd.concat(carried, ignore_index=True), rows_as)
        yield joined, 0, len(joined.pdf)


def apply_window(
    df: DataFrame,
    keys: Sequence[str],
    windows: TimeWindows,
    ts: str,
    fn: GroupFn,
    schema: str | StructType,
    partial: PartialFn | None = None,
    partial_schema: str | StructType | None = None,
    rows_as: str = "pandas",
) -> DataFrame:
    """Run ``fn`` once per (key, window); see the module notes for the two forms."""
    if rows_as not in ("pandas", "numpy"):
        raise ValueError("rows_as must be 'pandas' or 'numpy'")
    keys = list(keys)
    out_schema = _struct(schema)
    windowed = windows.assign(df, ts).select(
        *[c for c in df.columns],
        F.unix_millis(windows.start()).alias("window_start"),
        F.unix_millis(windows.end()).alias("window_end"),
    )
    group_cols = [*keys, "window_start", "window_end"]
    key_fields = [windowed.schema[c] for c in group_cols]
    result_schema = StructType([*key_fields, *out_schema.fields])
    names = [f.name for f in out_schema.fields]
    n_keys = len(keys)

    def run_groups(data: DataFrame, payload: list[str] | None) -> DataFrame:
        ordered = data.repartition(*group_cols).sortWithinPartitions(*group_cols)

        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = []
            for frame, a, b in _sorted_groups(batches, group_cols, rows_as):
                group = frame.key(group_cols, a)
                result = fn(group[:n_keys], (int(group[n_keys]), int(group[n_keys + 1])), frame.rows(a, b, payload))
                out.append((*group, *[result.get(n) for n in names]))
                if len(out) >= 4096:
                    yield pd.DataFrame.from_records(out, columns=[*group_cols, *names])
                    out = []
            if out:
                yield pd.DataFrame.from_records(out, columns=[*group_cols, *names])

        return ordered.mapInPandas(each, result_schema)

    if partial is None:
        return run_groups(windowed, None)

    if partial_schema is None:
        raise ValueError("the split-group form needs partial_schema")
    part_schema = _struct(partial_schema)
    part_names = [f.name for f in part_schema.fields]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            codes = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(codes, kind="stable")
            frame = _Frame(pdf.iloc[order], rows_as)
            sorted_codes = codes[order]
            starts = np.concatenate(([0], np.flatnonzero(np.diff(sorted_codes)) + 1))
            ends = np.append(starts[1:], len(order))
            out = []
            for a, b in zip(starts, ends):
                summary = partial(frame.rows(int(a), int(b)))
                out.append((*frame.key(group_cols, int(a)), *[summary.get(n) for n in part_names]))
            yield pd.DataFrame.from_records(out, columns=[*group_cols, *part_names])

    pieces = windowed.mapInPandas(summarize, StructType([*key_fields, *part_schema.fields]))
    return run_groups(pieces, part_names)


def stream_apply_window(
    df: DataFrame,
    keys: Sequence[str],
    windows: TimeWindows,
    ts: str,
    fn: GroupFn,
    schema: str | StructType,
    partial: PartialFn,
    partial_schema: str | StructType,
    merge: PartialFn,
    rows_as: str = "numpy",
) -> DataFrame:
    """Streaming split-group form: ``fn`` once per (key, window) when the watermark passes its end.

    ``df`` is a stream with a watermark on ``ts``. ``partial`` summarises the
    rows of a group as they come, and ``merge(partials)`` folds the summaries
    into one, so a group's state is one small row however many micro-batches
    it spans. When the watermark passes the window end the group times out,
    ``fn(key, window, partials)`` runs once, its row is emitted (append mode)
    and the state is removed.
    """
    import json

    if rows_as not in ("pandas", "numpy"):
        raise ValueError("rows_as must be 'pandas' or 'numpy'")
    keys = list(keys)
    out_schema = _struct(schema)
    part_schema = _struct(partial_schema)
    part_names = [f.name for f in part_schema.fields]
    names = [f.name for f in out_schema.fields]
    windowed = windows.assign(df, ts).select(
        *[c for c in df.columns],
        F.unix_millis(windows.start()).alias("window_start"),
        F.unix_millis(windows.end()).alias("window_end"),
    )
    group_cols = [*keys, "window_start", "window_end"]
    key_fields = [windowed.schema[c] for c in group_cols]
    result_schema = StructType([*key_fields, *out_schema.fields])
    n_keys = len(keys)

    def together(pieces: list[dict]):
        table = pd.DataFrame.from_records(pieces, columns=part_names)
        return {n: table[n].to_numpy() for n in part_names} if rows_as == "numpy" else table

    def step(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            summary = json.loads(state.get[0])
            state.remove()
            window = (int(key[n_keys]), int(key[n_keys + 1]))
            result = fn(tuple(_plain(k) for k in key[:n_keys]), window, together([summary]))
            yield pd.DataFrame.from_records([(*key, *[result.get(n) for n in names])], columns=[*group_cols, *names])
            return
        kept = json.loads(state.get[0]) if state.exists else None
        for pdf in batches:
            if pdf.empty:
                continue
            frame = _Frame(pdf, rows_as)
            summary = partial(frame.rows(0, len(frame.pdf)))
            if kept is not None:
                summary = merge(together([kept, summary]))
            kept = {n: _plain(summary.get(n)) for n in part_names}
        if kept is None:
            return
        state.update((json.dumps(kept),))
        state.setTimeoutTimestamp(int(key[n_keys + 1]))
        yield pd.DataFrame(columns=[*group_cols, *names])

    return windowed.groupBy(*group_cols).applyInPandasWithState(
        step, result_schema, "summary string", "append", "EventTimeTimeout"
    )
