"""Which records of a stream are new, and how far each topic partition has come."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One row of state covers 2**16 numbers.
BLOCK_BITS = 16


def add_seen(edges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the new ones among ``numbers``, and the ranges of numbers seen with them.

    ``edges`` holds where ranges of seen numbers begin and end, in turn and in
    order. Each number is a range of its own; an edge that two ranges share
    is inside a longer range.
    """
    _, first = np.unique(numbers, return_index=True)
    first = np.sort(first)
    new = first[np.searchsorted(edges, numbers[first], side="right") % 2 == 0]
    values, times = np.unique(np.concatenate([edges, numbers[new], numbers[new] + 1]), return_counts=True)
    return new, values[times % 2 == 1]


def first_arrivals(rows: DataFrame, group: str, number: str) -> DataFrame:
    """Rows of a stream whose ``(group, number)`` did not come before, in this micro-batch or any earlier one.

    For numbers that are given out one after the other, such as the offsets
    of a topic partition or the lines of a file. The state holds ranges of
    numbers: one row for 65,536 of them if none is missing, so no watermark
    is needed to bound it and a row is new however late it comes. Rows of one
    group are spread over tasks by number.
    """

    columns = rows.columns

    def keep_new(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        edges = np.frombuffer(state.get[0], dtype=np.int64) if state.exists else np.zeros(0, dtype=np.int64)
        for batch in batches:
            new, edges = add_seen(edges, batch[number].to_numpy())
            yield batch.iloc[new][columns]
        state.update((edges.tobytes(),))

    return rows.withColumn("_block", F.shiftright(number, BLOCK_BITS)).groupBy(group, "_block").applyInPandasWithState(
        keep_new, rows.schema, "edges binary", "append", "NoTimeout"
    )


def with_own_clocks(streams: Sequence[DataFrame], ts: str, delay: str) -> DataFrame:
    """All records of ``streams``, each stream with a watermark of its own on ``ts``, ``delay`` behind its newest record.

    Spark closes windows by the earliest of several watermarks, so a window
    stays open until the slowest stream has passed it. A stream without new
    records holds all windows open.
    """
    policy = "spark.sql.streaming.multipleWatermarkPolicy"
    if streams[0].sparkSession.conf.get(policy) != "min":
        raise ValueError(f"{policy} must be 'min', or windows close by the fastest stream")
    return reduce(DataFrame.union, [stream.withWatermark(ts, delay) for stream in streams])
