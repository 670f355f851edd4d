"""Exact global positions in the busiest-first order without a single-task window.

A plain ``row_number()`` over the whole result moves every row into one
task. Instead the position of a row is assembled from three parts:

1. rows with a larger count: a prefix sum over the distinct count values.
   If there are ``d`` distinct counts, the observations number at least
   ``1 + 2 + ... + d``, so ``d <= sqrt(2 * observations)``: a small table
   even at very large scale, safe to order in one task;
2. rows with the same count and an earlier window: running sums over the
   (count, window) cells of each hour and over each count's hours, so that a
   count found in every window is not ordered in one task either;
3. the row's place among rows with the same count and window, ordered by
   zone and lane: a ``row_number`` partitioned by (count, window_start),
   whose partitions hold at most the lanes active in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_busiest(counts: DataFrame) -> DataFrame:
    """Add ``position`` (1-based, no gaps) in the order count desc, window_start, zone, lane."""
    cells = counts.groupBy("count", "window_start").agg(F.count(F.lit(1)).alias("n_cell"))
    per_count = cells.groupBy("count").agg(F.sum("n_cell").alias("n_count"))
    larger_first = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    count_base = per_count.select(
        "count", F.coalesce(F.sum("n_count").over(larger_first), F.lit(0)).alias("before_count")
    )
    cells = cells.withColumn("_hour", F.floor(F.unix_seconds("window_start") / 3600))
    earlier_hours = Window.partitionBy("count").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_base = cells.groupBy("count", "_hour").agg(F.sum("n_cell").alias("n_hour")).select(
        "count", "_hour", F.coalesce(F.sum("n_hour").over(earlier_hours), F.lit(0)).alias("before_hour")
    )
    earlier_windows = (
        Window.partitionBy("count", "_hour").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    before_window = F.coalesce(F.sum("n_cell").over(earlier_windows), F.lit(0))
    cell_base = (
        cells.withColumn("before_window", before_window).join(hour_base, ["count", "_hour"]).join(count_base, "count")
        .select("count", "window_start", (F.col("before_count") + F.col("before_hour") + F.col("before_window")).alias("base"))
    )
    in_cell = Window.partitionBy("count", "window_start").orderBy("zone", "lane")
    ranked = counts.join(cell_base, ["count", "window_start"]).withColumn(
        "position", F.col("base") + F.row_number().over(in_cell)
    )
    return ranked.select(
        F.col("position").cast("long").alias("position"),
        "lane",
        "zone",
        "window_start",
        "window_end",
        "count",
    )


def first_rows(df: DataFrame, keys: list[str], *order: Column | str) -> DataFrame:
    """The first row of every key; every task leaves out the others before the shuffle."""
    return df.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where("nth = 1").drop("nth")
