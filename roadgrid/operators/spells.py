"""Unbroken spells of events per key, found without ordering a whole key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3600


def assign_spells(df: DataFrame, key: str, ts: str, gap_s: int, out: str = "spell_start") -> DataFrame:
    """Add the start of each row's spell: the longest run of a key's times at most ``gap_s`` apart.

    ``gap_s`` is below an hour. Rows with a null key or time are dropped. Only
    the distinct times of a key are ordered, hour by hour; what an hour needs
    to know of earlier ones (its predecessor's last time, the last spell begun)
    comes from a table with one row per key and hour. So a key that holds a
    large share of all rows is spread over its hours.
    """
    if not 0 < gap_s < _HOUR:
        raise ValueError("gap_s must be positive and below an hour")
    times = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts).distinct()
    times = times.withColumn("_hour", F.floor(F.unix_seconds(ts) / _HOUR))
    in_hour = Window.partitionBy(key, "_hour").orderBy(ts)
    over_hours = Window.partitionBy(key).orderBy("_hour")

    def starts(previous: str):
        apart = F.unix_micros(ts) - F.unix_micros(previous)
        return F.when(F.col(previous).isNull() | (apart > gap_s * 1_000_000), F.col(ts))

    stepped = times.withColumn("_before", F.lag(ts).over(in_hour))
    hours = (
        stepped.groupBy(key, "_hour")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max(F.when(F.col("_before").isNotNull(), starts("_before"))).alias("_inner"))
        .withColumn("_last_before", F.lag("_last").over(over_hours))
        .withColumn("_opens", F.when(
            F.col("_last_before").isNull()
            | (F.unix_micros("_first") - F.unix_micros("_last_before") > gap_s * 1_000_000), F.col("_first")
        ))
        .withColumn("_carried", F.max(F.greatest("_opens", "_inner")).over(over_hours.rowsBetween(Window.unboundedPreceding, -1)))
        .select(F.col(key).alias("_key"), F.col("_hour").alias("_of"), F.coalesce("_opens", "_carried").alias("_entering"))
    )
    begun = F.max(F.when(F.col("_before").isNotNull(), starts("_before"))).over(
        in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spells = (
        stepped.withColumn("_begun", begun)
        .join(hours, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_of")))
        .select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.coalesce("_begun", "_entering").alias(out))
    )
    return df.join(spells, (F.col(key) == F.col("_key")) & (F.col(ts) == F.col("_ts"))).drop("_key", "_ts")
