"""Feed quality reports: late, quarantined, lost, doubly landed and re-sent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans.lateness import flag_late_rows
from roadgrid.plans.observations import emission_events, messages, position_events
from roadgrid.plans.records import emission_message_audit, position_message_audit


def late_record_counts(spark: SparkSession, data_dir: str, delay_s: float = 10) -> DataFrame:
    """Per feed and tumbling 5 s event-time window: records, and those a ``delay_s`` watermark drops.

    Arrival is cut into 1 s ticks as a stream's micro-batches; a record is
    late when its window ended at or before the largest event time of
    earlier ticks minus the delay. Shows how much a watermark delay would
    cost before a closed-window job is run with it.
    """
    parts = []
    for feed, events in (
        ("ems", emission_events(messages(spark, data_dir, "ems"), keep=("msg_ts",))),
        ("fcd", position_events(messages(spark, data_dir, "fcd"), keep=("msg_ts",))),
    ):
        flagged = TUMBLING_5S.assign(flag_late_rows(events, TUMBLING_5S, delay_s), "event_time")
        counts = flagged.groupBy("window").agg(
            F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("late"), 1)).alias("n_late")
        )
        parts.append(counts.select(
            F.lit(feed).alias("feed"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_records",
            "n_late",
        ))
    return parts[0].unionByName(parts[1])


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and quarantine reason, how many landed records have that first problem."""
    ems = emission_message_audit(spark, data_dir).select(F.lit("ems").alias("feed"), "reason")
    fcd = position_message_audit(spark, data_dir).select(F.lit("fcd").alias("feed"), "reason")
    return ems.unionByName(fcd).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and topic partition: records, offsets that are missing, rows landed twice, and re-sent records.

    A record is re-sent if an earlier one of its feed, in any partition, has
    the same value. Lines without a vehicle (nothing but separators after
    field 0) are never re-sent, as several producers send the same ones.
    Values travel as SHA-256 digests, summed up per partition first, so a value
    sent very often costs each later step one row per partition.
    """
    value = F.when(F.col("msg_value").cast("string").rlike(";[^;]"), F.unhex(F.sha2("msg_value", 256))).alias("value")
    parts = []
    for feed in ("ems", "fcd"):
        landed = messages(spark, data_dir, feed).select("msg_partition", "msg_offset", "msg_ts", value)
        records = landed.groupBy("msg_partition", "msg_offset", "msg_ts", "value").agg(F.count(F.lit(1)).alias("rows"))
        sent = records.groupBy("value", "msg_partition").agg(
            F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"), F.min("msg_ts").alias("since"),
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        )
        place = F.row_number().over(Window.partitionBy("value").orderBy("since", "msg_partition"))
        resent = F.when(F.col("value").isNotNull(), F.col("records") - (F.col("place") == 1).cast("long")).otherwise(0)
        totals = sent.withColumn("place", place).groupBy("msg_partition").agg(
            F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"), F.sum("rows").alias("rows"), F.sum(resent).alias("resent"),
        )
        parts.append(totals.select(
            F.lit(feed).alias("feed"), "msg_partition", "records", "first_offset", "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("rows") - F.col("records")).alias("copies"), "resent",
        ))
    return parts[0].unionByName(parts[1])
