"""Topic records, either landed in a table or read live from the broker.

Both paths give the same columns, so every operator downstream works on
either: ``msg_partition int, msg_offset bigint, msg_ts timestamp, topic
string, msg_key binary, msg_value binary``. ``msg_ts`` is the broker's
append time and serves as the arrival clock.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.functions.fields import decode_utf8

MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_ts timestamp, topic string, "
    "msg_key binary, msg_value binary"
)


def landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a landed topic table (Parquet)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def landed_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landed topic folder from its first file on (the earliest offset).

    Files are taken oldest first; ``max_files_per_trigger`` bounds how much
    one micro-batch reads.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def landed_partition_streams(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> list[DataFrame]:
    """Stream a landed topic folder as one stream for each topic partition that it holds records of now.

    Every stream looks at all files; Parquet statistics let it skip those
    without its partition. A record of a partition that turns up later stops
    the query, as none of the streams would have it.
    """
    found = sorted(r[0] for r in landed_messages(spark, path).select("msg_partition").distinct().collect())
    partition = F.col("msg_partition")
    new = F.raise_error(F.concat(F.lit("restart to read the new topic partition "), partition.cast("string")))
    streams = [landed_message_stream(spark, path, max_files_per_trigger).where(partition == p) for p in found]
    rest = landed_message_stream(spark, path, max_files_per_trigger).where(~partition.isin(found) & new.cast("boolean"))
    return [streams[0].union(rest), *streams[1:]] if streams else [landed_message_stream(spark, path, max_files_per_trigger)]


def topic_stream_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    min_partitions: int | None = None,
    partition: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription to a topic, or to one ``partition``, that starts at ``starting_offsets``."""
    if not servers or not topic:
        raise ValueError("a topic subscription needs bootstrap servers and a topic")
    options = {
        "kafka.bootstrap.servers": servers,
        **({"subscribe": topic} if partition is None else {"assign": json.dumps({topic: [partition]})}),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    return options


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    min_partitions: int | None = None,
    partition: int | None = None,
) -> DataFrame:
    """Subscribe to a live topic or one of its partitions; needs the Spark Kafka connector on the classpath.

    ``min_partitions`` lets Spark split a topic with few partitions into
    more read tasks.
    """
    options = topic_stream_options(servers, topic, starting_offsets, group_id, min_partitions, partition)
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def decode_lines(records: DataFrame, feed: str | None = None) -> DataFrame:
    """One text line per record: ``[feed,] msg_partition, msg_offset, arrival_ts, line``.

    Only the value is decoded; key and other metadata are dropped.
    """
    cols = [
        F.col("msg_partition"),
        F.col("msg_offset"),
        F.col("msg_ts").alias("arrival_ts"),
        decode_utf8("msg_value").alias("line"),
    ]
    if feed is not None:
        cols.insert(0, F.lit(feed).alias("feed"))
    return records.select(*cols)
