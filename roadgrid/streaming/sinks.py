"""Result sinks: console, output topic and table, and a tee that feeds several.

Each sink takes one result DataFrame (a micro-batch, or a batch result)
plus the text column that represents a row. Nothing is collected to the
driver except the rows a console prints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.sources.saved import file_system

TextFn = Callable[[DataFrame], Column]


def kafka_write_options(servers: str, acks: str = "all", linger_ms: int = 10) -> dict[str, str]:
    """Producer options for a topic write: wait for all replicas, batch for ``linger_ms``."""
    if not servers:
        raise ValueError("a topic write needs bootstrap servers")
    return {"kafka.bootstrap.servers": servers, "kafka.acks": acks, "kafka.linger.ms": str(int(linger_ms))}


def record_headers(**values: Column) -> Column:
    """Record headers as a topic write takes them. Equal headers mark a record that was sent again after a crash."""
    return F.array(*[
        F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")) for name, value in values.items()
    ]).alias("headers")


def topic_payload(df: DataFrame, text: TextFn, topic: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Unkeyed UTF-8 records: a ``value`` column, plus ``topic`` when one is given.

    With ``batch_id``, headers name the micro-batch and the row: a digest of
    its text, as a result holds no row twice.
    """
    value = text(df).cast("string").cast("binary").alias("value")
    more = [] if topic is None else [F.lit(topic).alias("topic")]
    more += [] if batch_id is None else [record_headers(batch=F.lit(batch_id), row=F.md5(value))]
    return df.select(value, *more)


def replay_payload(values: DataFrame) -> DataFrame:
    """Replay rows as unkeyed UTF-8 records addressed to their own topics; headers name the run and the line."""
    return values.select(
        F.col("value").cast("binary").alias("value"), F.col("topic"), record_headers(run=F.col("run_id"), line=F.col("line_no")),
    )


def publish_replay(values: DataFrame, servers: str, acks: str = "all", linger_ms: int = 10) -> None:
    """Send replayed trace lines to each row's topic from the executors, waiting for all replicas."""
    replay_payload(values).write.format("kafka").options(**kafka_write_options(servers, acks, linger_ms)).save()


@dataclass(frozen=True)
class ConsoleSink:
    """Print the text lines of each result: all, or the first ``max_rows``.

    The driver fetches one partition at a time, never the whole result.
    """

    text: TextFn
    max_rows: int | None = None

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        lines = df.select(self.text(df).alias("line"))
        for row in (lines if self.max_rows is None else lines.limit(self.max_rows)).toLocalIterator():
            print(row["line"])


@dataclass(frozen=True)
class TopicSink:
    """Publish each result row as one unkeyed UTF-8 record; runs on the executors."""

    text: TextFn
    servers: str
    topic: str
    acks: str = "all"

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        (
            topic_payload(df, self.text, batch_id=batch_id)
            .write.format("kafka")
            .options(**kafka_write_options(self.servers, self.acks))
            .option("topic", self.topic)
            .save()
        )


def _path_state(spark, path: str) -> str:
    """'missing', 'complete' (has a _SUCCESS marker) or 'partial', on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return "missing"
    return "complete" if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) else "partial"


@dataclass(frozen=True)
class TableSink:
    """Write each micro-batch's rows to ``path/batch=<id>`` as Parquet.

    Nothing is overwritten or removed. Rows go to a folder of their own under
    ``path/_attempts``, which readers skip, and take their place when complete;
    what a crash leaves there is in nobody's way. A micro-batch that is replayed
    after a restart finds its folder complete and is skipped, so no row is
    written twice; an incomplete folder in its place is not this sink's, and
    stops the query with a message naming it. Reading ``path`` gives every emitted row (with
    a ``batch`` column); for running results, where every micro-batch holds
    the whole table, :func:`latest_result` reads the newest complete one.
    """

    path: str

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        target = f"{self.path.rstrip('/')}/batch={int(batch_id or 0)}"
        state = _path_state(df.sparkSession, target)
        if state == "complete":
            return
        if state == "partial":
            raise RuntimeError(f"{target} holds an incomplete earlier write; move it away and restart")
        attempt = f"{self.path.rstrip('/')}/_attempts/{uuid4().hex}"
        df.write.mode("errorifexists").parquet(attempt)
        fs, written = file_system(df.sparkSession, attempt)
        if not fs.rename(written, file_system(df.sparkSession, target)[1]):
            raise RuntimeError(f"{attempt} could not be moved to {target}")


def latest_result(spark, path: str) -> DataFrame:
    """The newest complete micro-batch written by a :class:`TableSink` of running results."""
    written = spark.read.parquet(path)
    newest = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == newest).drop("batch")


def tee(sinks: Sequence) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that computes a micro-batch once and writes it to every sink."""
    sinks = list(sinks)

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(sinks) == 1:
            sinks[0].write(batch, batch_id)
            return
        batch.persist()
        try:
            for sink in sinks:
                sink.write(batch, batch_id)
        finally:
            batch.unpersist()

    return write
