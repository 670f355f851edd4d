"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Spark deletes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the warehouse where none is set.

    A warehouse on a local disk serves only a local session: the executors of
    a cluster would each write to a disk of their own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        if not spark.sparkContext.master.startswith("local") and file_system(spark, folder)[0].getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_folder(spark)}/roadgrid-{uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for the jobs that run inside."""
    usual = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def rows_at_once(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Bound the rows that Python tasks get at once in the jobs that run inside, for long texts."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def saved(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Write `df` once and read it back.

    The copy survives lost executors, cuts the lineage, and gives the planner
    the table's true size, so it broadcasts only what is small. The files stay
    in the shared folder like other checkpoints. What was shuffled to write
    them is given up at once, so it takes no disk from later steps. Python
    tasks get at most `batch_rows` rows at once.
    """
    spark = df.sparkSession
    path = new_path(spark)
    with rows_at_once(spark, batch_rows) if batch_rows else nullcontext(), setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Partitions for a stage that multiplies its rows, where input size says little."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
