"""Intermediate tables: what their writing leaves behind."""

import time

from pyspark.sql import functions as F

from roadgrid.sources.saved import SHUFFLE_CLEANUP, saved


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = {files.apply(i).getName() for i in range(files.size())}
    return {name for name in names if name.startswith("shuffle_")}


def test_a_saved_table_keeps_no_shuffle_files(spark):
    usual, before = spark.conf.get(SHUFFLE_CLEANUP), shuffle_files(spark)
    numbers = spark.range(10_000).withColumn("third", F.col("id") % 3)
    table = saved(numbers.repartition(4, "id").groupBy("third").count())
    until = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert {tuple(r) for r in table.collect()} == {(0, 3334), (1, 3333), (2, 3333)}
    assert spark.conf.get(SHUFFLE_CLEANUP) == usual
