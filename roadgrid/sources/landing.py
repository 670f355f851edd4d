"""Landing topic records as a bucketed table, so de-duplication needs no shuffle.

Every job first keeps one row per (msg_partition, msg_offset). On a plain
Parquet folder that is a hash shuffle of all records. A catalog table
bucketed on those two columns is already hash-partitioned by them, so
Spark de-duplicates each bucket where it is read and the first shuffle of
a job carries partial aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgrid.operators.records import RECORD_KEY
from roadgrid.sources.messages import MESSAGE_SCHEMA


def land_bucketed(records: DataFrame, table: str, buckets: int) -> None:
    """Append ``records`` to catalog table ``table`` bucketed by the record key.

    The table is created on first use; later calls append. ``buckets``
    should give files of a few hundred MB at the expected volume and must
    stay the same for the life of the table.
    """
    if buckets <= 0:
        raise ValueError("buckets must be positive")
    columns = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]
    (
        records.select(*columns)
        .write.mode("append")
        .format("parquet")
        .bucketBy(int(buckets), *RECORD_KEY)
        .sortBy(*RECORD_KEY)
        .saveAsTable(table)
    )


def landed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a bucketed landed-records table; pass it to any job builder as its messages."""
    return spark.table(table)
