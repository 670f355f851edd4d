"""Parquet tables kept in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
