"""Archived trace files: one header line, then one observation per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACE_LINE_SCHEMA = "trace_id bigint, line_no bigint, line string"


def scan_trace_file(spark: SparkSession, path: str) -> DataFrame:
    """Read trace text files as ``line`` rows, dropping each file's first line.

    The CSV reader with a separator that never occurs and quoting turned off
    returns each physical line whole, splits large files across tasks and
    skips only the header line of every file.
    """
    return (
        spark.read.schema("line string")
        .option("header", "true")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def trace_body_lines(trace_lines: DataFrame) -> DataFrame:
    """Lines after the header (line 0) of each trace, each (trace_id, line_no) once.

    Rows loaded twice are identical, so keeping any one of them is exact;
    the line is grouped on with its key so the step stays a hash aggregate.
    The ``line_no > 0`` filter reaches the Parquet scan.
    """
    from roadgrid.operators.records import distinct_records

    return distinct_records(trace_lines.where(F.col("line_no") > 0), ["trace_id", "line_no"])
