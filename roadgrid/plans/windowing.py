"""A user function applied once per key and window, over both feeds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.operators.apply import apply_window
from roadgrid.operators.records import POLLUTANTS
from roadgrid.operators.windows import TUMBLING_5S
from roadgrid.plans.observations import messages, position_events, emission_events

SUMMARY_SCHEMA = "n long, " + ", ".join(f"sum_{p} double, n_{p} long" for p in POLLUTANTS)
RESULT_SCHEMA = "feed string, summary string"


def summarize_piece(rows: dict) -> dict:
    """Observation count and per-pollutant sum and count of one piece of a group."""
    out = {"n": len(rows["msg_offset"])}
    for p in POLLUTANTS:
        values = np.asarray(rows[p], dtype=float) if p in rows else np.empty(0)
        out[f"sum_{p}"] = float(np.nansum(values))
        out[f"n_{p}"] = int(np.count_nonzero(~np.isnan(values)))
    return out


def merge_pieces(pieces: dict) -> dict:
    """One summary of several: every column of a summary adds up."""
    return {name: values.sum() for name, values in pieces.items()}


def describe_emissions(key: tuple, window: tuple, pieces: dict) -> dict:
    """Rounded mean of each pollutant over a group's summaries."""
    parts = []
    for p in POLLUTANTS:
        n = int(pieces[f"n_{p}"].sum())
        parts.append(f"{p}: {round(float(pieces[f'sum_{p}'].sum()) / n, 2) if n else ''}")
    return {"feed": "ems", "summary": "; ".join(parts)}


def describe_positions(key: tuple, window: tuple, pieces: dict) -> dict:
    """Observation count over a group's summaries."""
    return {"feed": "fcd", "summary": f"Count: {int(pieces['n'].sum())}"}


def describe_position_rows(key: tuple, window: tuple, rows: dict) -> dict:
    """Observation count over a group's rows."""
    return {"feed": "fcd", "summary": f"Count: {len(rows['msg_offset'])}"}


def window_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Python function called once per key and tumbling 5 s event-time window, one result each.

    Emission groups (key: zone) report their rounded pollutant means. A zone
    can be busy, so each input batch is summarised per group before the shuffle
    and the function combines the summaries. Position groups (key: lane, zone)
    report their observation count over all their rows, which are no more than
    the vehicles that a lane holds in five seconds.
    """
    ems = emission_events(messages(spark, data_dir, "ems"))
    fcd = position_events(messages(spark, data_dir, "fcd"))
    ems_out = apply_window(
        ems, ["zone"], TUMBLING_5S, "event_time", describe_emissions, RESULT_SCHEMA,
        partial=summarize_piece, partial_schema=SUMMARY_SCHEMA, rows_as="numpy",
    )
    fcd_out = apply_window(
        fcd, ["lane", "zone"], TUMBLING_5S, "event_time", describe_position_rows, RESULT_SCHEMA, rows_as="numpy",
    )
    cols = ["feed", "lane", "zone", "window_start", "window_end", "summary"]
    ems_out = ems_out.withColumn("lane", F.lit(None).cast("string"))
    return ems_out.select(*cols).unionByName(fcd_out.select(*cols))
