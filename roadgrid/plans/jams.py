"""Traffic jams as areas that grow and move over the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.grid import Grid
from roadgrid.operators.components import connected_components
from roadgrid.operators.records import FCD_FIELD_COUNT, RECORD_KEY, distinct_records, has_time_and_position, parse_positions, record_lines
from roadgrid.operators.ranking import first_rows
from roadgrid.plans.observations import messages
from roadgrid.sources.saved import saved

CELL = ["minute", "xi", "yi"]


def traffic_jams(spark: SparkSession, data_dir: str, below: float = 1.39, grid: Grid = Grid(100, 100)) -> DataFrame:
    """Every traffic jam with its begin, first cell, end, extent, observations and vehicles.

    A cell of the map is jammed in a minute if more than half of its records
    are slower than ``below`` m/s (5 km/h). Jammed cells side by side in one
    minute belong together, and so does a cell that is jammed in successive
    minutes. The first cell is the southernmost, then westernmost, of the first minute.
    """
    parsed = parse_positions(record_lines(messages(spark, data_dir, "fcd")))
    records = distinct_records(parsed.select(*RECORD_KEY, "event_time", "x", "y", "speed", "vehicle", "n_fields"))
    xi, yi = grid.cell("x", "y")
    placed = records.where(has_time_and_position() & F.col("speed").isNotNull() & (F.col("n_fields") >= FCD_FIELD_COUNT)).select(
        F.floor(F.unix_seconds("event_time") / 60).alias("minute"), xi.alias("xi"), yi.alias("yi"), "vehicle", "speed"
    ).where("xi IS NOT NULL AND yi IS NOT NULL")
    seen = saved(placed.groupBy(*CELL, "vehicle").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("speed") < below).alias("slow")))
    jammed = seen.groupBy(*CELL).agg(F.sum("n").alias("n"), F.sum("slow").alias("slow")).where("2 * slow > n")
    # The numbers are written with the cells, so they stay what they are when a task runs again.
    cells = saved(jammed.select(*CELL, F.monotonically_increasing_id().alias("cell")))
    steps = F.inline(F.array(*[
        F.struct((F.col("minute") + m).alias("minute"), (F.col("xi") + x).alias("xi"), (F.col("yi") + y).alias("yi"))
        for m, x, y in ((1, 0, 0), (0, 1, 0), (0, 0, 1))
    ]))
    links = cells.select(F.col("cell").alias("a"), steps).join(cells.withColumnRenamed("cell", "b"), CELL).select("a", "b")
    labels = connected_components(links).withColumnRenamed("node", "cell")
    alone = F.when(F.col("component").isNull(), F.col("cell")).alias("alone")
    labelled = cells.join(labels, "cell", "left").select(*CELL, F.struct("component", alone).alias("jam"))
    first = first_rows(labelled, ["jam"], "minute", "yi", "xi").select("jam", F.struct(*CELL).alias("first"))
    jams = labelled.join(seen, CELL).groupBy("jam").agg(
        F.max("minute").alias("last"),
        F.count_distinct("xi", "yi").alias("cells"), F.sum("n").alias("observations"),
        F.count_distinct(F.nullif("vehicle", F.lit(""))).alias("vehicles"),
    )
    return jams.join(first, "jam").select(
        F.timestamp_seconds(F.col("first.minute") * 60).alias("jam_start"), "first.xi", "first.yi",
        F.timestamp_seconds((F.col("last") + 1) * 60).alias("jam_end"), "cells", "observations", "vehicles",
    )
