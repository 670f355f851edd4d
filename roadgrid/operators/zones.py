"""Placing observations in map-grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.grid import DEFAULT_GRID, Grid


def assign_zone(df: DataFrame, grid: Grid = DEFAULT_GRID, x: str = "x", y: str = "y", out: str = "zone") -> DataFrame:
    """Add the cell id of (x, y) on ``grid``; a native expression, no UDF."""
    return df.withColumn(out, grid.zone(x, y))


def assign_zones_for_grids(
    df: DataFrame, sizes: Sequence[int], x: str = "x", y: str = "y"
) -> DataFrame:
    """One row per input row and square grid size n, with ``grid_n`` and ``zone``.

    All grids come from the same scan; each row is repeated once per grid
    before aggregation, and partial aggregation folds the copies map-side.
    """
    cells = F.array(
        *[
            F.struct(F.lit(int(n)).alias("grid_n"), Grid(int(n), int(n)).zone(x, y).alias("zone"))
            for n in sizes
        ]
    )
    return df.withColumn("_cells", F.explode(cells)).select(
        *[c for c in df.columns], F.col("_cells.grid_n").alias("grid_n"), F.col("_cells.zone").alias("zone")
    )
