"""Road-traffic telemetry analytics on Spark.

The package turns raw ``;``-delimited vehicle emission (EMS) and position (FCD)
records, as landed from a message topic or archived as trace files, into
per-zone pollutant means and per-lane observation counts over time windows.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.
"""

from roadgrid.grid import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]
