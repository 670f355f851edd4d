"""Result rows rendered as the text the jobs print and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgrid.operators.formats import (
    count_console_line,
    count_framed_line,
    count_result_value,
    emission_console_line,
    emission_framed_line,
    emission_result_value,
    window_bounds_ms as bounds_ms,
    window_bounds_text as bounds_text,
)
from roadgrid.plans.emissions import emissions_final_means, emissions_running_means, zone_emission_means_tumbling
from roadgrid.plans.traffic import lane_zone_counts_tumbling, traffic_final_counts


def window_bounds_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling lane counts with window bounds as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return bounds_text(lane_zone_counts_tumbling(spark, data_dir))


def window_bounds_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling zone means with window bounds as epoch milliseconds."""
    return bounds_ms(zone_emission_means_tumbling(spark, data_dir))


def emission_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tumbling zone-mean row as its ';'-joined output-topic line."""
    means = zone_emission_means_tumbling(spark, data_dir)
    return means.select("zone", "window_start", emission_result_value(means).alias("value"))


def zone_emission_running_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each running zone-mean row, one per overlapping window, as its ';'-joined output-topic line."""
    means = emissions_running_means(spark, data_dir)
    return means.select("zone", "window_start", emission_result_value(means).alias("value"))


def count_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tumbling lane-count row as its ';'-joined output-topic line, trailing ';' included."""
    counts = lane_zone_counts_tumbling(spark, data_dir)
    return counts.select("lane", "zone", "window_start", count_result_value(counts).alias("value"))


def emission_console_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tumbling zone-mean row as a labelled console line."""
    means = zone_emission_means_tumbling(spark, data_dir)
    return means.select("zone", "window_start", emission_console_line(means).alias("line"))


def count_console_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tumbling lane-count row as a labelled console line."""
    counts = lane_zone_counts_tumbling(spark, data_dir)
    return counts.select("lane", "zone", "window_start", count_console_line(counts).alias("line"))


def emission_framed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed arrival-time zone-mean row as a bar-framed, tab-separated line."""
    means = emissions_final_means(spark, data_dir)
    return means.select("zone", "window_start", emission_framed_line(means).alias("line"))


def count_framed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed arrival-time lane-count row as a bar-framed, tab-separated line."""
    counts = traffic_final_counts(spark, data_dir)
    return counts.select("lane", "zone", "window_start", count_framed_line(counts).alias("line"))
