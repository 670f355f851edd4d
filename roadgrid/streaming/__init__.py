"""Structured Streaming forms of the jobs, and the sinks they write to."""

from roadgrid.streaming.sinks import (
    ConsoleSink,
    TableSink,
    TopicSink,
    kafka_write_options,
    latest_result,
    tee,
)
from roadgrid.streaming.jobs import (
    start_final_counts,
    start_final_means,
    start_running_counts,
    start_running_means,
    start_watermarked_counts,
    start_watermarked_means,
)

__all__ = [
    "ConsoleSink",
    "TableSink",
    "TopicSink",
    "kafka_write_options",
    "latest_result",
    "start_final_counts",
    "start_final_means",
    "start_running_counts",
    "start_running_means",
    "start_watermarked_counts",
    "start_watermarked_means",
    "tee",
]
