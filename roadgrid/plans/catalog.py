"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadgrid.plans import emissions, estimates, jams, lanes, quality, records, texts, traces, traffic, trips, vehicles, windowing

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "emissions_running_means": emissions.emissions_running_means,
    "zone_emission_means_tumbling": emissions.zone_emission_means_tumbling,
    "zone_emission_means_rounded": emissions.zone_emission_means_rounded,
    "gap_window_emission_means": emissions.gap_window_emission_means,
    "emission_grid_sweep": emissions.emission_grid_sweep,
    "emissions_final_means": emissions.emissions_final_means,
    "arrival_sliding_emission_means": emissions.arrival_sliding_emission_means,
    "wall_clock_emission_windows": emissions.wall_clock_emission_windows,
    "watermarked_final_means": emissions.watermarked_final_means,
    "traffic_running_counts": traffic.traffic_running_counts,
    "lane_zone_counts_tumbling": traffic.lane_zone_counts_tumbling,
    "lane_zone_counts_field1": traffic.lane_zone_counts_field1,
    "busiest_lane_windows": traffic.busiest_lane_windows,
    "traffic_final_counts": traffic.traffic_final_counts,
    "traffic_final_counts_field1": traffic.traffic_final_counts_field1,
    "arrival_sliding_lane_counts": traffic.arrival_sliding_lane_counts,
    "arrival_gap_window_counts": traffic.arrival_gap_window_counts,
    "watermarked_final_counts": traffic.watermarked_final_counts,
    "window_function_apply": windowing.window_function_apply,
    "window_bounds_text": texts.window_bounds_text,
    "window_bounds_ms": texts.window_bounds_ms,
    "emission_result_text": texts.emission_result_text,
    "count_result_text": texts.count_result_text,
    "emission_console_text": texts.emission_console_text,
    "count_console_text": texts.count_console_text,
    "emission_framed_text": texts.emission_framed_text,
    "count_framed_text": texts.count_framed_text,
    "message_lines": records.message_lines,
    "parsed_emission_messages": records.parsed_emission_messages,
    "parsed_position_messages": records.parsed_position_messages,
    "emission_zones": records.emission_zones,
    "position_zones_8x8": records.position_zones_8x8,
    "lane_normalization": records.lane_normalization,
    "emission_message_audit": records.emission_message_audit,
    "position_message_audit": records.position_message_audit,
    "trace_body_lines": traces.trace_body_lines,
    "nonempty_position_lines": traces.nonempty_position_lines,
    "trace_line_audit": traces.trace_line_audit,
    "replay_run_report": traces.replay_run_report,
    "ingest_emission_trace": traces.ingest_emission_trace,
    "ingest_position_trace": traces.ingest_position_trace,
    "emissions_backfill_from_traces": traces.emissions_backfill_from_traces,
    "traffic_backfill_from_traces": traces.traffic_backfill_from_traces,
    "elapsed_time_emission_means": emissions.elapsed_time_emission_means,
    "zone_emission_running_text": texts.zone_emission_running_text,
    "lane_counts_processing_sliding": traffic.lane_counts_processing_sliding,
    "late_record_counts": quality.late_record_counts,
    "quarantine_reason_counts": quality.quarantine_reason_counts,
    "topic_delivery_audit": quality.topic_delivery_audit,
    "slow_traffic_episodes": traffic.slow_traffic_episodes,
    "zone_traffic_and_emissions": traffic.zone_traffic_and_emissions,
    "vehicle_trips": trips.vehicle_trips,
    "zone_origin_destination": trips.zone_origin_destination,
    "lane_emission_totals": lanes.lane_emission_totals,
    "lane_travel_times": lanes.lane_travel_times,
    "traffic_jams": jams.traffic_jams,
    "vehicle_observations": vehicles.vehicle_observations,
    "vehicle_last_positions": vehicles.vehicle_last_positions,
    "emissions_from_positions": estimates.emissions_from_positions,
    "emission_estimate_errors": estimates.emission_estimate_errors,
}
