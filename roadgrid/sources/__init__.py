"""Where records come from: landed topic tables, live topics and trace files."""

from roadgrid.sources.tables import read_table, table_path
from roadgrid.sources.messages import (
    MESSAGE_SCHEMA,
    decode_lines,
    landed_messages,
    landed_message_stream,
    topic_stream,
    topic_stream_options,
)
from roadgrid.sources.traces import scan_trace_file, trace_body_lines

__all__ = [
    "MESSAGE_SCHEMA",
    "decode_lines",
    "landed_message_stream",
    "landed_messages",
    "read_table",
    "scan_trace_file",
    "table_path",
    "topic_stream",
    "topic_stream_options",
]
