"""Readers for the inputs of the reading and word-count jobs."""

from streamlens.sources.tables import (
    read_table,
    once,
    distinct_lines,
    distinct_records,
    gateway_readings,
    reading_lines,
    reading_messages,
    text_lines,
    sensor_table,
)
from streamlens.sources.files import read_text_files, scan_text_files, watch_text_files, watch_table_files
from streamlens.sources.messages import decode_messages, kafka_stream

__all__ = [
    "read_table",
    "once",
    "distinct_lines",
    "distinct_records",
    "gateway_readings",
    "reading_lines",
    "reading_messages",
    "text_lines",
    "sensor_table",
    "read_text_files",
    "scan_text_files",
    "watch_text_files",
    "watch_table_files",
    "decode_messages",
    "kafka_stream",
]
