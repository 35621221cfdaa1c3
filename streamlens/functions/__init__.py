"""Column expressions shared by batch and streaming operators."""

from streamlens.functions.text import java_split, trim_control, utf16_length, decode_utf8
from streamlens.functions.readings import (
    READING_REJECT_REASONS,
    reading_fields,
    reading_reject_reason,
    temperature_text,
    reading_record_text,
    is_high,
)

__all__ = [
    "java_split",
    "trim_control",
    "utf16_length",
    "decode_utf8",
    "READING_REJECT_REASONS",
    "reading_fields",
    "reading_reject_reason",
    "temperature_text",
    "reading_record_text",
    "is_high",
]
