"""Parsing reading lines into typed readings, and rendering them back as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.readings import (
    reading_fields,
    reading_record_text,
    repaired_fields,
    temperature_field,
    timestamp_field,
)

LINE_KEY = ("file", "line_no")


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed fields, the field count ``n_fields`` and ``reject_reason`` (null when valid).

    The split and the pattern checks are costly, so they are computed once
    per line: a projection holds the split, a second one types the fields,
    and the results leave through a one-row generator. Catalyst can push a
    filter through projections (copying the costly expressions into it, and
    possibly into a coarse scan stage), but not below a generator that
    produces the filtered columns. One classification serves both the valid
    readings and the rejects.
    """
    return typed_fields(lines, reading_fields(value))


def typed_fields(rows: DataFrame, fields) -> DataFrame:
    """Classify the split reading ``fields`` of each row (see ``classify_lines``)."""
    cols = rows.columns
    split = rows.select(*cols, fields.alias("__f"))
    f = F.col("__f")
    typed = split.select(
        *cols,
        F.size(f).alias("__n"),
        F.get(f, 0).alias("__id"),
        timestamp_field(f).alias("__ts"),
        temperature_field(f).alias("__t"),
    )
    reason = (
        F.when(F.col("__n") < 3, F.lit("too_few_fields"))
        .when(F.col("__ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("__t").isNull(), F.lit("bad_temperature"))
    )
    parsed = F.struct(
        F.col("__n").alias("n_fields"),
        F.col("__id").alias("id"),
        F.col("__ts").alias("ts_ms"),
        F.col("__t").alias("temperature"),
        reason.alias("reject_reason"),
    )
    return typed.select(*cols, F.inline(F.array(parsed)))


def parse_readings(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Valid reading lines as keep..., id, ts_ms, temperature."""
    return (
        classify_lines(lines, value)
        .where(F.col("reject_reason").isNull())
        .select(*keep, "id", "ts_ms", "temperature")
    )


def reading_rejects(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Invalid reading lines as keep..., value, reason (the first failing check)."""
    return (
        classify_lines(lines, value)
        .where(F.col("reject_reason").isNotNull())
        .select(*keep, F.col(value).alias("value"), F.col("reject_reason").alias("reason"))
    )


def recovered_readings(rejects: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Rejected lines that are valid readings once an ISO time or a temperature with its unit is repaired: keep..., id, ts_ms, temperature."""
    typed = typed_fields(rejects.select(*keep, value), repaired_fields(reading_fields(value)))
    return typed.where(F.col("reject_reason").isNull()).select(*keep, "id", "ts_ms", "temperature")


def parse_id_temp(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines with at least three fields and a numeric field 2, as keep..., id, temperature.

    Field 1 is never read, so a malformed timestamp still passes.
    """
    return (
        classify_lines(lines, value)
        .where((F.col("n_fields") >= 3) & F.col("temperature").isNotNull())
        .select(*keep, "id", "temperature")
    )


def format_readings(readings: DataFrame, keep: Sequence[str] = LINE_KEY, name: str = "text") -> DataFrame:
    """Render readings as ``SensorReading{id='…', timestamp=…, temperature=…}``."""
    return readings.select(*keep, reading_record_text("id", "ts_ms", "temperature").alias(name))
