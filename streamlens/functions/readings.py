"""Expressions over sensor reading lines of the form ``id,timestamp_ms,temperature``.

A line is split at every comma with trailing empty fields dropped. It is a
valid reading when it has at least three fields, field 1 is an optional sign
followed by ASCII digits within the signed 64-bit range, and field 2, trimmed
of characters up to U+0020, is a decimal number (optional sign, fraction and
exponent) or NaN / Infinity. Field 0 is the sensor id, kept exactly as written.
Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.text import java_split, trim_control

# Reasons a reading line is rejected, in the order the checks run.
READING_REJECT_REASONS = ("too_few_fields", "bad_timestamp", "bad_temperature")

TIMESTAMP_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TEMPERATURE_PATTERN = rf"\A(NaN|-?Infinity|{DECIMAL})\z"
CELSIUS_PATTERN = rf"\A{DECIMAL}C\z"
ISO_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_fields(value: Column | str) -> Column:
    """The comma fields of a reading line (trailing empty fields dropped)."""
    return java_split(value, ",")


def timestamp_field(fields: Column) -> Column:
    """Field 1 as a long, or null when it is not a plain signed integer within 64 bits."""
    raw = F.get(fields, 1)
    return F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("long"))


def temperature_field(fields: Column) -> Column:
    """Field 2 as a double, or null when it is not a decimal number, NaN or Infinity."""
    raw = trim_control(F.get(fields, 2))
    return F.when(raw.rlike(TEMPERATURE_PATTERN), raw.try_cast("double"))


def repaired_fields(fields: Column) -> Column:
    """The fields with a UTC time like ``2026-02-01T00:00:00`` in milliseconds, and a temperature like ``23.4C`` without its unit."""
    time, temperature = F.get(fields, 1), trim_control(F.get(fields, 2))
    moment = F.when(time.rlike(ISO_PATTERN), F.try_to_timestamp(F.concat(time, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    fixed_time = F.coalesce(F.unix_millis(moment).cast("string"), time)
    fixed_temperature = F.when(temperature.rlike(CELSIUS_PATTERN), F.regexp_replace(temperature, r"C\z", "")).otherwise(temperature)
    return F.when(F.size(fields) >= 3, F.array(F.get(fields, 0), fixed_time, fixed_temperature)).otherwise(fields)


def reading_reject_reason(fields: Column) -> Column:
    """The first failing check of a split reading line, or null when the line is valid."""
    return (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(timestamp_field(fields).isNull(), F.lit("bad_timestamp"))
        .when(temperature_field(fields).isNull(), F.lit("bad_temperature"))
    )


def temperature_text(temperature: Column | str) -> Column:
    """A double as the JVM prints it: shortest digits with one fraction digit, 1.0E7, NaN, Infinity."""
    return _col(temperature).cast("string")


def reading_record_text(id_: Column | str, ts_ms: Column | str, temperature: Column | str) -> Column:
    """Display text of a reading record: ``SensorReading{id='…', timestamp=…, temperature=…}``.

    A null timestamp prints as ``null``; the id is printed unchanged.
    """
    return F.concat(
        F.lit("SensorReading{id='"),
        _col(id_),
        F.lit("', timestamp="),
        F.coalesce(_col(ts_ms).cast("string"), F.lit("null")),
        F.lit(", temperature="),
        temperature_text(temperature),
        F.lit("}"),
    )


def is_high(temperature: Column | str, threshold: float = 50.0) -> Column:
    """True when the temperature is strictly above the threshold.

    Spark orders NaN above every number, so NaN is excluded explicitly: a NaN
    reading is not greater than any threshold.
    """
    t = _col(temperature)
    return (t > F.lit(float(threshold))) & ~F.isnan(t)
