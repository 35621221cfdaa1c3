"""Operators over message-source records (topic, partition, offset, timestamp, key, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.readings import is_high, reading_fields, reading_record_text, temperature_text
from streamlens.operators.readings import typed_fields
from streamlens.operators.scan import Running, running_aggregates
from streamlens.functions.text import decode_utf8

POSITION = ("topic", "partition", "offset")
OUTCOMES = ("valid", "null_value", "too_few_fields", "bad_timestamp", "bad_temperature")


def classify_messages(records: DataFrame) -> DataFrame:
    """Decode each record's value and parse it as a reading.

    Adds text, n_fields, id, ts_ms, temperature, reject_reason and outcome:
    'valid', 'null_value' or the first failing check of the reading rule.
    Each value is decoded and checked once (see ``classify_lines``).
    """
    with_text = records.select(*records.columns, decode_utf8("value").alias("text"))
    typed = typed_fields(with_text, reading_fields("text"))
    return typed.withColumn(
        "outcome",
        F.when(F.col("text").isNull(), F.lit("null_value")).otherwise(F.coalesce("reject_reason", F.lit("valid"))),
    )


def parse_error_rate(records: DataFrame, distinct=None) -> DataFrame:
    """Per topic and partition: records and the count of each outcome (map-side combined).

    ``distinct``, when given, removes repeated records from the per-record
    outcomes before counting (position plus outcome is all that is shuffled).
    """
    classified = classify_messages(records).select(*POSITION, "outcome")
    if distinct is not None:
        classified = distinct(classified)
    return classified.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES],
    )


def valid_readings(records: DataFrame) -> DataFrame:
    """Records whose value is a valid reading: position, timestamp, id, ts_ms, temperature."""
    return (
        classify_messages(records)
        .where(F.col("outcome") == "valid")
        .select(*POSITION, "timestamp", "id", "ts_ms", "temperature")
    )


def reformat_messages(records: DataFrame) -> DataFrame:
    """Render every valid reading record as record text: position, value."""
    return valid_readings(records).select(*POSITION, reading_record_text("id", "ts_ms", "temperature").alias("value"))


def temperature_alerts(records: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Warning text '(id,temperature,high temp warning)' for every valid reading above the threshold."""
    return (
        valid_readings(records)
        .where(is_high("temperature", threshold))
        .select(
            *POSITION,
            F.concat(F.lit("("), F.col("id"), F.lit(","), temperature_text("temperature"), F.lit(",high temp warning)"))
            .alias("alert"),
        )
    )


def message_dedup(records: DataFrame) -> DataFrame:
    """Collapse producer retries: one row per distinct (topic, partition, key, value, timestamp).

    Output: topic, partition, offset (the first holding the message) and
    copies (distinct offsets holding it). Exact copies of one position must be
    removed first. Null keys and values group together.
    """
    return records.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    ).select("topic", "partition", "offset", "copies")


def encode_messages(rendered: DataFrame, topic: str, text: str = "text", keep=("seq",)) -> DataFrame:
    """Keyless messages for ``topic``: keep..., topic, key (null), value (UTF-8 bytes of ``text``)."""
    return rendered.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(text), "UTF-8").alias("value"),
    )


def reading_id_temp(records: DataFrame) -> DataFrame:
    """Records with an id and a numeric field 2 (field 1 unchecked): position, timestamp, id, temperature."""
    return (
        classify_messages(records)
        .where((F.col("n_fields") >= 3) & F.col("temperature").isNotNull())
        .select(*POSITION, "timestamp", "id", "temperature")
    )


def decode_utf8_value(records: DataFrame) -> DataFrame:
    """Position and value text of each record: topic, partition, offset, text."""
    return records.select(*POSITION, decode_utf8("value").alias("text"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Longest runs of consecutive offsets: topic, partition, first_offset, last_offset, missing_before.

    ``records`` has each topic, partition and offset once. Within a run, offsets and their ranks rise together.
    """
    placed = running_aggregates(
        records, ["topic", "partition"], ["offset"], [Running("__rank", "count"), Running("__previous", "previous", "offset")]
    )
    runs = placed.groupBy("topic", "partition", (F.col("offset") - F.col("__rank")).alias("__run")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.min("__previous").alias("__before")
    )
    missing = F.when(F.col("__before") < F.col("first_offset"), F.col("first_offset") - F.col("__before") - 1)
    return runs.select("topic", "partition", "first_offset", "last_offset", missing.alias("missing_before"))
