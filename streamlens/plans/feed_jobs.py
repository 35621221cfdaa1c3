"""Jobs over all feeds of readings at once: landed files, message topics and device gateways.

Every feed is read once. Readings take one shape, with ``source`` naming their feed, and one aggregate settles them per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.messages import classify_messages
from streamlens.operators.readings import classify_lines
from streamlens.sources.tables import gateway_readings, once, reading_lines, reading_messages, sensor_table

SOURCES = ("files", "messages", "gateways")


def classified_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every line, record and gateway reading: source, place, text, reason, id, ts_ms, temperature, arrived.

    ``reason`` tells why a line or record is invalid; valid ones have none, and no text. ``place`` identifies them within their source.
    """
    reading = ("id", "ts_ms", "temperature")
    lines = classify_lines(reading_lines(spark, folder))
    records = classify_messages(reading_messages(spark, folder))
    reason = F.when(F.col("outcome") != "valid", F.col("outcome"))
    gateway = gateway_readings(spark, folder)

    def shaped(rows: DataFrame, source: str, place, text, why, arrived: str) -> DataFrame:
        bad = why.isNotNull()
        return rows.select(
            F.lit(source).alias("source"), place.alias("place"), F.when(bad, text).alias("text"), why.alias("reason"),
            *[F.when(~bad, F.col(c)).alias(c) for c in reading], F.col(arrived).cast("timestamp").alias("arrived"),
        )

    files = once(shaped(lines, "files", F.concat_ws(":", "file", "line_no"), F.col("value"), F.col("reject_reason"), "file_mtime"))
    messages = once(shaped(records, "messages", F.concat_ws(":", "topic", "partition", "offset"), F.col("text"), reason, "timestamp"))
    none = F.lit(None).cast("string")
    return files.unionByName(messages).unionByName(shaped(gateway, "gateways", F.col("seq").cast("string"), none, none, "received_at"))


def _per_source(rows: str = "source") -> list:
    return [F.count_if(F.col(rows) == source).alias(f"from_{source}") for source in SOURCES]


def settled_readings(feeds: DataFrame) -> DataFrame:
    """One row per id and ts_ms of the valid readings of ``classified_feeds``: the temperature that arrived last, and counts per source.

    At equal arrival times the largest temperature counts, NaN above all.
    """
    timed = feeds.where(F.col("reason").isNull() & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())
    last = F.max(F.struct("arrived", "temperature"))["temperature"]
    return timed.groupBy("id", "ts_ms").agg(last.alias("temperature"), *_per_source())


def sensor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor id of the stored table or a feed: id, stored, readings per source, first_ts_ms and last_ts_ms.

    Shows stored sensors that fell silent and ids that nobody registered. Ids compare exactly.
    """
    seen = classified_feeds(spark, folder).where(F.col("reason").isNull()).select("source", "id", "ts_ms")
    stored = sensor_table(spark, folder).select(F.lit("stored").alias("source"), "id", F.lit(None).cast("long").alias("ts_ms"))
    return seen.unionByName(stored).groupBy("id").agg(
        F.bool_or(F.col("source") == "stored").alias("stored"), *_per_source(), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )
