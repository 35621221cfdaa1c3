"""Message-source records (topic, partition, offset, timestamp, key, value).

``kafka_stream`` subscribes to topics through Spark's Kafka source; the
connector package must be on the classpath. Every other function works on
any DataFrame with the Kafka source's columns, batch or streaming, so the
same decoding serves live topics, replays and landed copies of a topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import decode_utf8

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "timestamp_type int, key binary, value binary"
)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` and return records with the columns of ``MESSAGE_SCHEMA``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        "key",
        "value",
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode key and value bytes as UTF-8 text, keeping each record's position and time.

    Invalid bytes become U+FFFD; a null key or value stays null; nothing is
    trimmed, so a trailing newline stays.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )
