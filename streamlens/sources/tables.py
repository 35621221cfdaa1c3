"""Batch readers for a folder holding one Parquet file (or folder) per table.

``folder`` is any Hadoop-compatible path. Each reader selects only the
columns the jobs use, so Parquet column pruning applies from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_KEY = ("file", "line_no")
RECORD_KEY = ("topic", "partition", "offset")


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table's Parquet scan as stored, for cheap side passes such as block split points."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, key: tuple[str, ...] = ()) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, spread over the cluster if coarse."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), key)


def spread(df: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Give a scan at least one task per core.

    A large input arrives in many file splits and is returned as it is. A
    small one stored as a single row group scans in one task, which would run
    all row-wise parsing on one core; it is hash-partitioned on ``key`` (or
    round-robin without one). Hashing on the copy key (file, line_no) or
    (topic, partition, offset) lets a later copy removal reuse this
    partitioning instead of shuffling again, and a unique key (such as seq)
    avoids the local sort that makes round-robin spreading repeatable. With a
    key the partition count is left to adaptive execution, which keeps
    partitions small enough to use the cores without making thousands of
    empty tasks on a large cluster. Filters and column pruning still reach
    the scan below the exchange.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(*key) if key else df.repartition(want)


def once(df: DataFrame) -> DataFrame:
    """Remove exact copies.

    A line picked up twice, or a message position delivered twice, is stored
    as an exact copy of the row, and every job counts it once. Whatever a job
    derives row by row from a copy is again an exact copy, so jobs remove
    copies *after* their filters and projections: the shuffle then moves only
    the rows and columns the job keeps (for example parsed readings instead
    of raw lines with long junk), and filters still reach the Parquet scan.
    ``distinct`` is a hash aggregate combined map-side; copies land in the
    same task, and no key is hot because a line has only a few copies.
    Grouping normalizes floating-point keys, so a -0.0 comes out as 0.0 (equal
    in every comparison); text rendered before this step keeps its sign.
    """
    return df.distinct()


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file, line_no) of a line table (copies are exact)."""
    return once(df)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per message position (topic, partition, offset) (copies are exact)."""
    return once(df)


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed reading files: file, line_no, value, file_mtime, copies included (see ``once``)."""
    return read_table(spark, folder, "reading_lines", LINE_KEY).select("file", "line_no", "value", "file_mtime")


def text_lines(spark: SparkSession, folder: str, columns=("file", "line_no", "value", "file_mtime")) -> DataFrame:
    """Lines of free-text files. The table holds each line once, so that no text is shuffled before its words are counted."""
    return scan(spark, folder, "text_lines").select(*columns)


def gateway_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from device gateways: seq, id, ts_ms, temperature, received_at."""
    return read_table(spark, folder, "gateway_readings", ("seq",)).select(
        "seq", "id", "ts_ms", "temperature", "received_at"
    )


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the reading topics, copies of a position included (see ``once``)."""
    return read_table(spark, folder, "reading_messages", RECORD_KEY).select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"
    )


def sensor_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed sensor table (id, temp) as it stands before a merge."""
    return read_table(spark, folder, "sensor_reading", ("id",)).select("id", "temp")
