"""Time, session and count windows over keyed readings (batch form).

Time windows are epoch-aligned and half-open, ``[start, end)`` in epoch
milliseconds; empty windows produce no row. Window bounds are computed with
integer arithmetic on the millisecond column, so they do not depend on the
session time zone; a bound beyond 64 bits is null. Grouping by (key, window) spreads a hot key over its many
windows, and every aggregate is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.readings import is_high
from streamlens.operators.scan import Running, cut_lineage, running_aggregates, running_count

DAY_MS = 86_400_000


def window_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts_ms`` (floor, also for negative times).

    A start or end beyond 64 bits is null; the reading still counts.
    """
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms)))


def tumbling_counts(
    readings: DataFrame, size_ms: int, key: str = "id", ts: str = "ts_ms", end_only: bool = False
) -> DataFrame:
    """Rows per key and tumbling window: key, window_start_ms, window_end_ms, cnt (or key, window_end_ms, cnt)."""
    counted = (
        readings.where(F.col(ts).isNotNull())
        .groupBy(key, window_start(ts, size_ms).alias("window_start_ms"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))
    )
    if end_only:
        return counted.select(key, "window_end_ms", "cnt")
    return counted.select(key, "window_start_ms", "window_end_ms", "cnt")


def sliding_counts(readings: DataFrame, size_ms: int, slide_ms: int, key: str = "id", ts: str = "ts_ms") -> DataFrame:
    """Rows per key and sliding window ``[k*slide, k*slide + size)``: key, window_start_ms, window_end_ms, cnt.

    Each row is emitted once per window holding it (``size / slide`` windows
    when the size is a multiple of the slide), then counted map-side.
    """
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    copies = size_ms // slide_ms
    last = window_start(ts, slide_ms)
    starts = F.array(*[F.try_subtract(last, F.lit(i * slide_ms)) for i in range(copies)])
    return (
        readings.where(F.col(ts).isNotNull())
        .select(key, F.explode(starts).alias("window_start_ms"))
        .groupBy(key, "window_start_ms")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(key, "window_start_ms", F.try_add("window_start_ms", F.lit(size_ms)).alias("window_end_ms"), "cnt")
    )


def window_min(readings: DataFrame, size_ms: int, key: str = "id") -> DataFrame:
    """Lowest temperature per key and window, with the ts_ms of the window's first reading (by seq)."""
    return (
        readings.groupBy(key, window_start("ts_ms", size_ms).alias("ws"))
        .agg(F.min_by("ts_ms", "seq").alias("ts_ms"), F.min("temperature").alias("temperature"))
        .select(key, F.try_add("ws", F.lit(size_ms)).alias("window_end_ms"), "ts_ms", "temperature")
    )


def window_reduce(readings: DataFrame, size_ms: int, key: str = "id") -> DataFrame:
    """Largest temperature per key and window, with the ts_ms of the window's last reading (by seq)."""
    return (
        readings.groupBy(key, window_start("ts_ms", size_ms).alias("ws"))
        .agg(F.max_by("ts_ms", "seq").alias("ts_ms"), F.max("temperature").alias("temperature"))
        .select(key, F.try_add("ws", F.lit(size_ms)).alias("window_end_ms"), "ts_ms", "temperature")
    )


def window_stats(readings: DataFrame, size_ms: int, key: str = "id", threshold: float = 50.0) -> DataFrame:
    """Per key and window: cnt, cnt_high, min/max/avg temperature, first and last temperature by seq."""
    return (
        readings.groupBy(key, window_start("ts_ms", size_ms).alias("window_start_ms"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count_if(is_high("temperature", threshold)).alias("cnt_high"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.min_by("temperature", "seq").alias("first_temperature"),
            F.max_by("temperature", "seq").alias("last_temperature"),
        )
    )


def daily_summary(readings: DataFrame, key: str = "id", threshold: float = 50.0) -> DataFrame:
    """Per key and UTC day of ts_ms: cnt, cnt_high, min/max/avg temperature."""
    day_no = window_start("ts_ms", DAY_MS) / F.lit(DAY_MS)
    return readings.groupBy(key, F.date_from_unix_date(day_no.try_cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(is_high("temperature", threshold)).alias("cnt_high"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    )


def session_windows(readings: DataFrame, gap_ms: int, key: str = "id", ts: str = "ts_ms") -> DataFrame:
    """Event-time sessions per key: a row more than ``gap_ms`` after the key's previous row starts a new one.

    Output: key, session_start_ms, session_end_ms (last time + gap, exclusive), cnt.
    Rows are first collapsed to distinct (key, time) with counts; the gaps and
    the session starts are then found with two skew-safe scans, so a hot key
    with many sessions is spread over many tasks. The first scan's result is
    checkpointed (when the cluster names a checkpoint folder) so the second
    does not recompute it in each of its branches.
    """
    timed = readings.where(F.col(ts).isNotNull())
    times = timed.groupBy(key, ts).agg(F.count(F.lit(1)).alias("__n"))
    with_prev = running_aggregates(times, [key], [ts], [Running("__prev", "previous", ts)], split_source=timed)
    starts = cut_lineage(
        with_prev.withColumn(
            "__start",
            # A difference beyond 64 bits is null, and longer than any gap.
            F.when(F.col("__prev").isNull() | F.coalesce(F.try_subtract(ts, "__prev") > F.lit(gap_ms), F.lit(True)), F.col(ts)),
        )
    )
    assigned = running_aggregates(
        starts, [key], [ts], [Running("session_start_ms", "max", "__start")], split_source=timed
    )
    return assigned.groupBy(key, "session_start_ms").agg(
        F.try_add(F.max(ts), F.lit(gap_ms)).alias("session_end_ms"), F.sum("__n").alias("cnt")
    )


def count_blocks(readings: DataFrame, size: int, key: str = "id", order: str = "seq") -> DataFrame:
    """Consecutive blocks of ``size`` rows per key in ``order``; only full blocks: key, block_no, first_seq, last_seq, cnt."""
    return blocks_of_numbered(running_count(readings, [key], [order], "__n"), size, key, order).where(F.col("cnt") == F.lit(size))


def blocks_of_numbered(numbered: DataFrame, size: int, key: str = "id", order: str = "seq") -> DataFrame:
    """Blocks, also unfinished ones, of rows that ``__n`` numbers from 1 within their key."""
    return numbered.groupBy(key, F.floor((F.col("__n") - 1) / F.lit(size)).alias("block_no")).agg(
        F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"), F.count(F.lit(1)).alias("cnt")
    )


def sliding_count_avg(
    readings: DataFrame, size: int = 10, slide: int = 3, key: str = "id", order: str = "seq", value: str = "temperature"
) -> DataFrame:
    """On every ``slide``-th row of a key, the mean of its last ``size`` values (fewer at the start).

    Output: order, key, n_rows, avg_<value>, last_<value>. Each row is copied
    to the (at most ``size // slide + 1``) firing rows whose window holds it,
    then each firing row's window is aggregated as its own small group, so
    no window function runs over a whole key.
    """
    return averages_of_numbered(running_count(readings, [key], [order], "__n"), size, slide, key, order, value)


def averages_of_numbered(
    numbered: DataFrame, size: int, slide: int, key: str = "id", order: str = "seq", value: str = "temperature"
) -> DataFrame:
    """``sliding_count_avg`` of rows that ``__n`` numbers within their key; rows without ``order`` only lend their value."""
    m = F.col("__n")
    first_fire = ((m + F.lit(slide - 1)) / F.lit(slide)).cast("long") * F.lit(slide)
    fires = F.sequence(first_fire, m + F.lit(size - 1), F.lit(slide).cast("long"))
    spread = numbered.select(
        key, order, value, m.alias("__m"),
        F.explode(F.when(first_fire <= m + F.lit(size - 1), fires).otherwise(F.array().cast("array<bigint>"))).alias("__t"),
    )
    own = F.col("__m") == F.col("__t")
    grouped = spread.groupBy(key, "__t").agg(
        F.max(F.when(own, F.col(order))).alias(order),
        F.first(F.when(own, F.col(value)), ignorenulls=True).alias(f"last_{value}"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.avg(value).alias(f"avg_{value}"),
    )
    return grouped.where(F.col(order).isNotNull()).select(order, key, "n_rows", f"avg_{value}", f"last_{value}")
