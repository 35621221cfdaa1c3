"""Per-key running aggregates that emit one row per input row, and last-value reductions.

Running operators take an explicit ``order`` column, unique within a key,
because arrival order is not a property of a DataFrame. They are built on
the skew-safe prefix scan, so a hot key is spread over many tasks.
Temperatures follow Spark's ordering, where NaN ranks above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import Running, running_aggregates


def rolling_sum(readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """order, key, running_count and running_sum of ``value`` up to and including each row."""
    out = running_aggregates(
        readings, [key], [order], [Running("running_count", "count"), Running("running_sum", "sum", value)]
    )
    return out.select(order, key, "running_count", "running_sum")


def rolling_max(
    readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature", carry: str = "ts_ms"
) -> DataFrame:
    """Running maximum of ``value``; ``carry`` stays that of the key's first row (null allowed)."""
    out = running_aggregates(
        readings, [key], [order], [Running("__first", "first", carry), Running("__max", "max", value)]
    )
    return out.select(order, key, F.col("__first").alias(carry), F.col("__max").alias(value))


def rolling_reduce(
    readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature", carry: str = "ts_ms"
) -> DataFrame:
    """Running maximum of ``value`` with the current row's own ``carry``."""
    out = running_aggregates(readings, [key], [order], [Running("__max", "max", value)])
    return out.select(order, key, carry, F.col("__max").alias(value))


def best_reading(order: str = "seq", value: str = "temperature", carry: str = "ts_ms") -> Column:
    """A row's ``value`` (v), ``order`` (o) and ``carry`` (c), whose maximum is the largest value, the earliest row winning a tie."""
    return F.struct(
        F.col(value).alias("v"), (-F.col(order)).alias("neg_order"), F.col(order).alias("o"), F.col(carry).alias("c")
    )


def rolling_max_by(
    readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature", carry: str = "ts_ms"
) -> DataFrame:
    """The running best row: largest ``value``, the earliest row (smallest ``order``) winning a tie.

    Output: order, key, max_<order> (the best row's order), carry and value of the best row.
    """
    out = running_aggregates(readings, [key], [order], [Running("__best", "max", best_reading(order, value, carry))])
    return out.select(
        order,
        key,
        F.col("__best.o").alias(f"max_{order}"),
        F.col("__best.c").alias(carry),
        F.col("__best.v").alias(value),
    )


def latest_per_key(readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """Per key, the value of the row with the largest ``order``: key, order, value.

    ``max_by`` is combined map-side, so a hot key is reduced before the shuffle.
    """
    return readings.groupBy(key).agg(
        F.max(order).alias(order), F.max_by(F.col(value), F.col(order)).alias(value)
    )


def latest_by_event_time(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the reading with the largest ts_ms, ties to the larger seq: id, seq, ts_ms, temperature."""
    best = F.max_by(F.struct("seq", "ts_ms", "temperature"), F.struct("ts_ms", "seq"))
    return readings.groupBy(key).agg(best.alias("b")).select(key, "b.seq", "b.ts_ms", "b.temperature")


def late_readings(readings: DataFrame, allowance_ms: int, order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    """Readings whose time is more than ``allowance_ms`` behind the largest time seen before them.

    "Before" is ``order`` across all keys, so this is a global prefix maximum,
    computed block-wise rather than in one task.
    """
    out = running_aggregates(readings, [], [order], [Running("max_seen_ms", "max", ts, inclusive=False)])
    return out.where(F.col(ts) < F.col("max_seen_ms") - F.lit(allowance_ms)).select(
        order, "id", ts, "max_seen_ms", (F.col("max_seen_ms") - F.col(ts)).alias("lateness_ms")
    )
