"""Approximate aggregates built on Spark's mergeable sketches.

Both HyperLogLog++ (``approx_count_distinct``) and the quantile summary
behind ``percentile_approx`` are partial aggregates: each task builds a
small sketch and only sketches are shuffled, so a hot key costs one sketch
per task, never its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.windows import window_start


def approx_distinct_per_window(
    readings: DataFrame, size_ms: int, value: str = "id", ts: str = "ts_ms", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct ``value`` per tumbling window: window_start_ms, distinct_ids."""
    return (
        readings.where(F.col(ts).isNotNull())
        .groupBy(window_start(ts, size_ms).alias("window_start_ms"))
        .agg(F.approx_count_distinct(value, rsd).cast("long").alias("distinct_ids"))
    )


def approx_quantiles(
    readings: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.95, 0.99),
    key: str = "id",
    value: str = "temperature",
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per key: key, n, p50, p95, p99, ...

    Rank error is at most ``n / accuracy``. Null and NaN values are left out.
    """
    clean = readings.where(F.col(value).isNotNull() & ~F.isnan(value))
    q = F.percentile_approx(value, list(probabilities), accuracy)
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return (
        clean.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(key, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )
