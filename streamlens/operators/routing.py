"""Threshold routing of readings: tag, select branches, merge and re-shape them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.readings import is_high
from streamlens.operators.scan import Running, running_aggregates

HIGH, LOW = "high", "low"
WARNING, NORMAL = "high temp warning", "normal"


def branch(temperature: str = "temperature", threshold: float = 50.0):
    """'high' when the temperature is above the threshold, else 'low' (equal and NaN are low)."""
    return F.when(is_high(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def threshold_split(readings: DataFrame, threshold: float = 50.0, temperature: str = "temperature") -> DataFrame:
    """Add ``tags``, a one-element array: high or low. Readings with a null temperature are left out."""
    return readings.where(F.col(temperature).isNotNull()).withColumn(
        "tags", F.array(branch(temperature, threshold))
    )


def select_tag(tagged: DataFrame, tag: str) -> DataFrame:
    """The branch of rows whose tags contain ``tag``."""
    return tagged.where(F.array_contains("tags", F.lit(tag)))


def select_tags(tagged: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Rows whose tags share at least one value with ``tags``, each row once."""
    wanted = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    return tagged.where(F.arrays_overlap("tags", wanted))


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-shaped frames by column name, keeping duplicates (batch or streaming)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_comap(high: DataFrame, low: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map two differently shaped branches into one stream of warning and normal records.

    High rows keep their id with status 'high temp warning'; low rows carry
    only the temperature and status 'normal', so their id is null.
    """
    h = high.select(*keep, "id", "temperature", F.lit(WARNING).alias("status"))
    lo = low.select(*keep, F.lit(None).cast("string").alias("id"), "temperature", F.lit(NORMAL).alias("status"))
    return h.unionByName(lo)


def project_id_temp(readings: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Narrow readings to id and temperature."""
    return readings.select(*keep, "id", "temperature")


def threshold_outputs(valid: DataFrame, threshold: float = 50.0, keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """The rows that each reading sends to the outputs high or low, warning and union (twice), told apart by ``output``.

    All are generated from one pass: output, keep..., id, ts_ms, temperature, status.
    """
    high = is_high("temperature", threshold)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")

    def row(output, id_, ts, status):
        return F.struct(output.alias("output"), id_.alias("id"), ts.alias("ts_ms"), status.alias("status"))

    union = row(F.lit("union"), F.col("id"), F.col("ts_ms"), null_s)
    rows = F.array(
        row(branch("temperature", threshold), F.col("id"), F.col("ts_ms"), null_s),
        row(F.lit("warning"), F.when(high, F.col("id")), null_l, F.when(high, F.lit(WARNING)).otherwise(F.lit(NORMAL))),
        union,
        union,
    )
    return valid.select(*keep, "temperature", F.inline(rows)).select("output", *keep, "id", "ts_ms", "temperature", "status")


def branch_peak(tagged: DataFrame) -> DataFrame:
    """Per tag: the largest temperature and the seq, id, ts_ms of the earliest reading holding it.

    Aggregated map-side; the output has at most one row per tag. NaN
    temperatures must be removed first, since NaN would win every maximum.
    """
    best = F.max_by(
        F.struct("seq", "id", "ts_ms"),
        F.struct(F.col("temperature"), (-F.col("seq")).alias("neg_seq")),
    )
    return (
        tagged.select(F.explode("tags").alias("tag"), "seq", "id", "ts_ms", "temperature")
        .groupBy("tag")
        .agg(F.max("temperature").alias("temperature"), best.alias("best"))
        .select("tag", "temperature", "best.seq", "best.id", "best.ts_ms")
    )


def threshold_crossings(
    readings: DataFrame,
    key: str = "id",
    order: str = "seq",
    temperature: str = "temperature",
    threshold: float = 50.0,
) -> DataFrame:
    """Readings that are high while the key's previous reading (in ``order``) is not.

    The key's first reading never counts. Null and NaN temperatures are
    removed first. Uses the skew-safe scan to find each reading's predecessor.
    """
    clean = readings.where(F.col(temperature).isNotNull() & ~F.isnan(temperature))
    with_prev = running_aggregates(clean, [key], [order], [Running("prev_temperature", "previous", temperature)])
    prev = F.col("prev_temperature")
    return with_prev.where(
        is_high(temperature, threshold) & prev.isNotNull() & ~is_high("prev_temperature", threshold)
    ).select(order, key, "ts_ms", temperature, "prev_temperature")


def high_episodes(
    readings: DataFrame,
    key: str = "id",
    order: str = "seq",
    temperature: str = "temperature",
    threshold: float = 50.0,
) -> DataFrame:
    """Unbroken runs of high readings per key, in ``order``: first and last ``order``, cnt, the peak and what ended it.

    Null and NaN temperatures are removed first. ``end_<order>`` is null while an episode is open. Every reading is
    numbered by the readings so far that aren't high: the high ones of one number are an episode, and the reading that
    raises the number ends it. A key's runs are spread over tasks by the skew-safe scan and by (key, number).
    """
    clean = readings.where(F.col(temperature).isNotNull() & ~F.isnan(temperature)).select(key, order, temperature)
    high = is_high(temperature, threshold)
    numbered = running_aggregates(clean, [key], [order], [Running("__no", "sum", F.when(high, 0).otherwise(1))])
    own = F.when(high, F.col(order))
    peak = F.max_by(own, F.when(high, F.struct(F.col(temperature), -F.col(order))))
    episodes = numbered.groupBy(key, F.when(high, F.col("__no")).otherwise(F.col("__no") - 1).alias("__no")).agg(
        F.min(own).alias(f"first_{order}"),
        F.max(own).alias(f"last_{order}"),
        F.count(own).alias("cnt"),
        F.max(F.when(high, F.col(temperature))).alias(f"peak_{temperature}"),
        peak.alias(f"peak_{order}"),
        F.max(F.when(~high, F.col(order))).alias(f"end_{order}"),
    )
    return episodes.where(F.col("cnt") > 0).drop("__no")
