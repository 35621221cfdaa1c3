"""Jobs over typed gateway readings, ``gateway_readings`` (seq, id, ts_ms, temperature, received_at).

``seq`` is the arrival order: unique, rising with arrival. Order-dependent
jobs follow ``seq`` within each sensor; windows follow event time ``ts_ms``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.readings import is_high, reading_record_text
from streamlens.operators import messages, outliers, rolling, routing, sketches, upsert, windows
from streamlens.sources.tables import gateway_readings, scan, sensor_table

THRESHOLD = 50.0

# DuckDB helpers: NaN-aware "high", and the readings with a temperature.
_HIGH = "(temperature > 50 AND CAST(temperature AS VARCHAR) <> 'nan')"
_WITH_TEMP = "(SELECT * FROM gateway_readings WHERE temperature IS NOT NULL)"
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

TAGGED_READINGS_SQL = f"""
SELECT seq, id, ts_ms, temperature, [CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END] AS tags FROM {_WITH_TEMP}
"""
HIGH_READINGS_SQL = f"SELECT seq, id, ts_ms, temperature FROM {_WITH_TEMP} WHERE {_HIGH}"
READINGS_WITH_TEMPERATURE_SQL = f"SELECT seq, id, ts_ms, temperature FROM {_WITH_TEMP}"
HIGH_ID_TEMPERATURE_SQL = f"SELECT seq, id, temperature FROM {_WITH_TEMP} WHERE {_HIGH}"
BRANCHES_AND_ALL_SQL = f"""
SELECT seq, id, ts_ms, temperature FROM {_WITH_TEMP} WHERE {_HIGH}
UNION ALL SELECT seq, id, ts_ms, temperature FROM {_WITH_TEMP}
UNION ALL SELECT seq, id, ts_ms, temperature FROM {_WITH_TEMP} WHERE NOT {_HIGH}
"""
WARNINGS_AND_NORMALS_SQL = f"""
SELECT seq, CASE WHEN {_HIGH} THEN id END AS id, temperature,
       CASE WHEN {_HIGH} THEN 'high temp warning' ELSE 'normal' END AS status
FROM {_WITH_TEMP}
"""
BRANCH_PEAKS_SQL = f"""
SELECT tag, max(temperature) AS temperature,
       arg_max(seq, (temperature, -seq)) AS seq, arg_max(id, (temperature, -seq)) AS id,
       arg_max(ts_ms, (temperature, -seq)) AS ts_ms
FROM (SELECT *, CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS tag FROM {_WITH_TEMP} WHERE NOT isnan(temperature))
GROUP BY tag
"""
LOW_TO_HIGH_CROSSINGS_SQL = f"""
SELECT seq, id, ts_ms, temperature, prev_temperature FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
  FROM gateway_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
WHERE temperature > 50 AND prev_temperature IS NOT NULL AND NOT prev_temperature > 50
"""
RUNNING_COUNT_AND_SUM_SQL = f"""
SELECT seq, id, CAST(count(*) OVER w AS BIGINT) AS running_count, sum(temperature) OVER w AS running_sum
FROM {_WITH_TEMP} WINDOW w AS (PARTITION BY id ORDER BY seq {_RUN})
"""
RUNNING_MAX_FIRST_TS_SQL = f"""
SELECT seq, id, first_value(ts_ms) OVER w AS ts_ms, max(temperature) OVER w AS temperature
FROM {_WITH_TEMP} WINDOW w AS (PARTITION BY id ORDER BY seq {_RUN})
"""
RUNNING_MAX_OWN_TS_SQL = f"""
SELECT seq, id, ts_ms, max(temperature) OVER (PARTITION BY id ORDER BY seq {_RUN}) AS temperature FROM {_WITH_TEMP}
"""
RUNNING_BEST_READING_SQL = f"""
SELECT seq, id, b.s AS max_seq, b.ts AS ts_ms, b.t AS temperature FROM (
  SELECT seq, id, max({{'t': temperature, 'neg': -seq, 's': seq, 'ts': ts_ms}}) OVER (PARTITION BY id ORDER BY seq {_RUN}) AS b
  FROM {_WITH_TEMP})
"""
LAST_ARRIVED_TEMPERATURE_SQL = f"""
SELECT id, max(seq) AS seq, arg_max(temperature, seq) AS temperature FROM {_WITH_TEMP} GROUP BY id
"""
LATEST_EVENT_READING_SQL = """
SELECT id, arg_max(seq, (ts_ms, seq)) AS seq, max(ts_ms) AS ts_ms, arg_max(temperature, (ts_ms, seq)) AS temperature
FROM gateway_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY id
"""
_WS = "(ts_ms - ((ts_ms % {s}) + {s}) % {s})"
WINDOW_10S_COUNTS_SQL = f"""
SELECT id, {_WS.format(s=10000)} AS window_start_ms, {_WS.format(s=10000)} + 10000 AS window_end_ms,
       CAST(count(*) AS BIGINT) AS cnt
FROM gateway_readings WHERE ts_ms IS NOT NULL GROUP BY ALL
"""
SLIDING_10S_EVERY_5S_COUNTS_SQL = f"""
SELECT id, window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT id, {_WS.format(s=5000)} AS window_start_ms FROM gateway_readings WHERE ts_ms IS NOT NULL
  UNION ALL
  SELECT id, {_WS.format(s=5000)} - 5000 FROM gateway_readings WHERE ts_ms IS NOT NULL)
GROUP BY ALL
"""
SESSIONS_30S_SQL = """
WITH t AS (SELECT id, ts_ms, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS prev
           FROM gateway_readings WHERE ts_ms IS NOT NULL),
s AS (SELECT id, ts_ms, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 30000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT id, min(ts_ms) AS session_start_ms, max(ts_ms) + 30000 AS session_end_ms, CAST(count(*) AS BIGINT) AS cnt
FROM s GROUP BY id, sid
"""
WINDOW_10S_MIN_SQL = f"""
SELECT id, {_WS.format(s=10000)} + 10000 AS window_end_ms, arg_min(ts_ms, seq) AS ts_ms, min(temperature) AS temperature
FROM gateway_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""
WINDOW_10S_MAX_LAST_TS_SQL = f"""
SELECT id, {_WS.format(s=10000)} + 10000 AS window_end_ms, arg_max(ts_ms, seq) AS ts_ms, max(temperature) AS temperature
FROM gateway_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""
WINDOW_1MIN_STATS_SQL = f"""
SELECT id, {_WS.format(s=60000)} AS window_start_ms, CAST(count(*) AS BIGINT) AS cnt,
       CAST(count(*) FILTER (WHERE {_HIGH}) AS BIGINT) AS cnt_high,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       arg_min(temperature, seq) AS first_temperature, arg_max(temperature, seq) AS last_temperature
FROM gateway_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""
EVERY_THIRD_AVG_OF_TEN_SQL = f"""
SELECT seq, id, CAST(least(n, 10) AS INTEGER) AS n_rows, avg_temperature, temperature AS last_temperature FROM (
  SELECT seq, id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM {_WITH_TEMP})
WHERE n % 3 = 0
"""
BLOCKS_OF_15_SQL = """
SELECT id, CAST((n - 1) // 15 AS BIGINT) AS block_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM gateway_readings)
GROUP BY ALL HAVING count(*) = 15
"""
LATE_BY_10MIN_SQL = """
SELECT seq, id, ts_ms, max_seen_ms, max_seen_ms - ts_ms AS lateness_ms FROM (
  SELECT seq, id, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
  FROM gateway_readings WHERE ts_ms IS NOT NULL)
WHERE ts_ms < max_seen_ms - 600000
"""
_BATCH = f"(SELECT id, arg_max(temperature, seq) AS temp FROM {_WITH_TEMP} GROUP BY id)"
MERGED_SENSOR_TABLE_SQL = f"""
SELECT coalesce(b.id, t.id) AS id, CASE WHEN b.id IS NOT NULL THEN b.temp ELSE t.temp END AS temp
FROM sensor_reading t FULL OUTER JOIN {_BATCH} b ON t.id = b.id
"""
MERGE_ACTIONS_SQL = f"""
SELECT b.id, CASE WHEN t.id IS NULL THEN 'insert'
                  WHEN t.temp IS NOT NULL AND (t.temp = b.temp OR (isnan(t.temp) AND isnan(b.temp))) THEN 'unchanged'
                  ELSE 'update' END AS action,
       t.temp AS old_temp, b.temp AS new_temp
FROM {_BATCH} b LEFT JOIN sensor_reading t ON t.id = b.id
"""


SILENCES_OVER_10MIN_SQL = """
SELECT id, prev_ts_ms AS gap_start_ms, ts_ms AS gap_end_ms, ts_ms - prev_ts_ms AS gap_ms FROM (
  SELECT id, ts_ms, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS prev_ts_ms
  FROM (SELECT DISTINCT id, ts_ms FROM gateway_readings WHERE ts_ms IS NOT NULL))
WHERE ts_ms - prev_ts_ms > 600000
"""

HIGH_EPISODES_SQL = """
WITH clean AS (
  SELECT id, seq, temperature, temperature > 50 AS high FROM gateway_readings
  WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan'
), numbered AS (
  SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq,
         row_number() OVER (PARTITION BY id ORDER BY seq) - row_number() OVER (PARTITION BY id, high ORDER BY seq) AS run
  FROM clean
)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS cnt, max(temperature) AS peak_temperature,
       arg_max(seq, (temperature, -seq)) AS peak_seq, last(next_seq ORDER BY seq) AS end_seq
FROM numbered WHERE high GROUP BY id, run
"""
TEMPERATURE_OUTLIERS_SQL = """
WITH finite AS (
  SELECT seq, id, ts_ms, temperature FROM gateway_readings
  WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf')
), centred AS (
  SELECT *, quantile_disc(temperature, 0.5) OVER (PARTITION BY id) AS median_temperature FROM finite
), spread AS (
  SELECT *, quantile_disc(abs(temperature - median_temperature), 0.5) OVER (PARTITION BY id) AS mad FROM centred
)
SELECT seq, id, ts_ms, temperature, median_temperature, mad FROM spread WHERE abs(temperature - median_temperature) > 6 * mad
"""


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return gateway_readings(spark, folder).drop("received_at")


def with_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose temperature is not null."""
    return readings(spark, folder).where(F.col("temperature").isNotNull())


def threshold_split(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Readings tagged high or low: seq, id, ts_ms, temperature, tags."""
    return routing.threshold_split(readings(spark, folder), threshold)


def select_tag(spark: SparkSession, folder: str, tag: str = "high") -> DataFrame:
    """The branch carrying ``tag``: seq, id, ts_ms, temperature."""
    return routing.select_tag(threshold_split(spark, folder), tag).drop("tags")


def select_tags(spark: SparkSession, folder: str, tags: Sequence[str] = ("high", "low")) -> DataFrame:
    """Readings carrying any of ``tags``, each once: seq, id, ts_ms, temperature."""
    return routing.select_tags(threshold_split(spark, folder), tags).drop("tags")


def project_id_temp(spark: SparkSession, folder: str) -> DataFrame:
    """High readings narrowed to seq, id, temperature."""
    return routing.project_id_temp(select_tag(spark, folder, routing.HIGH))


def union_all(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """The high branch, the whole stream and the low branch merged, duplicates kept.

    The union of three branches of one input equals emitting every reading
    twice (once for its branch, once for the whole stream), which reads the
    table once instead of three times.
    """
    src = with_temperature(spark, folder)
    return src.select("seq", "id", "ts_ms", "temperature", F.explode(F.array(F.lit(0), F.lit(1))).alias("__copy")).drop(
        "__copy"
    )


def connect_comap(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """High readings as warnings with their id, low ones as 'normal' without: seq, id, temperature, status."""
    src = with_temperature(spark, folder)
    high = is_high("temperature", threshold)
    return src.select(
        "seq",
        F.when(high, F.col("id")).alias("id"),
        "temperature",
        F.when(high, F.lit(routing.WARNING)).otherwise(F.lit(routing.NORMAL)).alias("status"),
    )


def branch_peak(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Highest temperature of each branch with the earliest reading reaching it."""
    tagged = routing.threshold_split(readings(spark, folder).where(~F.isnan("temperature")), threshold)
    return routing.branch_peak(tagged)


def threshold_crossings(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Readings at which a sensor goes from low to high: seq, id, ts_ms, temperature, prev_temperature."""
    return routing.threshold_crossings(readings(spark, folder), threshold=threshold)


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_sum(with_temperature(spark, folder))


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_max(with_temperature(spark, folder))


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_max_by(with_temperature(spark, folder))


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_reduce(with_temperature(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Last-arrived temperature of every sensor: id, seq, temperature."""
    return rolling.latest_per_key(with_temperature(spark, folder))


def latest_reading_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the reading with the latest event time: id, seq, ts_ms, temperature."""
    src = readings(spark, folder).where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())
    return rolling.latest_by_event_time(src)


def tumbling_count(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    return windows.tumbling_counts(readings(spark, folder), size_ms)


def sliding_time_window(spark: SparkSession, folder: str, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    return windows.sliding_counts(readings(spark, folder), size_ms, slide_ms)


def session_window(spark: SparkSession, folder: str, gap_ms: int = 30_000) -> DataFrame:
    return windows.session_windows(readings(spark, folder), gap_ms)


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())


def window_min(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    return windows.window_min(_timed(spark, folder), size_ms)


def window_reduce(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    return windows.window_reduce(_timed(spark, folder), size_ms)


def sensor_window_stats(spark: SparkSession, folder: str, size_ms: int = 60_000) -> DataFrame:
    return windows.window_stats(_timed(spark, folder), size_ms)


def sliding_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_count_avg(with_temperature(spark, folder), size=10, slide=3)


def tumbling_count_window(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    return windows.count_blocks(readings(spark, folder), size)


def late_reading_audit(spark: SparkSession, folder: str, allowance_ms: int = 600_000) -> DataFrame:
    src = readings(spark, folder).where(F.col("ts_ms").isNotNull())
    return rolling.late_readings(src, allowance_ms)


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_quantiles(readings(spark, folder))


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_per_window(readings(spark, folder), 3_600_000)


def kafka_encode(spark: SparkSession, folder: str, topic: str = "readings.out") -> DataFrame:
    """Readings rendered as record text and encoded as keyless messages: seq, topic, key, value."""
    rendered = with_temperature(spark, folder).select(
        "seq", reading_record_text("id", "ts_ms", "temperature").alias("text")
    )
    return messages.encode_messages(rendered, topic)


def reading_collection_print(spark: SparkSession, folder: str, label: str = "sc") -> DataFrame:
    """Every reading with a temperature as labelled record text: seq, text."""
    return with_temperature(spark, folder).select(
        "seq", F.concat(F.lit(f"{label}> "), reading_record_text("id", "ts_ms", "temperature")).alias("text")
    )


def merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch merged into the sensor table: one temperature per id, that of its largest seq."""
    return upsert.latest_values(readings(spark, folder))


def jdbc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor table after merging the batch: id, temp."""
    return upsert.merge_keyed(sensor_table(spark, folder), merge_batch(spark, folder))


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the merge does to each batch id: id, action, old_temp, new_temp."""
    return upsert.change_report(sensor_table(spark, folder), merge_batch(spark, folder))


def sensor_gap_report(spark: SparkSession, folder: str, limit_ms: int = 600_000) -> DataFrame:
    """Stretches of event time longer than ``limit_ms`` in which a sensor sent nothing.

    Output: id, gap_start_ms, gap_end_ms (the readings on either side), gap_ms.
    Readings are collapsed to distinct (id, ts_ms) and each one's predecessor
    in event time is found with the skew-safe scan, so arrival order and late
    readings do not matter.
    """
    timed = readings(spark, folder).where(F.col("ts_ms").isNotNull())
    times = timed.select("id", "ts_ms").distinct()
    with_prev = rolling.running_aggregates(
        times, ["id"], ["ts_ms"], [rolling.Running("gap_start_ms", "previous", "ts_ms")],
        split_source=scan(spark, folder, "gateway_readings").where(F.col("ts_ms").isNotNull()),
    )
    gap = F.col("ts_ms") - F.col("gap_start_ms")
    return with_prev.where(gap > F.lit(limit_ms)).select(
        "id", "gap_start_ms", F.col("ts_ms").alias("gap_end_ms"), gap.alias("gap_ms")
    )


def high_temperature_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken stretches of high readings per sensor: id, first_seq, last_seq, cnt, peak_temperature, peak_seq, end_seq."""
    return routing.high_episodes(gateway_readings(spark, folder), threshold=THRESHOLD)


def sensor_outliers(spark: SparkSession, folder: str, factor: float = 6.0) -> DataFrame:
    """Readings far outside their sensor's usual range: seq, id, ts_ms, temperature, median_temperature, mad."""
    readings = gateway_readings(spark, folder).select("seq", "id", "ts_ms", "temperature")
    return outliers.outliers(readings, factor).select("seq", "id", "ts_ms", "temperature", "median_temperature", "mad")
