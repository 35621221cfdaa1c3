"""Jobs without a SQL statement, checked by brute force, laws or round trips on the sf0.01 tables."""

import math
import re

from pyspark.sql import functions as F

from streamlens.plans import gateway_jobs as g
from streamlens.plans import text_jobs as t
from streamlens.sources.tables import read_table
from tests.test_functions import java_double_text

NUM = re.compile(r"(NaN|-?Infinity|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")
TS = re.compile(r"[+-]?[0-9]+")


def java_fields(line):
    parts = line.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def parse(line):
    """The reading rule, row by row in Python: (reason, id, ts, temperature)."""
    f = java_fields(line)
    if len(f) < 3:
        return "too_few_fields", None, None, None
    if not TS.fullmatch(f[1]) or not -(2**63) <= int(f[1]) < 2**63:
        return "bad_timestamp", None, None, None
    raw = f[2].strip("".join(chr(c) for c in range(33)))
    if not NUM.fullmatch(raw):
        return "bad_temperature", None, None, None
    return None, f[0], int(f[1]), float(raw)


def record_text(id_, ts, temp):
    return f"SensorReading{{id='{id_}', timestamp={'null' if ts is None else ts}, temperature={java_double_text(temp)}}}"


def test_collection_print_and_encode(spark, tables_dir):
    src = {x.seq: x for x in read_table(spark, tables_dir, "gateway_readings").collect() if x.temperature is not None}
    printed = {x.seq: x.text for x in g.reading_collection_print(spark, tables_dir).collect()}
    assert printed == {s: "sc> " + record_text(x.id, x.ts_ms, x.temperature) for s, x in src.items()}
    encoded = g.kafka_encode(spark, tables_dir).collect()
    assert len(encoded) == len(src)
    for x in encoded:
        assert x.topic == "readings.out" and x.key is None
        assert bytes(x.value).decode("utf-8") == printed[x.seq][4:]


def test_approx_distinct_words_within_5_percent(spark, tables_dir):
    est = t.approx_distinct_words(spark, tables_dir).first().distinct_words
    exact = t.file_word_count(spark, tables_dir).count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_sensors_per_hour(spark, tables_dir):
    src = read_table(spark, tables_dir, "gateway_readings").where(F.col("ts_ms").isNotNull())
    exact = {
        x.w: x.n
        for x in src.groupBy((F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("w"))
        .agg(F.countDistinct("id").alias("n")).collect()
    }
    est = {x.window_start_ms: x.distinct_ids for x in g.approx_distinct_sensors_per_hour(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    for w, n in exact.items():
        assert abs(est[w] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_quantiles_within_rank_error(spark, tables_dir):
    by_id = {}
    for x in read_table(spark, tables_dir, "gateway_readings").collect():
        if x.temperature is not None and not math.isnan(x.temperature):
            by_id.setdefault(x.id, []).append(x.temperature)
    got = g.approx_temperature_quantiles(spark, tables_dir).collect()
    assert {x.id for x in got} == set(by_id)
    for x in got:
        vals = sorted(by_id[x.id])
        n = len(vals)
        assert x.n == n and x.p50 <= x.p95 <= x.p99
        for q, v in ((0.5, x.p50), (0.95, x.p95), (0.99, x.p99)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
