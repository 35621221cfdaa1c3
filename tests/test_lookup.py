"""As-of lookups, medians, episodes and indexes against plain versions, with one key that holds most rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from streamlens.operators.lookup import latest_before, with_values_of_key
from streamlens.operators.outliers import outliers
from streamlens.operators.routing import high_episodes
from streamlens.operators.scan import Running, running_aggregates
from streamlens.operators.text import search_index, tokenize


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(3)
    values = [10.0, 49.9, 50.0, 50.1, 70.0, 70.0, 1e9, math.nan, math.inf, None]
    return [(seq, rng.choice(["hot", "hot", "hot", "a", "b", ""]), rng.choice([None, rng.randrange(300)]), rng.choice(values)) for seq in range(1, 1500)]


def table(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double").repartition(4)


def test_latest_and_total(spark, readings):
    specs = [Running("last", "latest", "ts_ms"), Running("all", "total", "seq")]
    found = {r["seq"]: (r["last"], r["all"]) for r in running_aggregates(table(spark, readings), ["id"], ["seq"], specs, blocks=9).collect()}
    last, total = {}, {}
    for seq, id, _, _ in readings:
        total[id] = total.get(id, 0) + seq
    for seq, id, ts, _ in readings:
        last[id] = last.get(id) if ts is None else ts
        assert found[seq] == (last[id], total[id])


def test_latest_before(spark, readings):
    timed = [r for r in readings if r[2] is not None]
    asking = [(k, id, None if k % 50 == 0 else k, "clash") for k in range(-5, 320) for id in ("hot", "b", "none")]
    rows = spark.createDataFrame(asking + asking[:20], "n long, id string, ts_ms long, seq string")
    found = latest_before(rows, table(spark, timed), "id", "ts_ms", "seq").collect()
    assert len(found) == len(asking) + 20
    for r in found:
        earlier = [x for x in timed if r["ts_ms"] is not None and x[1] == r["id"] and x[2] <= r["ts_ms"]]
        best = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        assert (r["latest"] and (r["latest"]["ts_ms"], r["latest"]["seq"])) == (best and (best[2], best[0]))


def test_rows_of_a_hot_key_are_dealt_out(spark):
    rows = spark.range(4000).select(F.lit("hot").alias("id"), F.col("id").alias("seq"))
    values = spark.createDataFrame([("hot", 7), ("cold", 8)], "id string, v long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = with_values_of_key(rows, values, ["id"], ["seq"])
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 4000
        assert max(r["count"] for r in sizes) < 2400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_outliers(spark, readings):
    finite = [r for r in readings if r[3] is not None and math.isfinite(r[3])]
    middle = lambda xs: sorted(xs)[(len(xs) + 1) // 2 - 1]
    for factor in (0.5, 6.0):
        expected = set()
        for id in {r[1] for r in finite}:
            own = [r for r in finite if r[1] == id]
            median = middle([r[3] for r in own])
            mad = middle([abs(r[3] - median) for r in own])
            expected |= {(*r, median, mad) for r in own if abs(r[3] - median) > factor * mad}
        found = outliers(table(spark, readings), factor).select("seq", "id", "ts_ms", "temperature", "median_temperature", "mad")
        assert set(map(tuple, found.collect())) == expected


def test_episodes(spark, readings):
    expected, clean = set(), [r for r in readings if r[3] is not None and not math.isnan(r[3])]
    for id in {r[1] for r in clean}:
        run = []
        for seq, _, _, t in [r for r in clean if r[1] == id] + [(None, id, None, 0.0)]:
            if t > 50:
                run.append((t, -seq))
            elif run:
                expected.add((id, -run[0][1], -run[-1][1], len(run), max(run)[0], -max(run)[1], seq))
                run = []
    assert set(map(tuple, high_episodes(table(spark, readings)).collect())) == expected


def test_search_index(spark):
    lines = [("a", 1, "x y  x"), ("a", 2, "z "), ("b", 1, "x"), ("c", 1, " ")]
    tokens = tokenize(spark.createDataFrame(lines, "file string, line_no long, value string"))
    found = {(r["word"], r["file"]): (r["cnt"], r["file_cnt"], round(r["weight"], 9)) for r in search_index(tokens, 3).collect()}
    log = lambda n: round(math.log(n), 9)
    assert found == {("x", "a"): (2, 2, round(2 * math.log(1.5), 9)), ("x", "b"): (1, 2, log(1.5)), ("y", "a"): (1, 1, log(3)), ("z", "a"): (1, 1, log(3))}
