import math

from pyspark.sql import functions as F

from streamlens.operators import rolling, routing, text, upsert, windows
from tests.conftest import rows
from tests.fixtures import LINES_EDGE, RAMP, READINGS_SCHEMA, READINGS_SMALL


def small(spark):
    return spark.createDataFrame(READINGS_SMALL, READINGS_SCHEMA)


def test_three_running_maxima_differ_only_in_timestamp(spark):
    df = small(spark).where(F.col("id") == "sensor_1")
    a4 = {r.seq: (r.ts_ms, r.temperature) for r in rolling.rolling_max(df).collect()}
    a5 = {r.seq: (r.ts_ms, r.temperature, r.max_seq) for r in rolling.rolling_max_by(df).collect()}
    a6 = {r.seq: (r.ts_ms, r.temperature) for r in rolling.rolling_reduce(df).collect()}
    assert a4 == {1: (1000, 20.0), 3: (1000, 70.0), 4: (1000, 70.0), 6: (1000, 70.0), 8: (1000, 70.0)}
    assert {k: v[:2] for k, v in a5.items()} == {1: (1000, 20.0), 3: (9999, 70.0), 4: (9999, 70.0),
                                                 6: (9999, 70.0), 8: (9999, 70.0)}
    assert a5[4][2] == 3
    assert a6 == {1: (1000, 20.0), 3: (9999, 70.0), 4: (10000, 70.0), 6: (15000, 70.0), 8: (5000, 70.0)}


def test_rolling_sum(spark):
    got = {r.seq: (r.running_count, r.running_sum) for r in rolling.rolling_sum(small(spark)).collect()}
    assert got[8] == (5, 205.0) and got[9] == (3, 120.5) and got[2] == (1, 50.0)


def test_latest_per_key_and_branch_peak(spark):
    df = small(spark)
    assert rows(rolling.latest_per_key(df), "id", "temperature") == [
        ("sensor_1", 15.0), ("sensor_10", 50.0), ("sensor_2", 60.0)]
    peaks = rows(routing.branch_peak(routing.threshold_split(df)), "tag", "id", "ts_ms", "temperature")
    assert peaks == [("high", "sensor_1", 9999, 70.0), ("low", "sensor_10", 2000, 50.0)]


def test_threshold_split_union_and_comap(spark):
    df = spark.createDataFrame(READINGS_SMALL + [(10, "n", 1, float("nan")), (11, "z", 2, None)], READINGS_SCHEMA)
    tagged = routing.threshold_split(df)
    high = sorted(r.seq for r in routing.select_tag(tagged, "high").collect())
    assert high == [3, 4, 5, 9]
    assert routing.select_tag(tagged, "low").count() == 6
    assert routing.select_tags(tagged, ["high", "low"]).count() == 10
    assert routing.select_tag(tagged, "other").count() == 0
    merged = routing.union_all(routing.select_tag(tagged, "high"), tagged, routing.select_tag(tagged, "low"))
    assert merged.count() == 20
    comap = routing.connect_comap(routing.select_tag(tagged, "high"), routing.select_tag(tagged, "low"), keep=["seq"])
    assert comap.where(F.col("status") == "high temp warning").where(F.col("id").isNotNull()).count() == 4
    assert comap.where(F.col("status") == "normal").where(F.col("id").isNull()).count() == 6


def test_time_windows(spark):
    df = small(spark)
    w1 = rows(windows.tumbling_counts(df, 10_000), "id", "window_end_ms", "cnt")
    assert w1 == [("sensor_1", 10000, 3), ("sensor_1", 20000, 2), ("sensor_10", 10000, 1),
                  ("sensor_2", 20000, 1), ("sensor_2", 50000, 1), ("sensor_2", 80000, 1)]
    w2 = rows(windows.tumbling_counts(df, 15_000, end_only=True))
    assert w2 == [("sensor_1", 15000, 4), ("sensor_1", 30000, 1), ("sensor_10", 15000, 1),
                  ("sensor_2", 15000, 1), ("sensor_2", 45000, 1), ("sensor_2", 90000, 1)]
    w6 = rows(windows.sliding_counts(df.where(F.col("id") == "sensor_1"), 10_000, 5_000), "window_end_ms", "cnt")
    assert w6 == [(5000, 1), (10000, 3), (15000, 3), (20000, 2), (25000, 1)]
    s1 = df.where(F.col("id") == "sensor_1")
    assert rows(windows.window_min(s1, 10_000), "window_end_ms", "ts_ms", "temperature") == [
        (10000, 1000, 15.0), (20000, 10000, 30.0)]
    assert rows(windows.window_reduce(s1, 10_000), "window_end_ms", "ts_ms", "temperature") == [
        (10000, 5000, 70.0), (20000, 15000, 70.0)]


def test_sessions(spark):
    got = rows(windows.session_windows(small(spark), 30_000))
    assert got == [("sensor_1", 1000, 45000, 5), ("sensor_10", 2000, 32000, 1),
                   ("sensor_2", 14999, 74999, 2), ("sensor_2", 75000, 105000, 1)]


def test_count_windows_on_ramp(spark):
    df = spark.createDataFrame(RAMP, READINGS_SCHEMA)
    got = rows(windows.sliding_count_avg(df, 10, 3), "seq", "n_rows", "avg_temperature", "last_temperature")
    assert got == [(3, 3, 2.0, 3.0), (6, 6, 3.5, 6.0), (9, 9, 5.0, 9.0), (12, 10, 7.5, 12.0), (15, 10, 10.5, 15.0)]
    blocks = rows(windows.count_blocks(df, 15))
    assert blocks == [("k", 0, 1, 15, 15)]


def test_sliding_avg_nan(spark):
    data = [(i, "k", i, float("nan") if i == 2 else 1.0) for i in range(1, 16)]
    got = {r.seq: r.avg_temperature for r in windows.sliding_count_avg(spark.createDataFrame(data, READINGS_SCHEMA)).collect()}
    assert math.isnan(got[3]) and math.isnan(got[9]) and got[12] == 1.0


def test_tokenize_edges(spark):
    lines = spark.createDataFrame([("f", i, s) for i, (s, _) in enumerate(LINES_EDGE)], "file string, line_no long, value string")
    toks = text.tokenize(lines).collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, (_, expected) in enumerate(LINES_EDGE):
        assert [w for _, w in sorted(by_line.get(i, []))] == expected
    counts = dict((r.word, r.cnt) for r in text.word_count(text.tokenize(lines)).collect())
    assert counts == {"a": 4, "b": 2, "": 3, "a\tb": 1}


def test_top_words_ties_go_to_smaller_word(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "word string, cnt long")
    assert [tuple(r) for r in text.top_words(counts, 3).collect()] == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_upsert_is_idempotent(spark):
    table = spark.createDataFrame([("a", 1.0), ("c", 9.0), ("n", None)], "id string, temp double")
    batch = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "id string, temp double")
    once = upsert.merge_keyed(table, batch)
    twice = upsert.merge_keyed(once, batch)
    assert rows(once) == rows(twice) == [("a", 2.0), ("b", 3.0), ("c", 9.0), ("n", None)]
    report = rows(upsert.change_report(table.union(spark.createDataFrame([("x", float("nan"))], "id string, temp double")),
                                       batch.union(spark.createDataFrame([("x", float("nan"))], "id string, temp double"))),
                  "id", "action")
    assert report == [("a", "update"), ("b", "insert"), ("x", "unchanged")]


def test_latest_values_take_largest_order(spark):
    df = spark.createDataFrame(READINGS_SMALL + [(10, "sensor_2", 1, None)], READINGS_SCHEMA)
    assert rows(upsert.latest_values(df)) == [("sensor_1", 15.0), ("sensor_10", 50.0), ("sensor_2", 60.0)]


def test_merge_statements():
    assert upsert.merge_statement("t", "s").startswith("MERGE INTO t t USING s s ON t.id = s.id")
    assert "ON DUPLICATE KEY UPDATE temp = VALUES(temp)" in upsert.merge_statement("t", "s", dialect="mysql")
