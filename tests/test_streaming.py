"""Streaming jobs equal their batch operators, across restarts, on small built inputs."""

import math
import os
from datetime import datetime

from pyspark.sql import functions as F

from streamlens.operators import rolling, text, windows
from streamlens.sources.files import read_text_files, watch_table_files, watch_text_files
from streamlens.streaming import jobs, tables
from tests.conftest import rows
from tests.fixtures import RAMP, READINGS_SCHEMA, READINGS_SMALL

GATEWAY = "seq long, id string, ts_ms long, temperature double, received_at timestamp"


def _gateway_rows(spark, data):
    return spark.createDataFrame([(*r, None) for r in data], GATEWAY)


def _run_in_steps(spark, df, order, steps, folder, start):
    """Land ``df`` in order in ``steps`` parts, starting the job (a restart) after each."""
    ordered = sorted(df.collect(), key=lambda r: r[order])
    size = math.ceil(len(ordered) / steps)
    for i in range(steps):
        part = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(part, df.schema).write.parquet(f"{folder}/input/step-{i:03d}")
        stream = watch_table_files(spark, f"{folder}/input", df.schema)
        started = start(stream)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
            assert q.exception() is None


def _mixed_readings():
    # Made-up readings: a hot key, NaN values, repeated temperatures and a null time.
    data = list(READINGS_SMALL) + [(r[0] + 100, r[1], r[2], r[3]) for r in RAMP]
    data += [(200 + i, "hot", 1000 * i if i != 5 else None, float("nan") if i == 7 else float(i % 4))
             for i in range(40)]
    return data


def test_rolling_streams_equal_batch(spark, scratch):
    data = _mixed_readings()
    df = _gateway_rows(spark, data)
    batch_df = spark.createDataFrame(data, READINGS_SCHEMA)
    for keep_first, batch in ((True, rolling.rolling_max), (False, rolling.rolling_reduce)):
        folder = f"{scratch}/rolling-{keep_first}"
        _run_in_steps(spark, df, "seq", 3, folder,
                      lambda s: jobs.rolling_max_stream(s, f"{folder}/out", f"{folder}/chk", keep_first_ts=keep_first))
        got = rows(spark.read.parquet(f"{folder}/out"), "seq", "id", "ts_ms", "temperature")
        exp = rows(batch(batch_df), "seq", "id", "ts_ms", "temperature")
        assert [tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in got] == \
               [tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in exp]


def test_running_sums_go_on_after_a_restart(spark, scratch):
    data = _mixed_readings()
    folder = f"{scratch}/sums"
    _run_in_steps(spark, _gateway_rows(spark, data), "seq", 4, folder,
                  lambda s: jobs.rolling_sum_stream(s, f"{folder}/out", f"{folder}/chk"))
    plain = lambda df: [tuple(str(x) for x in r) for r in rows(df, "seq", "id", "running_count", "running_sum")]
    assert plain(spark.read.parquet(f"{folder}/out")) == plain(rolling.rolling_sum(spark.createDataFrame(data, READINGS_SCHEMA)))


def test_a_version_holds_only_touched_keys(spark, scratch):
    table = f"{scratch}/table"
    expected = {}
    for version in range(tables.FULL + 3):
        touched = {f"k{k}": version for k in (range(20) if version == 0 else [version % 5])}
        expected |= touched
        tables.commit(spark.createDataFrame(list(touched.items()), "id string, v int"), version, table, ["id"], "v")
        written = spark.read.parquet(f"{table}/version={version}").count()
        assert written == (len(expected) if version % tables.FULL == 0 else len(touched))
    assert dict(map(tuple, tables.read_version(spark, table, ["id"]).select("id", "v").collect())) == expected
    # A write that didn't finish, as its missing mark shows, counts for nothing.
    spark.createDataFrame([("k0", 99)], "id string, v int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=99")
    assert dict(map(tuple, tables.read_version(spark, table, ["id"]).select("id", "v").collect())) == expected


def test_keyed_topics_do_not_depend_on_the_order_of_delivery(spark, scratch):
    record = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
    row = lambda partition, offset, day, key, value: ("t", partition, offset, datetime(2026, 1, day), 1, key, value)
    records = [
        row(0, 1, 1, b"a", b"1"), row(0, 2, 2, b"a", None), row(0, 3, 1, b"b", b"junk"), row(1, 1, 1, b"b", b"2"), row(0, 9, 3, None, b"3"),
        row(0, 4, 1, b"c", None), row(0, 5, 2, b"c", b"\xff"), row(0, 6, 4, b"d", None),
    ]
    for name, order in (("on-time", records), ("reversed", records[::-1]), ("replayed", records + records[:3])):
        folder = f"{scratch}/{name}"
        steps = [order[:3], order[3:6], order[6:]]
        _land(spark, steps, record, lambda s: jobs.keyed_topic_stream(s, f"{folder}/table", f"{folder}/chk"), folder)
        found = jobs.current_records(spark, f"{folder}/table").select("partition", "offset", "key", "value")
        assert sorted((r[0], r[1], bytes(r[2]), bytes(r[3])) for r in found.collect()) == [(0, 5, b"c", b"\xff"), (1, 1, b"b", b"2")]


def test_routing_goes_on_between_two_outputs(spark, scratch):
    line = "file string, line_no long, value string, file_mtime timestamp"
    at = datetime(2026, 2, 1)
    steps = [[("b", 1, "s,1,60.0", at), ("b", 2, "junk", at)], [("a", 1, "s,2,50.0", at), ("a", 2, "t,3,NaN", at), ("b", 1, "s,1,60.0", at)]]
    # As if an earlier attempt of the first micro-batch had stopped after its first output.
    spark.createDataFrame([("b", 1, "s", 1, 60.0, None)], "file string, line_no long, id string, ts_ms long, temperature double, status string").write.parquet(f"{scratch}/out/output=high/batch_id=0")
    _land(spark, steps, line, lambda s: jobs.threshold_routing_stream(s, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/chk"), scratch)
    out = spark.read.parquet(f"{scratch}/out")
    assert rows(out.where("output <> 'warning'"), "output", "id", "ts_ms") == sorted(
        [("high", "s", 1), ("low", "s", 2), ("low", "t", 3)] + 2 * [("union", "s", 1), ("union", "s", 2), ("union", "t", 3)])
    assert sorted((r["id"] or "", r["status"]) for r in out.where("output = 'warning'").collect()) == [("", "normal"), ("", "normal"), ("s", "high temp warning")]
    assert rows(spark.read.parquet(f"{scratch}/bad"), "value", "reason") == [("junk", "too_few_fields")]


def test_event_time_streams_set_extreme_times_aside(spark, scratch):
    data = [(1, "a", 1000, 1.0), (2, "a", 2**63 - 1, 1.0), (3, "a", -(2**63), 1.0), (4, "a", None, 1.0), (5, "b", 10**9, 1.0)]
    readings = [(*r, None) for r in data]

    def start(s):
        jobs.untimed_readings_stream(s, f"{scratch}/untimed", f"{scratch}/chk-untimed").awaitTermination()
        jobs.session_window_stream(s, f"{scratch}/sessions", f"{scratch}/chk-sessions", lateness="1 minute").awaitTermination()
        jobs.event_window_reduce_stream(s, f"{scratch}/reduced", f"{scratch}/chk-reduced", lateness="1 minute").awaitTermination()
        return jobs.event_window_count_stream(s, f"{scratch}/counts", f"{scratch}/chk", lateness="1 minute")

    _land(spark, [readings], GATEWAY, start, scratch)
    assert rows(spark.read.parquet(f"{scratch}/untimed"), "seq") == [(2,), (3,)]
    assert rows(spark.read.parquet(f"{scratch}/counts"), "id", "cnt") == [("a", 1)]
    assert rows(spark.read.parquet(f"{scratch}/sessions"), "id", "cnt") == [("a", 1)]
    assert rows(spark.read.parquet(f"{scratch}/reduced"), "id", "first_ts_ms") == [("a", 1000)]


def test_count_window_streams_equal_batch(spark, scratch):
    data = _mixed_readings()
    df = _gateway_rows(spark, data)
    batch_df = spark.createDataFrame(data, READINGS_SCHEMA)
    folder = f"{scratch}/avg"
    _run_in_steps(spark, df, "seq", 4, folder, lambda s: jobs.sliding_count_avg_stream(s, f"{folder}/out", f"{folder}/chk"))
    got = {r.seq: r for r in spark.read.parquet(f"{folder}/out").collect()}
    exp = {r.seq: r for r in windows.sliding_count_avg(batch_df).collect()}
    assert got.keys() == exp.keys()
    for s, e in exp.items():
        a = got[s]
        assert a.n_rows == e.n_rows
        assert (math.isnan(a.avg_temperature) and math.isnan(e.avg_temperature)) or math.isclose(
            a.avg_temperature, e.avg_temperature, rel_tol=1e-12)
    folder = f"{scratch}/blocks"
    _run_in_steps(spark, df, "seq", 3, folder, lambda s: jobs.count_blocks_stream(s, f"{folder}/out", f"{folder}/chk", size=4))
    blocks = ("id", "block_no", "first_seq", "last_seq", "cnt")
    assert rows(spark.read.parquet(f"{folder}/out"), *blocks) == rows(windows.count_blocks(batch_df, 4), *blocks)


def test_latest_per_key_stream_is_replay_safe(spark, scratch):
    data = _mixed_readings()
    df = _gateway_rows(spark, data)
    folder = f"{scratch}/latest"
    _run_in_steps(spark, df, "seq", 3, folder, lambda s: jobs.latest_per_key_stream(s, f"{folder}/table", f"{folder}/chk"))
    got = tables.read_version(spark, f"{folder}/table", ["id"])
    exp = rolling.latest_per_key(spark.createDataFrame(data, READINGS_SCHEMA).where(F.col("temperature").isNotNull()))
    norm = lambda rs: [tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rs]
    assert norm(rows(got, "id", "seq", "temperature")) == norm(rows(exp, "id", "seq", "temperature"))
    # Replaying the last micro-batch recomputes the same version from the same base.
    ordered = sorted(data, key=lambda r: r[0])
    last_step = ordered[2 * math.ceil(len(ordered) / 3):]
    batch = rolling.latest_per_key(
        spark.createDataFrame(last_step, READINGS_SCHEMA).where(F.col("temperature").isNotNull())
    ).select("id", "seq", "temperature")
    top = spark.read.parquet(f"{folder}/table").agg(F.max("version")).first()[0]
    tables.commit(batch, top, f"{folder}/table", ["id"], "seq")
    assert norm(rows(tables.read_version(spark, f"{folder}/table", ["id"]), "id", "seq", "temperature")) == norm(
        rows(exp, "id", "seq", "temperature"))


def test_windows_and_sessions_close_with_watermark(spark, scratch):
    data = list(READINGS_SMALL) + [(100, "late", 1_000_000, 1.0)]
    df = _gateway_rows(spark, data)
    folder = f"{scratch}/sessions"
    _run_in_steps(spark, df, "seq", 3, folder,
                  lambda s: jobs.session_window_stream(s, f"{folder}/out", f"{folder}/chk", lateness="60 seconds"))
    got = rows(spark.read.parquet(f"{folder}/out"))
    exp = rows(windows.session_windows(spark.createDataFrame(READINGS_SMALL, READINGS_SCHEMA), 30_000))
    assert got == exp
    folder = f"{scratch}/tumbling"
    _run_in_steps(spark, df, "seq", 2, folder,
                  lambda s: jobs.event_window_count_stream(s, f"{folder}/out", f"{folder}/chk", lateness="60 seconds"))
    exp = rows(windows.tumbling_counts(spark.createDataFrame(READINGS_SMALL, READINGS_SCHEMA), 15_000, end_only=True))
    assert rows(spark.read.parquet(f"{folder}/out")) == exp


def test_text_files_keep_line_numbers_and_bytes(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/a", exist_ok=True)
    with open(f"{root}/a/one.txt", "w", newline="") as f:
        f.write("x y\n\nz\r\n")
    with open(f"{root}/two.txt", "w", newline="") as f:
        f.write("last line without newline")
    got = rows(read_text_files(spark, root), "file", "line_no", "value")
    assert got == [("a/one.txt", 1, "x y"), ("a/one.txt", 2, ""), ("a/one.txt", 3, "z\r"),
                   ("two.txt", 1, "last line without newline")]
    stream = watch_text_files(spark, root)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/chk")
         .trigger(availableNow=True).start(f"{scratch}/lines"))
    q.awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/lines"), "file", "line_no", "value") == got


def test_running_word_count_stream_equals_batch(spark, scratch):
    # Made-up lines in three landed files, one of them picked up twice.
    lines = [("f1", 1, "a b a", 1), ("f1", 2, "", 1), ("f2", 1, " a  b", 2), ("f2", 1, " a  b", 2), ("f3", 1, "b", 3)]
    df = spark.createDataFrame(lines, "file string, line_no long, value string, secs long").select(
        "file", "line_no", "value", F.timestamp_seconds("secs").alias("file_mtime"))
    folder = f"{scratch}/words"
    _run_in_steps(spark, df, "file_mtime", 3, folder,
                  lambda s: jobs.running_word_count_stream(s, f"{folder}/out", f"{folder}/chk", label="wc"))
    got = spark.read.parquet(f"{folder}/out")
    toks = text.tokenize(df.dropDuplicates(["file", "line_no"]), keep=("file", "line_no", "file_mtime"))
    exp = text.running_word_count(toks, ["file_mtime", "file", "line_no", "pos"])
    assert rows(got, "file", "line_no", "pos", "word", "cnt") == rows(exp, "file", "line_no", "pos", "word", "cnt")
    assert sorted(r.text for r in got.where(F.col("word") == "b").collect()) == ["wc> (b,1)", "wc> (b,2)", "wc> (b,3)"]


def test_best_reading_and_window_reduce_streams_equal_batch(spark, scratch):
    data = _mixed_readings() + [(300, "tie", 1, 5.0), (301, "tie", 2, 5.0), (302, "tie", 3, 4.0)]
    df = _gateway_rows(spark, data)
    batch_df = spark.createDataFrame(data, READINGS_SCHEMA)
    folder = f"{scratch}/best"
    _run_in_steps(spark, df, "seq", 3, folder, lambda s: jobs.rolling_max_by_stream(s, f"{folder}/out", f"{folder}/chk"))
    norm = lambda rs: [tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rs]
    cols = ("seq", "id", "max_seq", "ts_ms", "temperature")
    assert norm(rows(spark.read.parquet(f"{folder}/out"), *cols)) == norm(rows(rolling.rolling_max_by(batch_df), *cols))

    small = _gateway_rows(spark, list(READINGS_SMALL) + [(100, "late", 1_000_000, 1.0)])
    folder = f"{scratch}/wreduce"
    _run_in_steps(spark, small, "seq", 2, folder,
                  lambda s: jobs.event_window_reduce_stream(s, f"{folder}/out", f"{folder}/chk", lateness="60 seconds"))
    got = rows(spark.read.parquet(f"{folder}/out").where(F.col("id") == "sensor_1"),
               "window_end_ms", "first_ts_ms", "min_temperature", "last_ts_ms", "max_temperature")
    assert got == [(10000, 1000, 15.0, 5000, 70.0), (20000, 10000, 30.0, 15000, 70.0)]
    folder = f"{scratch}/sliding"
    _run_in_steps(spark, small, "seq", 2, folder,
                  lambda s: jobs.event_window_count_stream(s, f"{folder}/out", f"{folder}/chk", size="10 seconds",
                                                           slide="5 seconds", lateness="60 seconds"))
    got = rows(spark.read.parquet(f"{folder}/out").where(F.col("id") == "sensor_1"), "window_end_ms", "cnt")
    assert got == [(5000, 1), (10000, 3), (15000, 3), (20000, 2), (25000, 1)]


def test_committed_batch_output_is_written_once(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "n int, s string")
    replay = spark.createDataFrame([(2, "b")], "n int, s string")
    folder = f"{scratch}/out/batch_id=0"
    assert not tables.is_committed(spark, folder)
    tables.write_batch_output(first, folder)
    assert tables.is_committed(spark, folder)
    tables.write_batch_output(replay, folder)
    assert rows(spark.read.parquet(f"{scratch}/out"), "n", "s", "batch_id") == [(1, "a", 0)]


def test_text_watcher_takes_new_files_after_a_restart(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/a.txt", "w", newline="") as f:
        f.write("one two\ntwo\n")

    def run():
        q = (watch_text_files(spark, root).writeStream.format("parquet")
             .option("checkpointLocation", f"{scratch}/chk").trigger(availableNow=True).start(f"{scratch}/lines"))
        q.awaitTermination()
        assert q.exception() is None

    run()
    with open(f"{root}/b.txt", "w", newline="") as f:
        f.write("three\r\n\n")
    run()
    got = rows(spark.read.parquet(f"{scratch}/lines"), "file", "line_no", "value")
    assert got == [("a.txt", 1, "one two"), ("a.txt", 2, "two"), ("b.txt", 1, "three\r"), ("b.txt", 2, "")]


def test_stateful_jobs_run_on_the_rocksdb_state_store(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        data = _mixed_readings()
        folder = f"{scratch}/rocks"
        _run_in_steps(spark, _gateway_rows(spark, data), "seq", 2, folder,
                      lambda s: jobs.count_blocks_stream(s, f"{folder}/out", f"{folder}/chk", size=3))
    finally:
        spark.conf.set(key, before)
    expected = windows.count_blocks(spark.createDataFrame(data, READINGS_SCHEMA), 3)
    assert rows(spark.read.parquet(f"{folder}/out").drop("batch_id")) == rows(expected)


def _land(spark, steps, schema, start, scratch):
    """Run ``start`` once after each step's rows arrive; every run after the first is a restart."""
    for i, step in enumerate(steps):
        spark.createDataFrame(step, schema).write.parquet(f"{scratch}/in/step-{i}")
        start(watch_table_files(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema)).awaitTermination()


def test_landing_keeps_late_files_and_extreme_timestamps(spark, scratch):
    line = "file string, line_no long, value string, file_mtime timestamp"
    new, old = datetime(2026, 2, 9), datetime(2026, 2, 1)
    steps = [
        [("b", 1, "s,1000,1.5", new), ("b", 2, "a,9000000000000000000,1.0", new), ("b", 2, "a,9000000000000000000,1.0", new)],
        [("a", 1, "s,2000,2.5", old), ("a", 2, "a,9223372036854775807,1.0", old), ("a", 3, "junk", old), ("b", 1, "s,1000,1.5", new)],
        [("a", 3, "junk", old)],
    ]
    _land(spark, steps, line, lambda s: jobs.reading_landing_stream(s, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/chk"), scratch)
    assert rows(spark.read.parquet(f"{scratch}/ok"), "file", "line_no") == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    assert rows(spark.read.parquet(f"{scratch}/bad"), "file", "line_no") == [("a", 3)]


def test_message_landing_ignores_wrong_record_times(spark, scratch):
    record = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
    row = lambda offset, year: ("t", 0, offset, datetime(year, 1, 1), 0, None, b"s,%d,1.5" % offset)
    steps = [[row(5, 2030)], [row(1, 2026), row(2, 2026), row(2, 2026), row(5, 2030)], [row(1, 2026), row(9, 2020)]]
    _land(spark, steps, record, lambda s: jobs.message_landing_stream(s, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/chk"), scratch)
    assert rows(spark.read.parquet(f"{scratch}/ok"), "offset") == [(1,), (2,), (5,), (9,)]


def test_windows_count_readings_of_extreme_timestamps(spark):
    readings = spark.createDataFrame([("a", 9223372036854775807, 1.0), ("a", -9223372036854775808, 1.0), ("a", 5, 60.0)], "id string, ts_ms long, temperature double")
    assert sum(r["cnt"] for r in windows.tumbling_counts(readings, 15_000, end_only=True).collect()) == 3
    assert sum(r["cnt"] for r in windows.daily_summary(readings).collect()) == 3
    assert sum(r["cnt"] for r in windows.session_windows(readings, 30_000).collect()) == 3
    assert sum(r["cnt"] for r in windows.sliding_counts(readings, 10_000, 5_000).collect()) == 6
    numbered = readings.withColumn("seq", F.monotonically_increasing_id())
    assert windows.window_min(numbered, 10_000).count() == windows.window_reduce(numbered, 10_000).count() == 3


def test_text_streams_count_late_files(spark, scratch):
    line = "file string, line_no long, value string, file_mtime timestamp"
    new, old = datetime(2026, 2, 9), datetime(2026, 2, 1)
    steps = [[("b", 1, "x y", new)], [("a", 1, "x x", old), ("a", 2, "", old), ("b", 1, "x y", new)], [("a", 1, "x x", old), ("c", 1, "y", datetime(2026, 3, 1))]]

    def start(lines):
        jobs.word_totals_stream(lines, f"{scratch}/totals", f"{scratch}/chk-totals").awaitTermination()
        jobs.line_print_stream(lines, f"{scratch}/lines", f"{scratch}/chk-lines", fmt="text").awaitTermination()
        return jobs.windowed_word_count_stream(lines, f"{scratch}/counts", f"{scratch}/chk")

    _land(spark, steps, line, start, scratch)
    assert rows(tables.read_version(spark, f"{scratch}/totals", ["word"]).select("word", "cnt")) == [("", 1), ("x", 3), ("y", 2)]
    assert rows(spark.read.text(f"{scratch}/lines").select("value"), "value") == [("",), ("x x",), ("x y",), ("y",)]
    counts = tables.read_version(spark, f"{scratch}/counts", ["window_start", "window_end", "word"])
    expected = [(old, "", 1), (old, "x", 2), (new, "x", 1), (new, "y", 1), (datetime(2026, 3, 1), "y", 1)]
    assert rows(counts.select("window_start", "word", "cnt")) == expected


def test_reformatting_sets_invalid_records_aside(spark, scratch):
    record = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
    row = lambda offset, year, value=b"s,1,60.5": ("t", 0, offset, datetime(year, 1, 1), 0, None, value)
    steps = [[row(5, 2030)], [row(1, 2026), row(2, 2026, b"junk"), row(5, 2030)], [row(2, 2026, b"junk"), row(3, 2020, None)]]

    def start(records):
        jobs.alerts_stream(records, f"{scratch}/alerts", f"{scratch}/chk-alerts").awaitTermination()
        return jobs.reformat_stream(records, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/chk")

    _land(spark, steps, record, start, scratch)
    offsets = {name: rows(spark.read.parquet(f"{scratch}/{name}").select("offset"), "offset") for name in ("ok", "bad", "alerts")}
    assert offsets == {"ok": [(1,), (5,)], "bad": [(2,), (3,)], "alerts": [(1,), (5,)]}
