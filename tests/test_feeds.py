"""Readings of all feeds settled per sensor and time, and lines recovered from the quarantine."""

import math
from datetime import datetime, timezone

from streamlens.operators.messages import valid_readings
from streamlens.operators.readings import recovered_readings
from streamlens.plans import runs


def test_repaired_lines(spark):
    # Made-up lines, some of them beyond repair.
    lines = [
        ("a,2026-02-01T00:00:10,1.5", (1769904010000, 1.5)), ("b,5, +23.4C\r", (5, 23.4)), ("c,1969-12-31T23:59:59,-1e2C,x", (-1000, -100.0)),
        ("d,2026-02-30T00:00:00,1", None), ("e,2026-02-01 00:00:10,1", None), ("f,2026-02-01T24:00:00,1", None), ("g,5,23.4c", None),
        ("h,5,23.4 C", None), ("i,5,NaNC", None), ("j,2026-02-01T00:00:10Z,1", None), ("k,5", None), ("l,2026-02-01T00:00:10,n/a", None), ("", None),
    ]
    table = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(lines)], "file string, line_no long, value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {r["line_no"]: (r["ts_ms"], r["temperature"]) for r in recovered_readings(table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {i: reading for i, (_, reading) in enumerate(lines) if reading}
    assert found[0][0] == datetime(2026, 2, 1, 0, 0, 10, tzinfo=timezone.utc).timestamp() * 1000
