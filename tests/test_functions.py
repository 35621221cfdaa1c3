import math
from decimal import Decimal

import pytest

from streamlens.functions import (
    decode_utf8,
    java_split,
    reading_fields,
    reading_record_text,
    reading_reject_reason,
    temperature_text,
    utf16_length,
)
from streamlens.functions.readings import temperature_field, timestamp_field
from tests.fixtures import LINES_EDGE


def java_double_text(x: float) -> str:
    """Expected rendering: shortest round-trip digits, one fraction digit, E-notation outside [1e-3, 1e7)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    point = len(ds) + exp
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + ds
        elif point >= len(ds):
            body = ds + "0" * (point - len(ds)) + ".0"
        else:
            body = ds[:point] + "." + ds[point:]
    else:
        body = ds[0] + "." + (ds[1:] or "0") + "E" + str(point - 1)
    return ("-" if sign else "") + body


def test_java_split_single_space(spark):
    df = spark.createDataFrame([(s,) for s, _ in LINES_EDGE], "v string")
    got = dict((r.v, r.t) for r in df.select("v", java_split("v", " ").alias("t")).collect())
    for line, tokens in LINES_EDGE:
        assert got[line] == tokens, line


def test_java_split_commas(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (",a",)], "v string")
    got = dict((r.v, r.t) for r in df.select("v", java_split("v", ",").alias("t")).collect())
    assert got == {"a,,b,,": ["a", "", "b"], ",,": [], "": [""], ",a": ["", "a"]}


def test_utf16_length(spark):
    # An emoji is two UTF-16 units; a decomposed accent is two characters.
    vals = ["", "abc", "a\U0001F600b", "é", "é", "\t\r "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r.n for r in df.select("v", utf16_length("v").alias("n")).collect()}
    assert got == {v: len(v.encode("utf-16-be")) // 2 for v in vals}


@pytest.mark.parametrize(
    "line,reason,ts,temp",
    [
        ("a,1,2.0,x", None, 1, 2.0),
        (",1,2.0", None, 1, 2.0),
        ("a,x,2.0", "bad_timestamp", None, 2.0),
        ("a,1", "too_few_fields", 1, None),
        ("a,1,NaN", None, 1, float("nan")),
        ("a,1,Infinity", None, 1, float("inf")),
        ("a,1,-Infinity", None, 1, float("-inf")),
        ("a,+5,1e3", None, 5, 1000.0),
        ("a, 12,1.0", "bad_timestamp", None, 1.0),
        ("a,12, 23.5\r", None, 12, 23.5),
        ("a,12,23,5", None, 12, 23.0),
        ("a,12,23.4C", "bad_temperature", 12, None),
        ("a,12,n/a", "bad_temperature", 12, None),
        ("a,12,.5", None, 12, 0.5),
        ("a,12,1.", None, 12, 1.0),
        ("a,9223372036854775808,1.0", "bad_timestamp", None, 1.0),
        ("a,2026-02-01T00:00:00Z,1.0", "bad_timestamp", None, 1.0),
        ("a,1,2.0,,,", None, 1, 2.0),
        ("a,1,,", "too_few_fields", 1, None),
        ("", "too_few_fields", None, None),
        ("a,1,\r", "bad_temperature", 1, None),
        ("a,1,1.5d", "bad_temperature", 1, None),
    ],
)
def test_reading_rule(spark, line, reason, ts, temp):
    df = spark.createDataFrame([(line,)], "v string")
    f = reading_fields("v")
    r = df.select(
        reading_reject_reason(f).alias("reason"), timestamp_field(f).alias("ts"), temperature_field(f).alias("t")
    ).first()
    assert r.reason == reason
    assert r.ts == ts
    if temp is None:
        assert r.t is None
    elif math.isnan(temp):
        assert math.isnan(r.t)
    else:
        assert r.t == temp


def test_temperature_text_matches_shortest_rendering(spark):
    vals = [23.5, 50.0, 1e7, 1e-4, 0.001, 9999999.0, 123456789.123, 73.45, 50.01, -3.25, 0.0, 1e21,
            float("nan"), float("inf"), float("-inf"), 21.333333333333332, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "t double")
    got = [r.s for r in df.select(temperature_text("t").alias("s")).collect()]
    assert got == [java_double_text(v) for v in vals]


def test_record_text(spark):
    df = spark.createDataFrame([("", None, 1e7), ("p", 5, 23.5)], "id string, ts long, t double")
    got = [r.s for r in df.select(reading_record_text("id", "ts", "t").alias("s")).collect()]
    assert got == [
        "SensorReading{id='', timestamp=null, temperature=1.0E7}",
        "SensorReading{id='p', timestamp=5, temperature=23.5}",
    ]


def test_decode_utf8(spark):
    # Made-up byte strings: a BOM-like invalid prefix, a valid multi-byte text and a null.
    data = [b"\xff\xfeab", "é€".encode(), None, b"ab\xe2\x82A", b"\xc3", b"\xed\xa0\x80x", b"\xf0\x9f\x98",
            b"\xc0\xaf", "a😀".encode(), b"\xf4\x90\x80\x80"]
    df = spark.createDataFrame([(v,) for v in data], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == ["\ufffd\ufffdab", "é€", None, "ab\ufffd\ufffdA", "\ufffd", "\ufffd\ufffd\ufffdx",
                   "\ufffd\ufffd\ufffd", "\ufffd\ufffd", "a😀", "\ufffd\ufffd\ufffd\ufffd"]


def test_line_terminators_stay_in_fields(spark):
    df = spark.createDataFrame([("a,1,\r",), ("a,12\n,3",), ("a,b,\n",)], "v string")
    got = {r.v: r.f for r in df.select("v", reading_fields("v").alias("f")).collect()}
    assert got == {"a,1,\r": ["a", "1", "\r"], "a,12\n,3": ["a", "12\n", "3"], "a,b,\n": ["a", "b", "\n"]}
    f = reading_fields("v")
    reasons = {r.v: r.reason for r in df.select("v", reading_reject_reason(f).alias("reason")).collect()}
    assert reasons == {"a,1,\r": "bad_temperature", "a,12\n,3": "bad_timestamp", "a,b,\n": "bad_timestamp"}
