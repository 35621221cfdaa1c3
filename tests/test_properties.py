"""Property checks of the split rule and the reading rule against plain Python versions."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamlens.functions import java_split, reading_fields, reading_reject_reason


def python_split(line: str, sep: str) -> list[str]:
    """The JVM String.split rule for a literal separator: trailing empty pieces are dropped."""
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line != "" else [""]


lines = st.text(alphabet=st.sampled_from(list(" ,a1.-\t\r\né😀")), max_size=12)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=60, max_size=60))
def test_split_matches_python(spark, batch):
    df = spark.createDataFrame([(x,) for x in batch], "v string")
    got = df.select("v", java_split("v", " ").alias("s"), java_split("v", ",").alias("c")).collect()
    for r in got:
        assert r.s == python_split(r.v, " ")
        assert r.c == python_split(r.v, ",")


NUM = re.compile(r"(NaN|-?Infinity|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def python_reason(line: str):
    f = python_split(line, ",")
    if len(f) < 3:
        return "too_few_fields"
    if not re.fullmatch(r"[+-]?[0-9]+", f[1]) or not -(2**63) <= int(f[1]) < 2**63:
        return "bad_timestamp"
    if not NUM.fullmatch(f[2].strip("".join(chr(c) for c in range(33)))):
        return "bad_temperature"
    return None


fields = st.sampled_from(["", "p_1", " ", "12", "-3", "+4", "1e3", "NaN", "-Infinity", "2.5", ".5", "5.", "x", "1 2",
                          "99999999999999999999", "\r", "7\r", "é"])


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(fields, min_size=0, max_size=5), min_size=80, max_size=80))
def test_reading_rule_matches_python(spark, batch):
    data = [",".join(parts) for parts in batch]
    df = spark.createDataFrame([(x,) for x in data], "v string")
    got = df.select("v", reading_reject_reason(reading_fields("v")).alias("r")).collect()
    for r in got:
        assert r.r == python_reason(r.v), r.v
