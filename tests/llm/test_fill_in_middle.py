"""Rearranged texts, their segments and the way back, on small texts made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from streamlens.llm.fill_in_middle import exchange, fill_in_middle, restore

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def expected(id, text, rate=100, suffix_first_rate=50):
    text = text or ""
    lines = LINES.findall(text)
    digest = hashlib.sha256(f"7:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    rng = random.Random(4)
    line = lambda: "".join(rng.choice("ab é中\U0001f600<>PSM\r") for _ in range(rng.randrange(9)))
    texts = ["\n".join(line() for _ in range(rng.randrange(1, 12))) for _ in range(200)]
    texts += [None, "", "\n", "\n\n\n", "one", "end\n", "a<P>b\nc", "<", "x\n" * 30_000 + "y" * 3_000_000]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a\nb\nc", ""), (3, texts[3], "again")]


def test_exchange():
    data = bytearray(b"0123456789")
    exchange(data, 2, 5, 9)
    assert data == b"0156782349"


def test_texts_and_the_way_back(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, form string").repartition(3)
    for rates in ((100, 50), (30, 0), (0, 50)):
        filled = fill_in_middle(docs, rate=rates[0], suffix_first_rate=rates[1])
        rows = restore(filled.withColumn("restored_text", F.lit(1))).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r["n_lines"], r["form"], r["prefix_chars"], r["middle_chars"], r["filled_text"]) == expected(r["doc_id"], r["text"], *rates)
            assert r["restored_text"] == (r["text"] or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore(fill_in_middle(docs)).count() == 0
