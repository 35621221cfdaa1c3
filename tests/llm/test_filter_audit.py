"""Overlap of filters against sets of failing documents, on small rows made up for the tests."""

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from streamlens.llm.filter_audit import along_orders, difference, filter_sizes, union, with_repeats
from streamlens.llm.queries import filter_interactions

SCHEMA = "doc_id long, source string, text string, X boolean, Y boolean, good boolean, id string"


def plain(rows, filters):
    """The same figures from sets, order by order."""
    out = {}
    for part in {r["source"] or "" for r in rows}:
        own = [r for r in rows if (r["source"] or "") == part]
        ids, good = {r["doc_id"] for r in own}, {r["doc_id"] for r in own if r["good"]}
        fails = {f: {r["doc_id"] for r in own if r[f]} for f in filters}
        shapley = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            gone = set()
            for f in order:
                shapley[f] += len(fails[f] - gone)
                gone |= fails[f]
        for order in permutations(filters):
            gone = set()
            for step, f in enumerate(order, 1):
                removed, others = fails[f] - gone, set().union(*(fails[g] for g in filters if g != f))
                gone |= fails[f]
                out[part, "".join(order), step] = (
                    len(ids - gone), len(removed), len(fails[f]) - len(removed), len(fails[f] - others), shapley[f], len(removed & good)
                )
    return out


def test_sorted_lists():
    rng = np.random.default_rng(2)
    lists = [np.unique(rng.integers(0, 60, n)) for n in (0, 5, 40, 1)]
    assert union(lists).tolist() == sorted(set(np.concatenate(lists).tolist()))
    assert union([]).tolist() == []
    assert difference(lists[2], lists[1]).tolist() == sorted(set(lists[2].tolist()) - set(lists[1].tolist()))
    assert difference(lists[1], lists[0]).tolist() == lists[1].tolist()


def test_every_order(spark):
    rng = random.Random(8)
    flag = lambda: rng.choice([True, False, None])
    rows = [(i, rng.choice(["a", "a", "a", "b", "", None]), rng.choice(["same", "other", str(i), "", None]), flag(), flag(), flag(), "clash") for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)
    judged = with_repeats(docs, "text", "Z")
    plain_rows = [r.asDict() for r in docs.collect()]
    for r in plain_rows:
        r["Z"] = any(o["text"] == r["text"] and o["doc_id"] < r["doc_id"] for o in plain_rows)
    assert {(r["doc_id"], r["Z"]) for r in judged.collect()} == {(r["doc_id"], r["Z"]) for r in plain_rows}
    assert judged.count() == len(plain_rows)

    found = along_orders(filter_sizes(judged, "XYZ", ["good"]), "XYZ").collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "shapley", "good_lost")
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == plain(plain_rows, "XYZ")
    assert len(found) == 3 * 6 * 3


def test_parts_that_no_filter_touches_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x", False, None, None, "")], SCHEMA)
    found = along_orders(filter_sizes(docs, "XY"), "XY").collect()
    assert [(r["kept"], r["removed"], r["unique_fails"], r["shapley"]) for r in found] == [(1, 0, 0, 0)] * 4
    assert along_orders(filter_sizes(docs.where(F.lit(False)), "XY"), "XY").count() == 0


def test_text_filters_on_tables(spark, tables_dir):
    toxic = {r["doc_id"]: r for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    rows, seen = [], set()
    for r in spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").collect():
        text, label = r["text"] or "", toxic.get(r["doc_id"])
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        rows.append({"doc_id": r["doc_id"], "source": r["source"], "good": label is not None and label["toxic"] == 1, **fails})
    found = filter_interactions(spark, tables_dir).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "shapley", "toxic_lost")
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == plain(rows, "ABCDE")
