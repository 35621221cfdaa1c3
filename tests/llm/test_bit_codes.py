"""Estimates over one-bit codes, and recall of the search against all inner products, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import bit_codes
from streamlens.llm.bit_codes import encode, estimate, nearest, rotation

SCHEMA = "vec_id long, embedding array<float>, v string, cell int"


def exact(ids, rows, k, every):
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        score = rows.astype(float) @ rows[i].astype(float)
        others = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in others]
    return out


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(1)
    rows, queries = rng.standard_normal((800, 48)).astype(np.float32), rng.standard_normal((50, 48)).astype(np.float32)
    turn = rotation(48)
    product, error = estimate(*encode(rows, turn), queries, turn)
    off = (product - queries @ rows.T) / error
    assert abs(off.mean()) < 0.05
    assert 0.8 < off.std() < 1.2


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall(spark, monkeypatch, clusters):
    monkeypatch.setattr(bit_codes, "CELL", 200)
    monkeypatch.setattr(bit_codes, "CODES", 100)
    rng = np.random.default_rng(clusters)
    centres = rng.standard_normal((clusters, 32)) * (clusters > 1)
    rows = (centres[rng.integers(0, clusters, 3000)] + rng.standard_normal((3000, 32)) / 2).astype(np.float32)
    rows[100:400] = rows[100]
    ids = rng.permutation(9000)[:3000]
    table = spark.createDataFrame([(int(i), v.tolist(), "clash", 1) for i, v in zip(ids, rows)], SCHEMA)
    found = {}
    for r in sorted(nearest(table, F.col("vec_id") % 20 == 0, 10).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    true = exact(ids, rows, 10, 20)
    assert found.keys() == true.keys()
    assert all(len(f) == 10 for f in found.values())
    hits = sum(score >= true[q][-1][1] - 1e-9 for q, f in found.items() for _, score in f)
    assert hits >= 0.9 * 10 * len(true)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5]), (2, [0.25, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, []), (None, [1.0, 1.0]), (20, [-1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (0, 3, 20, -1.0), (20, 1, 2, 17.75), (20, 2, 0, -1.0), (20, 3, 1, -1.0)]
    assert nearest(table.where("vec_id = 3"), F.lit(True), 5).count() == 0
