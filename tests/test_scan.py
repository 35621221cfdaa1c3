import math
import random

from streamlens.operators.scan import Running, running_aggregates


def brute(rows, specs):
    """Running values computed row by row in (key, order) order."""
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        for i, r in enumerate(rs):
            seen = rs[: i + 1]
            before = rs[:i]
            vals = {}
            for name, kind, inclusive in specs:
                frame = seen if inclusive else before
                xs = [x[2] for x in frame]
                if kind == "count":
                    vals[name] = len(frame)
                elif kind == "sum":
                    vals[name] = sum(xs) if xs else None
                elif kind == "max":
                    vals[name] = max(xs) if xs else None
                elif kind == "min":
                    vals[name] = min(xs) if xs else None
                elif kind == "first":
                    vals[name] = rs[0][3]
                elif kind == "previous":
                    vals[name] = before[-1][2] if before else None
            out[r[1]] = vals
    return out


def test_running_aggregates_match_row_by_row_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 3001):
        # Half the rows belong to one key; the rest spread over many keys.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(40)}"
        ts = None if rnd.random() < 0.05 else rnd.randrange(10**6)
        rows.append((key, seq * 3 + rnd.randrange(3), float(rnd.randrange(-500, 500)) / 4, ts))
    df = spark.createDataFrame(rows, "k string, o long, v double, ts long")
    specs = [("c", "count", True), ("cx", "count", False), ("s", "sum", True), ("mx", "max", True),
             ("mxx", "max", False), ("mn", "min", True), ("f", "first", True), ("p", "previous", True)]
    col = {"count": None, "sum": "v", "max": "v", "min": "v", "first": "ts", "previous": "v"}
    got = running_aggregates(df, ["k"], ["o"], [Running(n, k, col[k], inc) for n, k, inc in specs], blocks=7)
    expected = brute(rows, specs)
    got_rows = got.collect()
    assert len(got_rows) == len(rows)
    for r in got_rows:
        e = expected[r.o]
        for name, _, _ in specs:
            a, b = r[name], e[name]
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9), (name, r.o, a, b)
            else:
                assert a == b, (name, r.o, a, b)


def test_global_order_without_keys(spark):
    rows = [("x", i, float((i * 37) % 101), None) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o long, v double, ts long")
    got = running_aggregates(df, [], ["o"], [Running("m", "max", "v", inclusive=False)], blocks=5)
    best = None
    exp = {}
    for _, o, v, _ in rows:
        exp[o] = best
        best = v if best is None else max(best, v)
    assert {r.o: r.m for r in got.collect()} == exp


def test_nan_ranks_above_numbers(spark):
    rows = [("a", 1, 1.0, None), ("a", 2, float("nan"), None), ("a", 3, 5.0, None)]
    df = spark.createDataFrame(rows, "k string, o long, v double, ts long")
    got = {r.o: r.m for r in running_aggregates(df, ["k"], ["o"], [Running("m", "max", "v")], blocks=3).collect()}
    assert got[1] == 1.0 and math.isnan(got[2]) and math.isnan(got[3])


def test_result_does_not_depend_on_input_order(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(9)}", o, float(rnd.randrange(100)), o % 7)
            for o in rnd.sample(range(10_000), 1500)]
    df = spark.createDataFrame(rows, "k string, o long, v double, ts long")
    specs = [Running("c", "count"), Running("m", "max", "v"), Running("f", "first", "ts"), Running("p", "previous", "v")]
    a = sorted(tuple(r) for r in running_aggregates(df, ["k"], ["o"], specs, blocks=4).collect())
    shuffled = df.repartition(13).sortWithinPartitions("v")
    b = sorted(tuple(r) for r in running_aggregates(shuffled, ["k"], ["o"], specs, blocks=6).collect())
    assert a == b


def test_hot_key_is_spread_over_blocks(spark):
    from pyspark.sql import functions as F

    from streamlens.operators.scan import _with_blocks

    n_rows, blocks = 60_000, 12
    # Made-up rows: one key holds half of them, the rest spread over 500 keys.
    df = spark.range(n_rows).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("k"),
        (F.col("id") * 7 % n_rows).alias("o"),
    )
    sizes = _with_blocks(df, "o", blocks, "__blk", None).groupBy("k", "__blk").count()
    largest = sizes.agg(F.max("count")).first()[0]
    hot_blocks = sizes.where(F.col("k") == "hot").count()
    assert hot_blocks >= blocks - 1
    assert largest <= 2 * (n_rows / 2) / blocks


def test_hot_key_is_spread_when_the_first_order_column_is_constant(spark):
    from pyspark.sql import functions as F

    from streamlens.operators.scan import _with_blocks

    n_rows, blocks = 40_000, 8
    # Made-up rows: every row shares the first order column, and one key holds half the rows.
    df = spark.range(n_rows).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 300).cast("string")).alias("k"),
        F.lit("same-file").alias("f"),
        (F.col("id") * 13 % n_rows).alias("line"),
    )
    sizes = _with_blocks(df, ["f", "line"], blocks, "__blk", None).groupBy("k", "__blk").count()
    assert sizes.where(F.col("k") == "hot").count() >= blocks - 1
    assert sizes.agg(F.max("count")).first()[0] <= 2 * (n_rows / 2) / blocks
    specs = [Running("c", "count"), Running("p", "previous", "line")]
    got = {(r.k, r.line): (r.c, r.p) for r in running_aggregates(df, ["k"], ["f", "line"], specs, blocks=blocks).collect()}
    by_key = {}
    for r in df.collect():
        by_key.setdefault(r.k, []).append(r.line)
    for k, lines in by_key.items():
        for i, line in enumerate(sorted(lines)):
            assert got[(k, line)] == (i + 1, sorted(lines)[i - 1] if i else None)
