"""Approximate nearest neighbours by inner product, found over one-bit codes of randomly rotated vectors.

Vectors are assigned to cells around centres. What a vector adds to its centre is rotated at random into ``BITS`` dimensions, and only
the signs are kept, with two scalars: its length, and how well the signs match it. These give an unbiased estimate of the inner
product with a query and a bound on its error. A query goes to the cells that are likely to hold its neighbours, at first to the
likeliest one, then to ever more at a time, so that what it has found rules out most vectors of the next ones. Those that the bounds
can't rule out are reranked by their true inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed

#: Bits of a code, and the width of error bounds in standard deviations.
BITS, WIDTH = 512, 1.25
#: Vectors of a cell, and the most cells. Cells and the choice of cells are fitted on at most SAMPLE vectors; all vectors are indexed.
CELL, MOST_CELLS, SAMPLE = 2048, 4096, 65536
#: Share of a sample's neighbours that the cells searched for a query have to hold.
COVERED = 0.98
#: Each round searches this many times as many cells as those before it.
WIDEN = 8
#: Codes and queries that meet in one block.
CODES, QUERIES = 16384, 4096


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.float32)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def rotation(width: int) -> np.ndarray:
    """A fixed random map of ``width`` dimensions into BITS or more that keeps lengths and angles."""
    bits = -(-max(BITS, width) // 8) * 8
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, width)))[0].astype(np.float32).T


def encode(rest: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and match of each row."""
    length = np.linalg.norm(rest, axis=1)
    turned = rest @ turn
    match = np.abs(turned).sum(1) / turn.shape[1] ** 0.5 / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, match, 1).astype(np.float32)


def estimate(codes: np.ndarray, length: np.ndarray, match: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query (row) and code (column) the estimated inner product, and the standard deviation of its error."""
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    product = (queries @ turn) @ signs.T * (length / match / bits**0.5)
    spread = length * np.sqrt(np.maximum(0, 1 - match**2)) / match / (bits - 1) ** 0.5
    return product, np.outer(np.linalg.norm(queries, axis=1), spread)


def cells(sample: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Centres of a sample, by k-means from its first rows."""
    centres = sample[:number].copy()
    for _ in range(rounds if number > 1 else 1):
        near = nearest_centre(sample, centres)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres * centres).sum(1) / 2
    return np.concatenate([(half - rows[a : a + 4096] @ centres.T).argmin(1) for a in range(0, len(rows), 4096)] or [np.zeros(0, int)])


def cells_to_search(sample: np.ndarray, centres: np.ndarray, k: int, queries: int = 256) -> int:
    """How many cells, from the one whose centre has the highest inner product on, hold COVERED of a sample's neighbours.

    Neighbours in a sample are farther off than among all vectors, so that this number is rather too high.
    """
    scores = sample[:queries] @ sample.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    order = np.argsort(-(sample[:queries] @ centres.T), axis=1)
    place = np.argsort(order, axis=1)
    ranks = np.take_along_axis(place, nearest_centre(sample, centres)[best], axis=1).ravel()
    return int(np.quantile(ranks, COVERED, method="higher")) + 1 if len(ranks) else len(centres)


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` marks, about the ``k`` other rows with the highest
    inner product. Scores are exact and in double precision; equal ones go to the smaller id.

    Vectors that are null, all zero or hold a null or non-finite component take no part, nor do rows without an id. An id that occurs
    several times counts once, with its best vector; as a query, with the smallest. Shorter vectors are filled up with zeros.
    """
    spark, v = vectors.sparkSession, F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(sound & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), v.alias("v"))
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    drawn = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE, 64 * max(1, total // CELL) + 4096)).select("v").toArrow()
    width = width or 1
    sample = _rows(drawn.column("v").combine_chunks(), width) if drawn.num_rows else np.zeros((1, width), np.float32)
    centres = cells(sample, min(MOST_CELLS, max(1, total // CELL), len(sample)))
    searched, turn = cells_to_search(sample, centres, k), rotation(width)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _rows(batch.column("v"), width)
            near = nearest_centre(own, centres)
            codes, length, match = encode(own - centres[near], turn)
            columns = [pa.array(near, pa.int32()), batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length, pa.float32()), pa.array(match, pa.float32())]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "id", "code", "length", "match"])

    coded = checkpointed(rows.select("id", "v").mapInArrow(index, "cell int, id long, code binary, length float, match float"))
    queries = checkpointed(rows.where("asks").groupBy(F.col("id").alias("query_id")).agg(F.min("v").alias("q")))
    # A row for each cell: MOST_CELLS at most. A cell of many codes or queries, as of equal vectors, is dealt out to several blocks.
    sizes = {r["cell"]: r["n"] for r in coded.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    held = np.array([sizes.get(c, 0) for c in range(len(centres))])
    parts = -(-held // CODES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-(_rows(batch.column("q"), width) @ centres.T), axis=1, kind="stable")
            # Beyond the usual number of cells a query goes on until it has met enough vectors.
            met = np.cumsum(held[order], axis=1) - held[order]
            wanted = (np.arange(len(centres)) < searched) | (met <= k)
            row, place = np.nonzero(wanted & (held[order] > 0))
            to = order[row, place]
            again = np.repeat(np.arange(len(to)), parts[to])
            part = np.arange(len(again)) - np.repeat(np.cumsum(parts[to]) - parts[to], parts[to])
            numbers = (pa.array(x, pa.int32()) for x in (place[again], to[again], part))
            yield pa.RecordBatch.from_arrays([*numbers, batch.column("query_id").take(pa.array(row[again]))], ["place", "cell", "part", "query_id"])

    asked = checkpointed(queries.mapInArrow(send, "place int, cell int, part int, query_id long"))

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asking.num_rows:
            ids, cell = found.column("id").to_numpy(), found.column("cell")[0].as_py()
            codes = np.frombuffer(b"".join(found.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            length, match = found.column("length").to_numpy(), found.column("match").to_numpy()
            wanted, q = asking.column("query_id").to_numpy(), _rows(asking.column("q").combine_chunks(), width)
            for a in range(0, len(q), 256):
                product, error = estimate(codes, length, match, q[a : a + 256], turn)
                product += (q[a : a + 256] @ centres[cell])[:, None]
                product[wanted[a : a + 256, None] == ids] = -np.inf
                low, high = product - WIDTH * error, product + WIDTH * error
                least = asking.column("least").to_numpy()[a : a + 256]
                if len(ids) > k:
                    least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
                row, place = np.nonzero((high >= least[:, None]) & (product > -np.inf))
                out.append((wanted[a + row], ids[place], low[row, place], high[row, place]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)] * 2
        return pa.table(dict(zip(("query_id", "vec_id", "low", "high"), columns)))

    block = ["cell", "part", "group"]
    every = Window.partitionBy("query_id").orderBy(F.desc("low")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nothing = F.lit(float("-inf")).cast("float")
    found = spark.createDataFrame([], "query_id long, vec_id long, low float, high float, least float")
    first, end = 0, 1
    while first < len(centres):
        now = asked.where(F.col("place").between(first, end - 1))
        asking = {r["cell"]: r["n"] for r in now.groupBy("cell").agg(F.count_distinct("query_id").alias("n")).collect()}
        first, end = end, end * WIDEN
        if not asking:
            continue
        dealt = [(c, int(parts[c]), -(-n // QUERIES)) for c, n in asking.items()]
        blocks = lambda: F.broadcast(spark.createDataFrame(dealt, "cell int, parts int, groups int"))
        left = coded.join(blocks(), "cell").withColumns(
            {"part": F.pmod(F.xxhash64("id"), "parts").cast("int"), "group": F.explode(F.sequence(F.lit(0), F.col("groups") - 1))}
        )
        # What a query has found so far tells how good a vector has to be.
        bounds = found.groupBy("query_id").agg(F.max("least").alias("least"))
        right = now.join(queries, "query_id").join(bounds, "query_id", "left").join(blocks(), "cell").select(
            "cell", "part", F.pmod(F.xxhash64("query_id"), "groups").cast("int").alias("group"), "query_id", "q", F.coalesce("least", nothing).alias("least")
        )
        more = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(search, "query_id long, vec_id long, low float, high float")
        least = F.coalesce(F.nth_value("low", k).over(every), nothing)
        found = checkpointed(found.drop("least").union(more).withColumn("least", least).where("high >= least"))
    chosen = found.select("query_id", "vec_id").distinct()
    pairs = chosen.join(rows.select(F.col("id").alias("vec_id"), "v"), "vec_id").join(queries, "query_id")
    product = F.aggregate(F.zip_with("q", "v", lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max(product).alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
