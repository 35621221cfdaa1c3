"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that gives all of them the same length, so that a higher inner product is a
shorter distance. Each vector is keyed by its nearest pivot and its distance to it, and the vectors of a pivot are cut into
annuli. By the triangle inequality an annulus ``[low, high]`` holds nothing nearer to a query than the gap between that interval
and the query's own distance to the pivot. A query first searches the annulus it lies in, which bounds the distance of
its k-th neighbour; then only those annuli whose gap is within that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed

#: Pivots, drawn from the vectors by hash; annuli of a pivot; vectors and queries that meet in one block.
PIVOTS, ANNULI, BLOCK = 32, 4, 4096
RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for vectors that hold a null or non-finite one, or nothing."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` marks, the ``k`` other rows with the highest
    inner product of whole-number vectors; equal scores go to the smaller id, and fewer rows than ``k`` give all.

    Vectors that are null, empty or hold a null or non-finite component take no part. An id that occurs several times is
    several candidates, but none for itself; as a query it is one, with the smallest of its
    vectors.
    """
    sound = vectors.select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole_numbers(F.col(vector), scale).alias("v"))
    sound = sound.where(F.col("v").isNotNull() & F.col("id").isNotNull()).withColumn("norm", F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x))
    sizes = sound.agg(F.max(F.size("v")), F.max("norm")).first()
    width, longest = sizes[0] or 1, float(sizes[1] or 0)
    drawn = sound.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v", "norm").toPandas()
    pivots = np.zeros((max(1, len(drawn)), width + 1))
    for i, (v, norm) in enumerate(zip(drawn["v"], drawn["norm"])):
        pivots[i, : len(v)] = v
        pivots[i, width] = np.sqrt(longest - norm)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("v"), width)
            norms = (rows * rows).sum(1)
            rest = np.where(batch.column("asks").to_numpy(zero_copy_only=False), 0, 1)
            # As a vector a row has the additional component, as a query it has none.
            to_pivots = rows @ pivots[:, :width].T
            placed = np.sqrt(np.maximum(0, 2 * longest - 2 * (to_pivots + np.outer(np.sqrt(np.maximum(0, longest - norms)), pivots[:, width]))))
            asked = np.sqrt(np.maximum(0, longest + norms[:, None] - 2 * to_pivots))
            near = placed.argmin(1)
            ends = np.concatenate(([0], np.cumsum(np.where(rest, 0, len(pivots)))))
            from_query = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(asked[rest == 0].ravel()))
            columns = [batch.column("id"), batch.column("asks"), batch.column("v"), pa.array(near, pa.int32()), pa.array(placed[np.arange(len(rows)), near]), from_query]
            yield pa.RecordBatch.from_arrays(columns, ["id", "asks", "v", "pivot", "away", "from_query"])

    schema = "id long, asks boolean, v array<long>, pivot int, away double, from_query array<double>"
    indexed = checkpointed(sound.select("id", "asks", "v").mapInArrow(index, schema))
    reach = indexed.groupBy("pivot").agg(F.min("away").alias("least"), F.max("away").alias("most"))
    ring = F.floor((F.col("away") - F.col("least")) / ((F.col("most") - F.col("least")) / ANNULI + 1e-9)).cast("int")
    ringed = indexed.join(F.broadcast(reach), "pivot").select("pivot", ring.alias("ring"), "away", "id", "v")
    # PIVOTS * ANNULI rows at most. A ring of many vectors, as of equal ones, is dealt out to several blocks.
    rings = checkpointed(ringed.groupBy("pivot", "ring").agg(F.min("away").alias("low"), F.max("away").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")))
    asked = indexed.where("asks").groupBy(F.col("id").alias("query_id")).agg(F.min(F.struct("v", "from_query")).alias("_"))
    queries = asked.select("query_id", F.col("_.v").alias("q"), "_.from_query")
    groups = max(1, -(-queries.count() // BLOCK))
    placed = ringed.join(F.broadcast(rings.select("pivot", "ring", "parts")), ["pivot", "ring"]).select(
        "pivot", "ring", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "id", "v"
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = left.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], _matrix(left.column("v").combine_chunks(), width)[order]
            # Sums of whole numbers below 2 ** 53 are exact in floating point.
            scores = _matrix(right.column("q").combine_chunks(), width) @ rows.T
            for query, row, bound in zip(right.column("query_id").to_numpy(), scores, right.column("bound").to_numpy()):
                row[ids == query] = -np.inf
                best = np.argsort(-row, kind="stable")[:k]
                best = best[(row[best] >= bound) & (row[best] > -np.inf)]
                found.append((np.full(len(best), query), ids[best], row[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def searched(sent: DataFrame) -> DataFrame:
        """The ``k`` best of the rings that the queries were sent to."""
        parts = sent.join(queries.select("query_id", "q"), "query_id").select(
            "pivot", "ring", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group"), "query_id", "q", "bound"
        )
        block = ["pivot", "ring", "part", "group"]
        blocks = placed.groupBy(*block).cogroup(parts.groupBy(*block)).applyInArrow(search, RESULT)
        return blocks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    norm = F.aggregate("q", F.lit(0).cast("long"), lambda s, x: s + x * x)
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("away"), F.col("away") - F.col("high"))
    to_pivots = queries.select("query_id", norm.alias("norm"), F.posexplode("from_query").alias("pivot", "away"))
    gaps = to_pivots.join(F.broadcast(rings), "pivot").select("query_id", "norm", "pivot", "ring", "parts", gap.alias("gap"), "away")
    home = gaps.groupBy("query_id").agg(F.min(F.struct("gap", "away", "pivot", "ring", "parts")).alias("at")).select("query_id", "at.*", F.lit(float("-inf")).alias("bound"))
    bounds = checkpointed(searched(home).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound")))
    # A candidate with the score s is sqrt(longest + norm - 2 s) away. Without k candidates at home every ring is open.
    bounded = gaps.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    near_enough = F.col("gap") <= F.sqrt(F.greatest(F.lit(0.0), longest + F.col("norm") - 2 * F.col("bound"))) + 1e-3
    return searched(bounded.where(near_enough)).select("query_id", "rank", "vec_id", "score")
