"""Mixing document sources to target weights with nested hash-threshold histograms.

Every document has a fixed hash. A source that needs a part of its documents takes those whose hash lies
under a threshold. The threshold comes from a histogram of words by hash bucket: the bucket in which the
running total passes the budget is cut into finer buckets, and only that one, until it is tiny. Nothing is
sorted, and a run on the same documents takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed, unused

WORD = r"[^\x20\x09-\x0D]+"
#: Each level cuts a bucket into 2 ** BITS; LEVELS of them leave about one document in a bucket of 10 ** 12.
BITS, LEVELS = 10, 4
#: Up to this number of sources their budgets are sent to all tasks; beyond it they are joined by shuffling.
FEW_SOURCES = 20_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(key: Column, text: Column) -> Column:
    """The leading bits of a document's hash, as many as all levels use."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the total size among sources by weight.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, take the weights in
    turn. A source gets at most ``most`` times its size; what it can't take goes to the others by weight. Sources
    are full in the order of ``cap / weight``, so the shared rate follows from running totals in that order.
    """
    ranked = sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_n") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("_weight", weight).withColumn("_cap", most * F.col("source_size").cast("double"))
    filled = Window.orderBy(F.col("_cap") / F.col("_weight"), "_n").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone)
    rate = (total - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))) / (
        F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))
    )
    rated = capped.withColumn("_rate", rate)
    # The first source that its rate doesn't fill sets the rate of all that aren't full.
    open_rate = F.min(F.when(F.col("_rate") * F.col("_weight") <= F.col("_cap"), F.struct((F.col("_cap") / F.col("_weight")).alias("at"), "_n", "_rate"))).over(everyone)
    return rated.withColumn("_open", open_rate["_rate"]).select(
        "source", "source_size", F.least("_cap", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap"))).alias("target")
    )


def _sent(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= FEW_SOURCES else small


def source_thresholds(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, key: str = "doc_id") -> DataFrame:
    """One row for each source: ``source, source_size, target``, how often the mix takes every document of
    it (``rounds``), and the hash threshold under which it takes one more copy."""
    slim = checkpointed(docs.select("source", word_count(F.col("text")).alias("size"), document_hash(F.col(key), F.col("text")).alias("hash")))
    budgets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int")
    found = checkpointed(
        budgets.withColumn("rounds", rounds)
        .withColumn("_left", F.greatest(F.lit(0.0), F.col("target") - F.col("rounds") * F.col("source_size")))
        .withColumn("threshold", F.lit(0).cast("long"))
    )
    count = found.count()
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("hash", BITS * (LEVELS - level))
        at = found.select(F.col("source").alias("_source"), F.col("threshold").alias("_at"), "_left")
        inside = slim.withColumn("_bucket", bucket).join(
            _sent(at, count), F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_bucket", BITS) == F.col("_at"))
        )
        sums = inside.groupBy("_source", "_left", "_bucket").agg(F.sum("size").alias("_size"))  # 2 ** BITS rows a source at most
        until = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket"))
        passed = sums.withColumn("_until", until).where(F.col("_until") > F.col("_left"))
        edge = passed.groupBy("_source").agg(F.min(F.struct("_bucket", (F.col("_left") - F.col("_until") + F.col("_size")).alias("left"), "_size")).alias("_edge"))
        # Without an edge all that is left of the bucket fits, and the threshold is its end.
        after = F.shiftleft(F.col("threshold") + 1, BITS)
        step = found.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left")
        if level < LEVELS:
            # A bucket past the end is empty, and stays so at all further levels.
            at_edge = F.coalesce(F.col("_edge._bucket"), after)
        else:
            # The last bucket is taken whole if that comes nearer to the target.
            at_edge = F.coalesce(F.col("_edge._bucket") + (F.col("_edge.left") * 2 >= F.col("_edge._size")).cast("int"), after)
        found = checkpointed(step.select("source", "source_size", "target", "rounds", F.coalesce("_edge.left", F.lit(0.0)).alias("_left"), at_edge.alias("threshold")))
    return found.drop("_left")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, key: str = "doc_id") -> DataFrame:
    """Add to each document its ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``:
    how often the mix takes it (0 to ``most``).

    The sources together get as many words as all documents have. Null texts have size 0, null sources
    are one source, and rows that are equal in ``key`` and text are taken alike. Columns that already bear the
    new names are replaced.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    found = source_thresholds(docs, weights, most, key)
    # Columns of the join bear names that the documents don't have.
    source, rounds, threshold = (unused(kept, c) for c in ("_source", "rounds", "threshold"))
    limits = found.select(F.col("source").alias(source), "source_size", "target", F.col("rounds").alias(rounds), F.col("threshold").alias(threshold))
    joined = kept.join(_sent(limits, found.count()), F.col("source").eqNullSafe(F.col(source)))
    taken = F.col(rounds) + (document_hash(F.col(key), F.col("text")) < F.col(threshold)).cast("int")
    return joined.select(*kept.columns, word_count(F.col("text")).alias("size"), "source_size", "target", F.least(F.lit(most), taken).alias("copies"))
