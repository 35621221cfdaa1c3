"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """Two steps that keep all components and shorten their paths: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. ``links`` has ``a > b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
    larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    joined = larger.join(smallest, F.col("a") == F.col("n"))
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("n", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Rounds go on until the links no longer change; their number grows with the logarithm of the longest path. Links of a node to
    itself, null ends and repeated links count for nothing.
    """
    now = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == mark or not seen[0]:
            break
        mark, now = seen, checkpointed(_stars(now))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
