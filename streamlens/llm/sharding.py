"""Contiguous shards of nearly equal byte size, cut from a global running total.

The rows are put in order over many partitions. The total of each partition gives the bytes that come
before it, a running total within the partition gives those before each row, and the running total is cut
at equal targets. No task sees more than its own partition, whatever the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed, partitions


def shard_by_size(df: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to each row.

    Shards follow ``order`` and each takes the rows whose middle byte falls into its part of the total, so
    a shard misses its target by less than the largest row at either end. Null sizes count as 0. Rows that
    are equal in ``order`` (nulls come first) are put one after the other in any order. With fewer rows than shards some
    shards are empty; an empty table gives an empty result. Columns already named ``shard`` or ``slot`` are replaced.
    """
    kept = df.drop("shard", "slot")
    names = kept.columns
    # Equal keys, however many, spread over partitions by the row number. The checkpoint fixes the
    # partitions and numbers, which another run of the same task could deal out differently.
    spread = kept.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(partitions(df), F.col(order), "_row")
    placed = checkpointed(spread.withColumn("_part", F.spark_partition_id()).withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long")))

    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = totals.select(  # one row for each partition
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_all"),
    )
    own = Window.partitionBy("_part").orderBy(F.col(order), "_row")
    running = placed.withColumn("_until", F.sum("_size").over(own.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_nth", F.row_number().over(own))
    middle = F.col("_bytes_before") + F.col("_until") - F.col("_size") / 2
    cut = running.join(F.broadcast(before), "_part").select(
        *names,
        F.least(F.lit(shards - 1), F.floor(F.coalesce(middle / F.col("_all"), F.lit(0.0)) * shards)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_nth") - 1).alias("_at"),
    )
    first = cut.groupBy("shard").agg(F.min("_at").alias("_first"))  # one row for each shard
    return cut.join(F.broadcast(first), "shard").select(*names, "shard", (F.col("_at") - F.col("_first")).alias("slot"))
