"""A keyed table maintained from micro-batches, with idempotent commits.

Each micro-batch writes the rows of the keys that it touches to a folder of its own, ``path/version=<batch_id>``; every
FULL-th version holds the whole table, so that a reader needs few of them. The current row of a key is the one of the highest
version. Only versions whose write finished count. A micro-batch replayed after its version was committed writes nothing, and one
replayed after an interrupted write replaces only that batch's own unfinished folder, so the table ends up the same either way.

This serves the upsert sinks (latest value per key, running totals) when no
transactional table format or database is at hand; with a database, use
``streamlens.operators.upsert.upsert_jdbc`` from ``foreachBatch`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
FULL = 16


def committed(spark: SparkSession, path: str) -> list[int]:
    """The versions under ``path`` whose write finished, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{VERSION}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def read_version(spark: SparkSession, path: str, keys: Sequence[str], below: int | None = None) -> DataFrame | None:
    """The table as its last committed version (below ``below`` when given) left it, or None before the first one."""
    versions = [v for v in committed(spark, path) if below is None or v < below]
    if not versions:
        return None
    start = max((v for v in versions if v % FULL == 0), default=versions[0])
    folders = [f"{path.rstrip('/')}/{VERSION}={v}" for v in versions if v >= start]
    rows = spark.read.option("basePath", path).parquet(*folders)
    if len(folders) == 1:
        return rows.drop(VERSION)
    return newest(rows, keys, F.col(VERSION)).drop(VERSION)


def newest(rows: DataFrame, keys: Sequence[str], priority: Column) -> DataFrame:
    """One row per key: the one with the highest ``priority``. Aggregated map-side."""
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), priority).alias("__b"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__b.{c}").alias(c) for c in rows.columns])


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_batch_output(df: DataFrame, folder: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> None:
    """Write one micro-batch's output to its own ``folder`` exactly once.

    A committed folder is left as it is; otherwise the folder can only hold
    an interrupted attempt of this same batch, which the write replaces.
    """
    if is_committed(df.sparkSession, folder):
        return
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)


def commit(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: Sequence[str],
    priority: Column | str | None = None,
    initial: DataFrame | None = None,
) -> None:
    """Merge ``batch``, one row per key, into the table at ``path`` as version ``batch_id`` (idempotent).

    Of a key's old and new row the one with the higher ``priority`` stays; without one, the new row. ``initial`` is the table
    before the first version.
    """
    spark = batch.sparkSession
    target = f"{path.rstrip('/')}/{VERSION}={batch_id}"
    if is_committed(spark, target):
        return
    base = read_version(spark, path, keys, below=batch_id)
    if base is None:
        base = initial
    elif batch_id % FULL:
        base = None if priority is None else base.join(batch.select(*keys), list(keys), "left_semi")
    if base is not None:
        both = base.select(*batch.columns).withColumn("__new", F.lit(0)).unionByName(batch.withColumn("__new", F.lit(1)))
        p = F.col(priority or "__new") if priority is None or isinstance(priority, str) else priority
        batch = newest(both, keys, p).drop("__new")
    write_batch_output(batch, target)
