"""Small helpers that several operators share."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The bit map that preselects texts has 2 ** MAP_BITS words of 64 bits, 8 MB whatever the number of texts.
MAP_BITS = 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which all executors share.

    A session of one machine without such a folder gets a temporary one; a cluster without one is an error, since its machines
    don't see each other's disks.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, where it outlives executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept as a table in the shared folder, which is smaller there than a checkpoint."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which its owner sizes to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bit_map(words: DataFrame) -> Broadcast:
    """A broadcast array of 2 ** MAP_BITS values of 64 bits from rows ``word, bits``; other words are 0."""
    found, table = words.toArrow(), np.zeros(1 << MAP_BITS, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.sparkSession.sparkContext.broadcast(table)


def may_be_among(ids: DataFrame, column: str = "id") -> Column:
    """Whether a row's ``column`` is an ``id`` of ``ids``; true for a few others too, as a bit map of fixed size over hashed ids decides."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(64 << MAP_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {64 << MAP_BITS}) & 63 as int))")
    shared = bit_map(ids.groupBy(F.shiftright(place("id"), 6).alias("word")).agg(F.bit_or(bit).alias("bits")))

    @F.pandas_udf("boolean")
    def may_be(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return may_be(place(column))


def may_be_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids``, and a few others."""
    return rows.where(may_be_among(ids))


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows ``id, text`` whose id is in ``ids``, one for each id.

    Most other texts are stopped before they are shuffled; the join decides.
    """
    return may_be_in(texts, ids).groupBy("id").agg(F.min("text").alias("text")).join(ids, "id", "left_semi")
