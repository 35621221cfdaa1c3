"""Values of one table attached to the rows of another, also where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import Running, running_aggregates

# Tasks that the rows of one key are dealt to.
WAYS = 16


def with_values_of_key(rows: DataFrame, values: DataFrame, keys: Sequence[str], deal_by: Sequence[str], ways: int = WAYS) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per key; rows without a match are left out.

    A key's rows are dealt out by their ``deal_by`` columns to ``ways`` tasks, each of which gets a copy of its values.
    """
    dealt = rows.withColumn("__way", F.pmod(F.xxhash64(*deal_by), F.lit(ways)))
    copies = values.withColumn("__way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [*keys, "__way"]).drop("__way")


def latest_before(rows: DataFrame, lookup: DataFrame, key: str, time: str, tie: str, split_source: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``latest``: the row of ``lookup`` with the same key and the largest ``time`` up to the row's own.

    Of several at that time the one with the largest ``tie`` counts; without any, ``latest`` is null. Both tables are put into one
    order by time and the last lookup row is carried forward, so that a key of any size is cut into ranges of time.
    ``lookup`` has no null times, and each ``tie`` once.
    """
    fields = [c for c in lookup.columns if c != key]
    found = lookup.select(key, F.col(time).alias("__time"), F.col(tie).alias("__tie"), F.struct(*fields).alias("__found"))
    # At one time the rows come after all lookup rows.
    asking = rows.select(F.col(key), F.col(time).alias("__time"), F.lit(None).cast(lookup.schema[tie].dataType).alias("__tie"), F.struct(*rows.columns).alias("__row"))
    both = found.withColumn("__asks", F.lit(0)).unionByName(asking.withColumn("__asks", F.lit(1)), allowMissingColumns=True)
    carried = running_aggregates(
        both, [key], ["__time", "__asks", "__tie"], [Running("latest", "latest", "__found")], split_source=split_source
    )
    return carried.where("__asks = 1").select("__row.*", "latest")
