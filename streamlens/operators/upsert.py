"""Keyed merge of a batch of sensor temperatures into a table keyed by id.

The merge updates ids present in the batch, inserts new ones and never
deletes. Replaying a batch gives the same table, because each id's batch
value is a deterministic reduction of the batch (the value of its largest
order column).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_values(readings: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                  name: str = "temp") -> DataFrame:
    """Reduce a batch to one value per key: that of its largest ``order`` (null values left out).

    Reducing first means parallel writers never race on one key.
    """
    return (
        readings.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order)).alias(name))
    )


def merge_keyed(table: DataFrame, batch: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """The table after the merge: batch keys take the batch value, other rows stay as they were.

    Both sides hold one row per key, so the full outer join scales with the
    number of keys, not with the number of readings.
    """
    t = table.select(F.col(key).alias("__k"), F.col(value).alias("__old"), F.lit(True).alias("__in_table"))
    b = batch.select(F.col(key).alias("__k"), F.col(value).alias("__new"), F.lit(True).alias("__in_batch"))
    merged = t.join(b, on="__k", how="full_outer")
    return merged.select(
        F.col("__k").alias(key),
        F.when(F.col("__in_batch"), F.col("__new")).otherwise(F.col("__old")).alias(value),
    )


def change_report(table: DataFrame, batch: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """For each batch key: insert, update or unchanged, with old and new values (NaN equals NaN)."""
    t = table.select(F.col(key).alias("__k"), F.col(value).alias("old_temp"), F.lit(True).alias("__in_table"))
    b = batch.select(F.col(key).alias("__k"), F.col(value).alias("new_temp"))
    joined = b.join(t, on="__k", how="left")
    action = (
        F.when(F.col("__in_table").isNull(), F.lit("insert"))
        .when(F.col("old_temp").isNotNull() & (F.col("old_temp") == F.col("new_temp")), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.select(F.col("__k").alias(key), action.alias("action"), "old_temp", "new_temp")


def merge_statement(table: str, staging: str, key: str = "id", value: str = "temp", dialect: str = "ansi") -> str:
    """SQL that upserts ``staging`` (one row per key) into ``table``.

    ``ansi`` emits a standard MERGE; ``mysql`` emits INSERT ... ON DUPLICATE
    KEY UPDATE, which needs a unique key on ``key``.
    """
    if dialect == "mysql":
        return (
            f"INSERT INTO {table} ({key}, {value}) SELECT {key}, {value} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {value} = VALUES({value})"
        )
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
        f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})"
    )


def upsert_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    staging: str,
    execute: Callable[[str], None],
    properties: dict[str, str] | None = None,
    key: str = "id",
    value: str = "temp",
    dialect: str = "ansi",
) -> None:
    """Write a reduced batch to a staging table in parallel, then merge it with one statement.

    ``execute`` runs one SQL statement against the database (the caller owns
    the connection). The staging write overwrites, so a replayed batch
    rewrites the same staging rows and the merge leaves the table unchanged.
    """
    batch.select(key, value).write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    execute(merge_statement(table, staging, key, value, dialect))
