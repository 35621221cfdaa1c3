"""How the filters of a corpus interact: what each one removes alone, and what is left for it after others.

A filter's failing documents form a sorted list. Documents are ordered by part and id and cut into ranges, so that a part of any size
spreads over many tasks. Within a range, lists are merged into the union of the filters applied before, and the members
of that union are looked up and taken out of the next filter's list. Only the sizes of what remains leave the range, and they add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import checkpointed

NO_ID = -(2**63)


def union(lists: Sequence[np.ndarray]) -> np.ndarray:
    """Members of any of several sorted lists. The stable sort merges their runs by galloping."""
    merged = np.sort(np.concatenate([np.zeros(0, np.int64), *lists]), kind="stable")
    return merged[np.append(True, merged[1:] != merged[:-1])[: len(merged)]]


def difference(members: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Members of a sorted list that another one lacks, by binary search."""
    if not len(gone):
        return members
    at = np.minimum(np.searchsorted(gone, members), len(gone) - 1)
    return members[gone[at] != members]


def with_repeats(docs: DataFrame, digest: str, name: str, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``name``: whether a row of a smaller ``key`` has the same ``digest``.

    The first holders are found by an aggregate that tasks prepare, and looked up by their key, so that a text held by a
    third of all rows meets in no task. A null key is the smallest.
    """
    own = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    firsts = docs.groupBy(F.col(digest).alias("_digest")).agg(F.min(own).alias("_first"))
    found = docs.join(firsts, (own == F.col("_first")) & F.col(digest).eqNullSafe(F.col("_digest")), "left")
    return found.withColumn(name, F.col("_first").isNull()).drop("_digest", "_first")


def filter_sizes(docs: DataFrame, filters: Sequence[str], marks: Sequence[str] = (), part: str = "source", key: str = "doc_id") -> DataFrame:
    """For each part, filter and set of filters applied before it, the documents that it still removes.

    ``filters`` and ``marks`` name boolean columns: failing a filter, and belonging to a group whose losses count. Null means
    false. Rows of one part and id are one document, which fails what any of them fails. Returns ``part, filter, before``
    (the sum of ``2 ** i`` over the filters ``i`` applied earlier), ``documents, failing, gone`` (removed earlier by any
    filter), ``removed`` and for each mark ``<mark>_lost``, the marked ones among those removed.
    """
    names = [*filters, *marks]
    bits = sum((F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(names)), F.lit(0))
    flagged = docs.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(key).cast("long").alias("id")).agg(F.bit_or(bits).alias("bits"))
    kept = checkpointed(flagged)
    sizes = ["documents", "failing", "gone", "removed", *(f"{m}_lost" for m in marks)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            of, bits = parts.indices.to_numpy(), batch.column("bits").to_numpy()
            number = len(parts.dictionary)
            per_part = lambda places: np.bincount(of[places], minlength=number)
            # Places within the range stand for ids: they have the same order, whatever the part.
            failing = [np.flatnonzero(bits >> i & 1) for i in range(len(filters))]
            documents, found = np.bincount(of, minlength=number), []
            for before in range(1 << len(filters)):
                gone = union([f for i, f in enumerate(failing) if before >> i & 1])
                for i in range(len(filters)):
                    if not before >> i & 1:
                        removed = difference(failing[i], gone)
                        lost = [per_part(removed[bits[removed] >> (len(filters) + m) & 1 == 1]) for m in range(len(marks))]
                        found.append((i, before, [documents, per_part(failing[i]), per_part(gone), per_part(removed), *lost]))
            columns = [
                pa.concat_arrays([parts.dictionary] * len(found)),
                pa.array(np.repeat([i for i, _, _ in found], number), pa.int32()),
                pa.array(np.repeat([before for _, before, _ in found], number), pa.int32()),
                *(pa.array(np.concatenate([values[c] for _, _, values in found]), pa.int64()) for c in range(len(sizes))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "filter", "before", *sizes])

    ranges = kept.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    counted = ranges.mapInArrow(count, ", ".join(["part string, filter int, before int", *(f"{s} long" for s in sizes)]))
    return counted.groupBy("part", "filter", "before").agg(*(F.sum(s).alias(s) for s in sizes))


def along_orders(sizes: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Follow every order of the filters step by step, from the result of ``filter_sizes``.

    Returns ``part, filter_order`` (the names in a row), ``step`` from 1, ``filter, documents, kept`` (after the step),
    ``removed, redundant`` (failing, but removed earlier), ``unique_fails`` (failing no other filter), ``shapley`` (removed by
    the filter, summed over all orders) and the lost marks. Orders grow with the factorial of the number of filters.
    """
    n = len(filters)
    steps = [
        ("".join(filters[i] for i in order), step + 1, i, sum(1 << j for j in order[:step]), filters[i])
        for order in permutations(range(n))
        for step, i in enumerate(order)
    ]
    orders = sizes.sparkSession.createDataFrame(steps, "filter_order string, step int, _filter int, _before int, name string")
    every = Window.partitionBy("part", "filter")
    earlier = F.bit_count("before")
    # Orders in which exactly the filters of ``before`` come earlier.
    weight = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), earlier + 1)
    summed = sizes.withColumns(
        {"unique_fails": F.max(F.when(earlier == n - 1, F.col("removed"))).over(every), "shapley": F.sum(weight * F.col("removed")).over(every)}
    )
    followed = summed.join(F.broadcast(orders), (F.col("filter") == F.col("_filter")) & (F.col("before") == F.col("_before")))
    lost = [c for c in sizes.columns if c.endswith("_lost")]
    return followed.select(
        "part",
        "filter_order",
        "step",
        F.col("name").alias("filter"),
        "documents",
        (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "shapley",
        *lost,
    )
