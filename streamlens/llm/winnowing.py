"""Winnowing fingerprints: of every window of k-gram hashes the smallest is kept, with its position.

Two texts that share a passage of at least ``GRAM + WINDOW - 1`` bytes share a window, and so at least one hash.
That is short enough for texts of 40 bytes that have half of their text in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.llm.words import gram_hashes, text_pieces

#: Bytes of a k-gram, and k-grams of a window (a power of two).
GRAM, WINDOW = 12, 8
#: A value holds a hash in its upper bits and its distance from the piece's end in the lower ones, so that the
#: smallest value is the smallest hash, and the rightmost among equal ones.
PLACE_BITS = 31

FINGERPRINT = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.IntegerType())]))


def winnow(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes and byte positions of texts that lie one after the other, and where each text's begin.

    A text of fewer k-grams than a window is one window; one of fewer bytes than a k-gram is one k-gram.
    """
    sizes = np.diff(offsets)
    last = np.uint64((1 << PLACE_BITS) - 1)
    place = last - np.arange(len(data), dtype=np.uint64)
    least = (gram_hashes(data, GRAM) & ~last) | place[: max(0, len(data) - GRAM + 1)]
    grams, step = least, 1
    while step < WINDOW and len(least) > step:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    found, counts = [], np.zeros(len(sizes), np.int64)
    for i, (start, size) in enumerate(zip(offsets[:-1].tolist(), sizes.tolist())):
        if size >= GRAM + WINDOW - 1:
            kept = least[start : start + size - GRAM - WINDOW + 2]
            kept = kept[np.concatenate(([True], kept[1:] != kept[:-1]))]
        elif size >= GRAM:
            kept = grams[start : start + size - GRAM + 1].min(keepdims=True)
        elif size:
            kept = (gram_hashes(data[start : start + size], size) & ~last) | place[start : start + 1]
        else:
            continue
        counts[i] = len(kept)
        found.append(kept)
    begins = np.concatenate(([0], np.cumsum(counts)))
    kept = np.concatenate(found) if found else np.zeros(0, np.uint64)
    positions = (last - (kept & last)).astype(np.int64) - np.repeat(offsets[:-1], counts)
    return (kept >> np.uint64(PLACE_BITS)).astype(np.int64), positions.astype(np.int32), begins


def fingerprint_array(texts: pa.Array) -> pa.Array:
    parts = []
    for _, data, offsets in text_pieces(texts):
        hashes, positions, begins = winnow(data, offsets)
        pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(positions)], ["hash", "position"])
        parts.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pairs))
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int32())]))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` names the new column for each text column.

    A fingerprint lists ``hash`` (33 bits) and ``position`` (bytes from the start) in text order. Equal texts
    have equal fingerprints; null and empty texts have an empty one. Other columns stay, unless they bear a new name.
    """
    rest = [c for c in df.columns if c not in columns and c not in columns.values()]
    schema = T.StructType([*df.select(*rest).schema.fields, *(T.StructField(new, FINGERPRINT) for new in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Fingerprints take several times the room of their texts, so only few rows leave at a time.
            for row, _, offsets in text_pieces(batch.column(next(iter(columns)))):
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), *(fingerprint_array(part.column(c)) for c in columns)], [*rest, *columns.values()]
                )

    return df.select(*rest, *columns).mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two fingerprints that both hold; 1 for two empty ones."""
    one, other = F.col(a)["hash"], F.col(b)["hash"]
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def as_text(fingerprint: str) -> Column:
    """The hashes of a fingerprint in text order, 9 hexadecimal digits each."""
    return F.array_join(F.transform(F.col(fingerprint)["hash"], lambda h: F.lpad(F.hex(h), 9, "0")), "")
