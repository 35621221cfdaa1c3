"""Quality classifier by co-training: a text view and a page-metadata view teach each other.

The text view sees pairs of adjacent bytes, which tell prose from shouting, tables and symbol noise in any language. The metadata
view sees a document's source, language and size class. Each view is a naive Bayes model. In each round every document without a
label gets one for the text view if the metadata view is confident about it, and the other way round, and both
learn anew from all documents that have one. At the end a logistic curve over both views gives the chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.llm.labels import MOST_LABELS, labelled_sample, logistic, look_up, probability
from streamlens.llm.words import text_pieces

#: Byte pairs, then slots that metadata values share by hash.
PAIRS, VALUES = 1 << 16, 1 << 12
#: A view teaches the other one above this chance, or below one minus it.
CONFIDENT = 0.95
#: One labelled row in so many is kept from learning, for calibration.
CALIBRATE = 4


@dataclass
class Views:
    pairs: np.ndarray  #: log-odds of good quality by byte pair
    values: np.ndarray  #: the same by metadata value
    by_text: np.ndarray  #: logistic weights of the text view alone,
    by_metadata: np.ndarray  #: the metadata view alone,
    by_both: np.ndarray  #: and both together


def _evidence(batch: pa.RecordBatch, pairs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mean log-odds of a text's byte pairs, and summed log-odds of its metadata, for each row (id, text, metadata slots...)."""
    out = np.zeros((batch.num_rows, 2))
    for row, data, offsets in text_pieces(batch.column(1)):
        if len(data) > 1:
            sums = np.concatenate(([0.0], np.cumsum(pairs[data[:-1].astype(np.int64) * 256 + data[1:]])))
            # A text of less than two bytes has no pair; at the end of the data it has no place among the sums either.
            starts = np.minimum(offsets[:-1], len(data) - 1)
            ends = np.maximum(offsets[1:] - 1, starts)
            out[row : row + len(ends), 0] = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)
    for column in batch.columns[2:]:
        out[:, 1] += values[column.to_numpy()]
    return out * [10, 1]


def _prepared(docs: DataFrame, key: str, text: str, metadata: Sequence[Column]) -> DataFrame:
    slots = [F.pmod(F.xxhash64(F.lit(i), m), F.lit(VALUES)).cast("int").alias(f"m{i}") for i, m in enumerate(metadata)]
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), *slots)


def _learned(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, views: Views | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of both views from all documents with a label or, after the first round, a confident teacher."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, None if views is None else astuple(views)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, fields = shared.value
        counts = np.zeros((2, PAIRS + VALUES), np.int64)
        for batch in batches:
            keys = batch.column(0).fill_null(-1).to_numpy()
            known = look_up(ids, labels, keys)
            held = look_up(ids, np.arange(len(ids)), keys) % CALIBRATE == 0
            for_text, for_metadata = np.where(held & (known >= 0), -1, known), np.where(held & (known >= 0), -1, known)
            if fields is not None:
                views = Views(*fields)
                seen = _evidence(batch, views.pairs, views.values)
                for taught, of, weights in ((for_text, 1, views.by_metadata), (for_metadata, 0, views.by_text)):
                    chance = probability(seen[:, of : of + 1], weights)
                    taught[(known < 0) & (chance >= CONFIDENT)] = 1
                    taught[(known < 0) & (chance <= 1 - CONFIDENT)] = 0
            for row, data, offsets in text_pieces(batch.column(1)):
                of = np.repeat(for_text[row : row + len(offsets) - 1], np.diff(offsets))[:-1]
                pairs = data[:-1].astype(np.int64) * 256 + data[1:]
                for y in (0, 1):
                    counts[y, :PAIRS] += np.bincount(pairs[of == y], minlength=PAIRS)
            for column in batch.columns[2:]:
                for y in (0, 1):
                    counts[y, PAIRS:] += np.bincount(column.to_numpy()[for_metadata == y], minlength=VALUES)
        used = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["slot", "bad", "good"])

    table = rows.mapInArrow(run, "slot long, bad long, good long").groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts = np.zeros((2, PAIRS + VALUES))
    counts[:, table["slot"].to_numpy(np.int64)] = table[["bad", "good"]].to_numpy(float).T
    odds = []
    for part in (counts[:, :PAIRS], counts[:, PAIRS:]):
        share = (part + 1) / (part.sum(1, keepdims=True) + part.shape[1])
        odds.append(np.where(part.sum(0) > 0, np.log(share[1] / share[0]), 0.0))
    return odds[0], odds[1]


def _scored(rows: DataFrame, views: Views, only: np.ndarray | None = None) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((astuple(views), only))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, only = shared.value
        views = Views(*fields)
        for batch in batches:
            if only is not None:
                batch = batch.filter(pa.array(look_up(only, np.ones(len(only), int), batch.column(0).fill_null(-1).to_numpy()) == 1))
            seen = _evidence(batch, views.pairs, views.values)
            both = probability(seen, views.by_both)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (seen[:, 0].copy(), seen[:, 1].copy(), both))], ["id", "text_view", "metadata_view", "quality"])

    return rows.mapInArrow(run, T._parse_datatype_string("id long, text_view double, metadata_view double, quality double"))


def score_quality(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[Column], rounds: int = 2, key: str = "doc_id", text: str = "text", label: str = "quality", most_labels: int = MOST_LABELS
) -> DataFrame:
    """``id, text_view, metadata_view, quality`` for each document: the log-odds of either view, and the chance of label 1.

    At most ``most_labels`` labelled rows are used, every document is a candidate for pseudo-labels, and all are scored. Null and
    empty texts have a neutral text view; a null metadata value is a value of its own; repeated rows score alike. Without
    labels every document scores 0.5.
    """
    rows = _prepared(docs, key, text, metadata)
    ids, y = labelled_sample(labels, key, label, most_labels)
    held = ids[::CALIBRATE]
    views = None
    for _ in range(rounds + 1):
        views = Views(*_learned(rows, ids, y, views), np.zeros(2), np.zeros(2), np.zeros(3))
        seen = _scored(rows, views, held).toPandas()  # part of the bounded sample
        found, x = look_up(ids, y, seen["id"].to_numpy(np.int64)), seen[["text_view", "metadata_view"]].to_numpy(float)
        if len(found):
            views.by_text, views.by_metadata, views.by_both = logistic(x[:, :1], found), logistic(x[:, 1:], found), logistic(x, found)
    return _scored(rows, views)
