"""Removal of long passages that occur earlier in the corpus.

The runs of ``SPAN`` words are the edges of a De Bruijn graph. An edge goes to the bucket of its smallest inner word group, so
that neighbouring edges mostly meet in one bucket, and there the first occurrence of each edge, by document and position, is its source.
Neighbouring edges of a document whose sources are neighbours too form a path without branches and become one span with
the coordinates of its source; spans of one document from several buckets meet in a join with its text. Edges are compared by
hash, so a span only counts once its words are found at those coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.llm.frames import checkpointed, may_be_among, may_be_in, partitions, unused
from streamlens.llm.packed import pack, schema, unpack
from streamlens.llm.words import mix, run_hashes, words

#: Words of an edge, and of the groups whose smallest hash names its bucket: SPAN - GROUP + 1 is a power of two.
SPAN, GROUP = 20, 5

#: Edges that a task sorts and sends at a time; it holds several copies of them.
GATHERED = 1 << 19

#: What is sent of edges: the hash of each, which tells it apart, also from others around the same frequent phrase, and for each run
#: of edges that follow each other in a document the document, the first word and the number of edges.
RUN = {"doc": "i8", "at": "i4", "length": "i4"}
EDGE = {"edge": "u8", **RUN}
REPEAT = ["doc", "at", "source", "source_at"]
SPANS = "doc_id long, first_word int, end_word int, source_id long, source_word int"


def _edges(column: pa.Array, ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Smallest group hash, own hash, document and first word of each edge."""
    for part in words(column):
        hashes = part.hashes()
        if len(hashes) < SPAN:
            continue
        least, step = run_hashes(hashes, GROUP), 1
        while step < SPAN - GROUP + 1:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least, whole = (least >> np.uint64(32)).astype(np.uint32), run_hashes(hashes, SPAN)
        text = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
        at = np.flatnonzero(text[: len(text) - SPAN + 1] == text[SPAN - 1 :])
        yield least[at], whole[at], ids[part.row + text[at]], (at - part.first[text[at]]).astype(np.int32)


def _sources(edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of edges by hash, document and position, and for each in that order the place of its first occurrence."""
    edge, doc, at = edges
    order = np.lexsort((at, doc, edge))
    new = np.ones(len(order), bool)
    new[1:] = edge[order][1:] != edge[order][:-1]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _repeats(edges: list[np.ndarray], order: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Document, word, source document and source word of each edge that isn't a first occurrence."""
    later = source != np.arange(len(order))
    own, first = order[later], order[source[later]]
    _, doc, at = edges
    return [doc[own], at[own].astype(np.int64), doc[first], at[first].astype(np.int64)]


def _paths(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> pa.Table:
    """Join repeated edges that follow each other, in the document and in the source, into spans of words."""
    order = np.lexsort((at, doc))
    doc, at, source, source_at = doc[order], at[order], source[order], source_at[order]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(at) != 1) | (np.diff(source) != 0) | (np.diff(source_at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    columns = [doc[first], at[first].astype(np.int32), (at[last] + SPAN).astype(np.int32), source[first], source_at[first].astype(np.int32)]
    return pa.table(dict(zip(("doc_id", "first_word", "end_word", "source_id", "source_word"), columns)))


def _packed(to: np.ndarray, edge: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Edges by bucket, and beside them the runs that they form there."""
    new = np.ones(len(to), bool)
    new[1:] = (np.diff(to) != 0) | (np.diff(doc) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(to))).astype(np.int32)
    packed, runs = pack(to, {"edge": edge}), pack(to[first], dict(zip(RUN, (doc[first], at[first], length))))
    return pa.RecordBatch.from_arrays([*packed.columns, *runs.columns[1:]], ["bucket", *EDGE])


def _places(edges: np.ndarray, doc: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first word of some edges, given by their numbers, from the runs of all."""
    ends = np.cumsum(length, dtype=np.int64)
    run = np.searchsorted(ends, edges, "right")
    return doc[run], (at[run] + edges - (ends - length)[run]).astype(np.int32)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of at least ``SPAN`` words that occur earlier, in a smaller document or further up in the same one.

    Spans of one document may overlap. Null and short texts have none. An edge that a task meets often is sent on once, so that a
    passage of a third of all documents doesn't pile up in its bucket.
    """
    buckets = 4 * partitions(docs)  # a task holds one bucket at a time

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> list[pa.RecordBatch]:
            groups, *edges = [np.concatenate(x) for x in zip(*held)]
            order, source = _sources(edges)
            repeats = _repeats(edges, order, source)
            first = np.sort(order[source == np.arange(len(order))])
            # The smallest of several hashes has few high bits, so they are spread anew.
            to = (mix(groups.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            packed = _packed(to[first], *(e[first] for e in edges))
            # Repeats found here need no bucket of their own: they ride with any.
            ride = pack(repeats[0] % buckets, dict(zip(REPEAT, repeats)))
            return [
                pa.RecordBatch.from_arrays([*packed.columns, *[pa.nulls(len(packed), pa.binary())] * len(REPEAT)], names),
                pa.RecordBatch.from_arrays([ride.column(0), *[pa.nulls(len(ride), pa.binary())] * len(EDGE), *ride.columns[1:]], names),
            ]

        for batch in batches:
            ids = batch.column(0).cast(pa.int64()).fill_null(-(2**63)).to_numpy()
            for edges in _edges(batch.column(1), ids):
                held.append(edges)
                size += len(edges[0])
                if size >= GATHERED:
                    yield from sent()
                    held, size = [], 0
        if size:
            yield from sent()

    names = ["bucket", *EDGE, *(f"repeat_{r}" for r in REPEAT)]

    def meet(table: pa.Table) -> pa.Table:
        edge = unpack(table, "edge", "u8")
        # Most edges occur once; only the others are taken up whole.
        order = np.argsort(edge)
        same = np.diff(edge[order]) == 0
        several = np.zeros(len(edge), bool)
        several[order[1:][same]] = several[order[:-1][same]] = True
        del order, same
        edges = [edge[several], *_places(np.flatnonzero(several), *(unpack(table, f, kind) for f, kind in RUN.items()))]
        del edge, several
        repeats = _repeats(edges, *_sources(edges))
        return _paths(*(np.concatenate((unpack(table, f"repeat_{r}", "i8"), x)) for r, x in zip(REPEAT, repeats)))

    return docs.select(key, text).mapInArrow(cut, schema(names[1:])).groupBy("bucket").applyInArrow(meet, SPANS)


def _digest(own: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(own)).digest()


def _sourced(spans: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``spans`` of each document with spans: their words, and a digest of the words at their sources."""
    length = F.col("end_word") - F.col("first_word")
    asked = checkpointed(spans.groupBy(F.col("source_id").alias("id")).agg(F.collect_set(F.struct("source_word", length.alias("length"))).alias("places")))
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for id, text, places in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("places")):
                own = (text.as_py() or b"").split()
                for place in places.as_py():
                    at, length = place["source_word"], place["length"]
                    found.append((id, at, length, _digest(own[at : at + length])))
            if found:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], ["source_id", "source_word", "length", "digest"])

    digests = may_be_in(texts, asked).join(asked, "id").mapInArrow(read, "source_id long, source_word int, length int, digest binary")
    sourced = spans.withColumn("length", length).join(digests.distinct(), ["source_id", "source_word", "length"])
    return sourced.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("first_word", "end_word", "digest")).alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Like ``without_repeats``, for given spans; those whose words aren't the words at their source stay."""
    kept = docs.drop("kept_text", "n_words", "n_removed")
    found = checkpointed(_sourced(spans, docs, key, text))
    # Texts without spans stay where they are; only the others are shuffled to theirs.
    row = kept.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"), F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"))
    marked, own_spans = row.withColumn("asks", may_be_among(found)), unused(kept, "spans")
    joined = marked.where("asks").join(found, "id", "left").select("row", "spans")
    alone = marked.where(~F.col("asks")).select("row", F.lit(None).cast(found.schema["spans"].dataType).alias("spans"))
    joined = joined.union(alone).select("row.*", F.col("spans").alias(own_spans))
    new = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            spans = batch.column(own_spans)
            for part in words(batch.column(text)):
                for i, (a, b) in enumerate(zip(part.first[:-1].tolist(), part.first[1:].tolist())):
                    stay = np.ones(b - a, bool)
                    # bytes.split() parts words at the same six bytes.
                    own = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().split()
                    for span in spans[part.row + i].as_py() or ():
                        first, end = span["first_word"], span["end_word"]
                        if _digest(own[first:end]) == span["digest"]:
                            stay[first:end] = False
                    texts.append(b" ".join(own if stay.all() else [own[j] for j in np.flatnonzero(stay)]))
                    sizes.append(b - a)
                    removed.append(b - a - int(stay.sum()))
            rest = batch.drop_columns([own_spans])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(removed)], [*rest.schema.names, "kept_text", "n_words", "n_removed"])

    return joined.mapInArrow(run, T.StructType([*kept.schema.fields, *new]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with ``kept_text``, its words outside repeated spans joined by single spaces, ``n_words`` and ``n_removed``.

    Null texts have no words. Rows of one id count as one document in order of position. Columns that bear the new names
    are replaced.
    """
    return without_spans(docs, checkpointed(repeated_spans(docs, key, text)), key, text)
