"""Near copies by Jaccard similarity of word shingles, as a T-occurrence search over inverted lists.

A document with ``n`` shingles needs ``T = ceil(0.75 n)`` of them in common with a near copy, so its ``T - 1`` longest inverted
lists can be left aside (DivideSkip): the near copy must be on one of the short lists. These are merged to find candidates, and the long
lists are probed only for those.

1. Documents that share too few shingles with any other are dropped. At first only the shingles of smallest hash are compared:
   two documents with ``T`` common ones have a known number of them among these. Equal sets of shingles are one from
   here on, and for those left all shingles are compared.
2. Each short list names as its hub the document whose shingles are the most
   common ones, which among edited copies is the one nearest to the original. Every document is compared with the hubs of its lists.
3. Documents that aren't a near copy of the hub are searched for among all others that share the hub, in blocks of bounded size.
4. Links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components
from streamlens.llm.frames import checkpointed, partitions, texts_of
from streamlens.llm.packed import GATHERED, pack, schema, unpack
from streamlens.llm.words import mix, shingle_hashes, words

#: Words of a shingle; near copies share PERCENT of the union of their shingles.
SHINGLE, PERCENT = 5, 75
#: Shingles that the documents, and the searching ones, of one block hold together.
BLOCK = 1 << 18


def needed(n):
    """Shingles that any near copy has in common with a document of ``n``."""
    return -(-PERCENT * n // 100)


def _depth(n):
    """Common shingles to expect among the compared ones: the more, the more are compared, and the fewer documents pass."""
    return 1 + n // 10


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, A-Z as a-z."""
    for part in words(column):
        hashes, begin = shingle_hashes(part.hashes(lower=True), part.first, SHINGLE)
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
            yield np.unique(hashes[a:b])


def shared_counts(docs: DataFrame, key: str, text: str, whole: bool = False) -> DataFrame:
    """``id, n, mark, shared``: shingles of each document, a hash of their set, and how many of its compared shingles another
    document compares too. ``whole`` compares all shingles."""
    buckets = partitions(docs)
    names = ["hash", "doc", "counted", "own", "size", "mark", "met"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, sizes, marks, total = [], [], [], [], 0

        def sent() -> list[pa.RecordBatch]:
            own = np.concatenate(ids)
            hashes, doc = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
            # A shingle of several documents here counts for them at once, and is sent on only once.
            _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            several = count[which] > 1
            met = np.bincount(doc[several], minlength=len(own))
            first.sort()
            items = pack((hashes[first] % np.uint64(buckets)).astype(np.int64), {"hash": hashes[first], "doc": own[doc[first]], "counted": several[first].astype(np.uint8)})
            rows = pack(own % buckets, {"own": own, "size": np.array(sizes, np.int64), "mark": np.array(marks, np.uint64), "met": met.astype(np.int64)})
            return [
                pa.RecordBatch.from_arrays([*items.columns, *[pa.nulls(len(items), pa.binary())] * 4], ["bucket", *names]),
                pa.RecordBatch.from_arrays([rows.column(0), *[pa.nulls(len(rows), pa.binary())] * 3, *rows.columns[1:]], ["bucket", *names]),
            ]

        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            for found in shingle_sets(batch.column(1)):
                n = len(found)
                held.append(found if whole or not n else found[: n - needed(n) + _depth(n)])
                sizes.append(n)
                marks.append(mix(found).sum(dtype=np.uint64))
                total += len(held[-1])
            if total >= GATHERED:
                yield from sent()
                held, ids, sizes, marks, total = [], [], [], [], 0
        if held:
            yield from sent()

    def meet(table: pa.Table) -> pa.Table:
        hashes, doc, counted = (unpack(table, f, k) for f, k in zip(names, ("u8", "i8", "u1")))
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        found, times = np.unique(doc[(count[which] > 1) & (counted == 0)], return_counts=True)
        # Counts go on to the bucket of their document; only a document's own row has a size and a mark.
        own = [unpack(table, f, "i8") for f in names[3:]]
        counts = found, np.full(len(found), -1), np.zeros(len(found), np.int64), times.astype(np.int64)
        joined = dict(zip(names[3:], map(np.concatenate, zip(own, counts))))
        return pa.Table.from_batches([pack(joined["own"] % buckets, joined)])

    def total(table: pa.Table) -> pa.Table:
        own, size, mark, met = (unpack(table, f, "i8") for f in names[3:])
        ids, which = np.unique(own, return_inverse=True)
        sums, facts = np.zeros(len(ids), np.int64), np.zeros((2, len(ids)), np.int64)
        np.add.at(sums, which, met)
        facts[:, which[size >= 0]] = size[size >= 0], mark[size >= 0]
        return pa.table({"id": ids, "n": facts[0], "mark": facts[1], "shared": sums})

    read = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    met = read.mapInArrow(cut, schema(names)).groupBy("bucket").applyInArrow(meet, schema(names[3:]))
    return met.groupBy("bucket").applyInArrow(total, "id long, n long, mark long, shared long")


def _sets(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1)))
            ends = np.concatenate(([0], np.cumsum([len(f) for f in found])))
            items = pa.array(np.concatenate(found).view(np.int64)) if found else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], ["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles array<long>")


def _near(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= PERCENT * (a + b - common)


def search_block(documents: list[np.ndarray], queries: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs ``(query, document)`` of near copies, by DivideSkip over the inverted lists of the documents."""
    hashes = np.concatenate(documents)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    sizes, found = np.array([len(d) for d in documents]), []
    for q, query in enumerate(queries):
        least = needed(len(query))
        starts, ends = np.searchsorted(hashes, query, "left"), np.searchsorted(hashes, query, "right")
        length = ends - starts
        by_length = np.argsort(length, kind="stable")
        # The least - 1 longest lists at most stay out of the merge, and fewer if they are short anyway.
        short = int(max(len(query) - least + 1, np.searchsorted(length[by_length], max(1, len(documents) // 8), "right")))
        spans = [owner[starts[i] : ends[i]] for i in by_length[:short].tolist() if length[i]]
        if not spans:
            continue
        times = np.bincount(np.concatenate(spans), minlength=len(documents))
        long = np.sort(query[by_length[short:]])
        fits = (100 * np.minimum(sizes, len(query)) >= PERCENT * np.maximum(sizes, len(query))) & (times >= max(1, least - len(long)))
        for d in np.flatnonzero(fits).tolist():
            common = int(times[d])
            if len(long):
                at = np.minimum(np.searchsorted(documents[d], long), len(documents[d]) - 1)
                common += int((documents[d][at] == long).sum())
            if 100 * common >= PERCENT * (len(query) + len(documents[d]) - common):
                found.append((q, d))
    return found


def _search(left: pa.Table, right: pa.Table) -> pa.Table:
    """Near copies among the documents ``left`` of each searching document ``right``; a tree of links for each query suffices."""
    pairs = []
    if left.num_rows and right.num_rows:
        a, b = left.column("id").to_numpy(), right.column("asking_id").to_numpy()
        lists = [[x.values.to_numpy().view(np.uint64) for x in column] for column in (left.column("shingles"), right.column("asking_shingles"))]
        pairs = [(b[q], a[d]) for q, d in search_block(*lists) if a[d] != b[q]]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def hubs(sets: DataFrame) -> DataFrame:
    """``hub, id``: the hubs of the merged inverted lists that each document is on. Near copies have a hub in common."""
    lists = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("h"))
    common = lists.groupBy("h").agg(F.count("*").alias("length")).where("length > 1")
    listed = lists.join(common, "h").groupBy("id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("length", "h"))).alias("lists"), F.sum(F.ln("length")).alias("weight")
    )
    # Lists of one document alone are the shortest ones, and lead nowhere; the next shortest are merged.
    short = F.size("lists") - F.ceil(PERCENT * F.col("n") / 100) + 1
    rank = F.struct((F.col("weight") / F.col("n")).alias("common"), (-F.col("id")).alias("least"))
    merged = checkpointed(
        listed.withColumn("short", short.cast("int")).where("short > 0").select("id", rank.alias("rank"), F.explode(F.slice("lists", 1, F.col("short"))["h"]).alias("h"))
    )
    best = merged.groupBy("h").agg(F.max("rank").alias("best")).select("h", (-F.col("best.least")).alias("hub"))
    return merged.join(best, "h").select("hub", "id").distinct()


def near_copy_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all near copies among distinct ``id, shingles``."""
    hub = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub"))
    both = hubs(sets).where("hub <> id").join(sets, "id").join(hub, "hub")
    common = F.size(F.array_intersect("shingles", "of_hub"))
    n = F.size("shingles")
    compared = checkpointed(both.select("hub", "id", n.alias("n"), _near(common, n, F.size("of_hub")).alias("linked")))

    rest = F.sum(F.when(~F.col("linked"), F.col("n")))
    still = compared.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("parts"), F.ceil(rest / BLOCK).cast("int").alias("asks"), F.count("*").alias("others"))
    still = still.where("asks > 0 and others > 1").drop("others")
    around = compared.join(still, "hub")
    one_of = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    each_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    documents = around.select("hub", "id", one_of("parts").alias("part"), each_of("asks").alias("ask")).join(sets, "id")
    searching = around.where("not linked").select("hub", "id", one_of("asks").alias("ask"), each_of("parts").alias("part")).join(sets, "id")
    searching = searching.toDF(*(f"asking_{c}" for c in searching.columns))
    block = ["hub", "part", "ask"]
    found = documents.groupBy(*block).cogroup(searching.groupBy(*(f"asking_{c}" for c in block))).applyInArrow(_search, "a long, b long")
    return compared.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")).union(found)


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component`` for every document; near copies of near copies share a component, named by its smallest id.

    A text of fewer than ``SHINGLE`` words has its whole sequence as one shingle; one without words, or null, has none and is
    linked with nothing. Rows without an id are left out, and rows of one id count as one document with the text of any.
    """
    counts = checkpointed(shared_counts(docs, key, text))
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # A near copy of n shingles may have as few as PERCENT of them, and then as few in common among the compared ones.
    enough = 1 + F.floor(F.ceil(PERCENT * F.col("n") / 100) / 10)
    passed = counts.where((F.col("n") > 0) & (F.col("shared") >= enough)).select("id", "n", "mark")
    alike = passed.groupBy("n", "mark").agg(F.min("id").alias("first"))
    member = checkpointed(passed.join(alike, ["n", "mark"]).select("id", "first"))
    distinct = texts_of(named, member.where("id = first").select("id"))
    left = checkpointed(shared_counts(distinct, "id", "text", whole=True).where(F.col("shared") >= F.ceil(PERCENT * F.col("n") / 100)).select("id"))
    sets = checkpointed(_sets(texts_of(named, left)))
    joined = components(near_copy_links(sets))
    found = member.join(joined, F.col("first") == F.col("node"), "left").select("id", F.coalesce("component", "first").alias("component"))
    return counts.join(found, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
