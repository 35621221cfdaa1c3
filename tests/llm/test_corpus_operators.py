"""Each operator against a plain version of what it computes, on small rows made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines
from streamlens.llm import toxicity
from streamlens.llm.bpe import WordBpe, encode_and_decode
from streamlens.llm.components import components
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_copies import near_copy_classes, search_block
from streamlens.llm.packed import unpack
from streamlens.llm.passages import RUN, _packed, _places, without_repeats, without_spans
from streamlens.llm.pivot_search import top_k
from streamlens.llm.quality import score_quality
from streamlens.llm.queries import word_vocabulary
from streamlens.llm.sharding import shard_by_size
from streamlens.llm.winnowing import GRAM, WINDOW, fingerprints, likeness

SCHEMA = "doc_id long, text string, source string, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Random words with exact and edited copies, shared passages, repeated words, and empty, null, tiny and long texts."""
    rng = random.Random(5)
    say = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randrange(900)) for _ in range(n)]
    passage, base = say(30), say(120)
    texts = [" ".join(say(rng.randrange(1, 90))) for _ in range(40)]
    texts += [" ".join(say(20) + passage + say(15)) for _ in range(8)]
    for k in range(12):
        edited = list(base)
        for at in rng.sample(range(len(base)), k % 6):
            edited[at] = "x" + str(k)
        texts.append(" ".join(edited))
    return texts + [texts[0], texts[0], None, "", " \n\t", "one", "One", "a b\x0bc", "same " * 70, "é 中\U0001f600 \x00b", " ".join(say(5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (80, None)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_near_copies(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in near_copy_classes(docs).collect()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_block_search_finds_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate((rng.permutation(base)[: 200 - 5 * k], rng.integers(0, 2**63, 4 * k).astype(np.uint64)))) for k in range(20)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    assert sorted(search_block(sets, sets)) == [(q, d) for q in range(20) for d in range(20) if near(sets[q], sets[d])]


def test_passages(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts(docs).items()):
        words, gone = WORD.findall(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    clashing = {c: F.lit("clash") for c in ("n_words", "_id", "_spans", "spans", "id", "row", "asks")}
    found = without_repeats(docs.withColumns(clashing))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()} == expected


def test_edges_are_sent_by_runs():
    to, edge = np.array([3, 3, 1, 3, 3, 3]), np.arange(6, dtype=np.uint64)
    doc, at = np.array([5, 5, 5, 5, 5, 9]), np.array([0, 1, 2, 3, 4, 5], np.int32)
    table = pa.Table.from_batches([_packed(to, edge, doc, at)])
    runs = [unpack(table, f, kind) for f, kind in RUN.items()]
    assert table["bucket"].to_pylist() == [1, 3] and [r.tolist() for r in runs] == [[5, 5, 5, 9], [2, 0, 3, 5], [1, 2, 2, 1]]
    assert [x.tolist() for x in _places(np.array([0, 2, 4, 5]), *runs)] == [[5, 5, 5, 9], [2, 1, 4, 5]]


def test_windows_around_one_phrase_stay_apart(spark):
    # Made up so that the upper halves of the two windows' hashes are equal.
    one = [224, 460, 110, 300, 870, 351, 563, 600, 853, 310, 810, 921, 105, 358, 962, 805, 161, 208, 640, 99]
    two = [370, 322, 308, 802, 540, 721, 829, 151, 853, 310, 810, 921, 105, 104, 787, 821, 398, 709, 59, 944]
    rows = [(i, " ".join(f"w{k}" for k in window)) for i, window in enumerate((one, two, two))]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 0, 2: 20}


def test_spans_count_only_with_the_words_of_their_source(spark):
    say = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    docs = spark.createDataFrame([(1, say(0, 60)), (2, say(20, 50) + " " + say(100, 130))], "doc_id long, text string")
    spans = spark.createDataFrame([(2, 0, 30, 1, 20), (2, 35, 55, 1, 5)], "doc_id long, first_word int, end_word int, source_id long, source_word int")
    assert {r["doc_id"]: r["kept_text"] for r in without_spans(docs, spans).collect()} == {1: say(0, 60), 2: say(100, 130)}


def test_shards(docs):
    rows = sorted(shard_by_size(docs.withColumn("shard", F.lit("clash")), "doc_id", "size", 5).select("doc_id", "shard", "slot", "text").collect())
    assert len(rows) == docs.count() and [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(5):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
        assert abs(sum(7 for r in rows if r.shard == s) - 7 * len(rows) / 5) <= 7
    assert shard_by_size(docs.limit(0), "doc_id", "size", 5).count() == 0


def test_mix(docs):
    rows = mix_sources(docs.withColumns({c: F.lit("clash") for c in ("_source", "rounds", "threshold", "target")})).collect()
    assert len(rows) == docs.count() and all(r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["copies"] <= 3 for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert mix_sources(docs.limit(0)).count() == 0


def test_tokens_equal_the_tokenizers_library(docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in encode_and_decode(docs, word_vocabulary()).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded_text"] == library.decode(ids, skip_special_tokens=False)
    odd = ["<|endoftext|>It's 12<|startoftext|>", "ΣΣ İ", "a\x1cb\x85c", "q" * 3000]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordBpe(word_vocabulary()).encode(odd)] == [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_encoder_keeps_only_words_that_come_again():
    bpe = WordBpe(word_vocabulary())
    once = [f"{a}{b} often" for a in "abcdefgh" for b in range(100)]
    first = [bpe.encode([text])[0] for text in once]
    assert "often" in bpe.known and len(bpe.ids) + len(bpe.known) < 100
    assert bpe.encode(once) == first


def test_fingerprints_find_shared_passages(spark):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = noise(GRAM + WINDOW - 1)
    rows = [(noise(300) + shared + noise(200), noise(70) + shared + noise(90)), ("tiny", "tiny"), (None, ""), ("x" * 500, "x" * 700)]
    marked = fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "one", "b": "two"})
    found = [tuple(r) for r in marked.select(likeness("one", "two"), F.size("one")).collect()]
    assert 0 < found[0][0] < 1 and [f[0] for f in found[1:]] == [1, 1, 1] and found[2][1] == 0


def test_half_edited_short_texts_share_fingerprints(spark):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    texts = [noise(n) for n in range(40, 201)]
    rows = [(t, t[: len(t) - len(t) // 2] + noise(len(t) // 2)) for t in texts]
    marked = fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "one", "b": "two"})
    assert marked.where(likeness("one", "two") == 0).count() == 0


def test_segments_are_the_recursive_maxima():
    def maxima(x, a, b):
        sums = [(sum(x[i:j]), -i, -j) for i in range(a, b) for j in range(i + 1, b + 1)]
        best = max(sums, default=(0, 0, 0))
        return [] if best[0] <= 0 else maxima(x, a, -best[1]) + [(-best[1], -best[2])] + maxima(x, -best[2], b)

    rng = np.random.default_rng(0)
    for _ in range(100):
        x = rng.normal(-0.2, 1, rng.integers(0, 20))
        assert [s[:2] for s in toxicity.segments(x)] == maxima(x.tolist(), 0, len(x))


def test_repeated_words_count_once_in_each_segment():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 25))
        word, score = rng.integers(0, 8, n), rng.normal(-0.2, 1, 8)
        before = np.array([max((j for j in range(i) if word[j] == word[i]), default=-1) for i in range(n)])
        new, again = score[word], np.minimum(score[word], -toxicity.COST)

        value = lambda i, j: sum(again[k] if before[k] >= i and new[k] > 0 else new[k] for k in range(i, j))
        found = toxicity.segments(np.stack((new, again, again, before, before)), 1e-9)
        parts = [(0, n, found)]
        while parts:
            a, b, inside = parts.pop()
            best = max((value(i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=0)
            if not inside:
                assert best <= 1e-9
                continue
            i, j, total = max(inside, key=lambda s: s[2])
            assert a <= i < j <= b and total == pytest.approx(best) == pytest.approx(value(i, j))
            parts += [(a, i, [s for s in inside if s[1] <= i]), (j, b, [s for s in inside if s[0] >= j])]
            assert len(parts[-1][2]) + len(parts[-2][2]) == len(inside) - 1


def test_toxic_passages_are_found_again(spark):
    rng = random.Random(8)
    plain = lambda n: [rng.choice("river stone cloud garden window paper".split()) + rng.choice("abcdef") for _ in range(n)]
    insults = ["grumbler", "nitwit", "oaf", "dunce", "lout", "clod"]  # made up for the test
    rows = [(i, " ".join(plain(30) + (insults if i % 4 == 0 else []) + plain(30))) for i in range(800)]
    scattered = [w for insult in insults for w in [insult, *plain(150)]]
    rows += [(800, " ".join(plain(40) + insults + plain(40) + insults + plain(40))), (801, " ".join(scattered + insults + plain(40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 800").collect()}
    found = {i: [r["text"][p["first_byte"] : p["end_byte"]] for p in r["toxic_passages"]] for i, r in scored.items()}
    assert found[800] == [" ".join(insults)] * 2 and found[801][-1] == " ".join(insults) and scored[801]["toxicity"] >= 0.5


def test_classifiers_tell_held_out_rows_apart(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        bad = i % 5 == 0
        words = [rng.choice("river stone cloud garden window paper".split()) + rng.choice("abcdef") for _ in range(60)]
        if bad:  # made-up insults
            words[20:24] = ["grumbler", "nitwit", "oaf", "grumbler"]
        rows.append((i, " ".join(words), "WIN $$$ " * 20 if i % 7 == 0 else " ".join(words), "s" if i % 7 == 0 else "t"))
        labels.append((i, int(bad), int(i % 7 != 0)))
    rows += [(900, None, None, None), (901, "", "", "t")]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, page string, source string"), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    learn = known.where("doc_id < 700")
    scored = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, learn)).collect()}
    assert len(scored) == 902 and all((scored[i]["toxicity"] >= 0.5) == (i % 5 == 0) for i in range(700, 900))
    assert any("nitwit" in scored[705]["text"][p["first_byte"] : p["end_byte"]] for p in scored[705]["toxic_passages"])
    quality = {r["id"]: r["quality"] for r in score_quality(docs, learn, [F.col("source")], text="page").collect()}
    assert len(quality) == 902 and all((quality[i] >= 0.5) == (i % 7 != 0) for i in range(700, 900))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) if i % 3 else np.full(6, 0.5)).tolist()) for i in range(200)]
    rows += [(200, None), (201, [float("nan")] * 6), (202, []), (203, [None] * 6)]
    vectors = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:200]}
    expected = []
    for q in range(0, 200, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 50 == 0, 10).collect())) == expected


def test_documents_emptied_of_lines_are_dropped(spark):
    text = "The first paragraph of a letter\n\n\nand the second one\r\n\r\n\t\nwith its end"
    rows = [(1, text, len(text)), (2, text, len(text)), (3, "\n\n", 2), (4, None, None)]
    rest = drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(r["doc_id"] for r in rest.collect()) == [1, 3, 4]
