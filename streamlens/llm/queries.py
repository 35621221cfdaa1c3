"""The operators of this package applied to a folder of tables, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import toxicity
from streamlens.llm.bit_codes import nearest
from streamlens.llm.bpe import encode_and_decode
from streamlens.llm.fill_in_middle import fill_in_middle, restore
from streamlens.llm.filter_audit import along_orders, filter_sizes, with_repeats
from streamlens.llm.frames import checkpointed, read
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_copies import near_copy_classes
from streamlens.llm.passages import without_repeats
from streamlens.llm.pivot_search import top_k
from streamlens.llm.quality import score_quality
from streamlens.llm.sharding import shard_by_size


def word_vocabulary(folder: str | None = None) -> str:
    """Content of the word-level BPE vocabulary file; ``folder`` defaults to that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, contiguous by ``doc_id``.

    A document's size is that of its text in UTF-8 plus 8 bytes for its id.
    """
    sizes = read(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    shards = shard_by_size(sizes, "doc_id", "size", 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    coded = encode_and_decode(read(spark, folder, "documents").select("doc_id", "text"), word_vocabulary())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by the weights 5, 2, 1, ... takes from each document."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def held_out(key: str = "doc_id"):
    """One row in five, by the checksum of its id: no model learns from its label."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from labels outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten other vectors with the highest inner product, for every vector whose id is divisible by 100."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from labels outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source", "lang", "n_chars")
    size_class = F.floor(F.log2(F.col("n_chars") + 1))
    scored = score_quality(docs, read(spark, folder, "labels").where(~held_out()), [F.col("source"), F.col("lang"), size_class])
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
        "text_view",
        "metadata_view",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document when passages of 20 and more words that occur earlier are removed."""
    rest = without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near copies of each other, directly or over others."""
    classes = near_copy_classes(read(spark, folder, "documents").select("doc_id", "text"))
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in each of their 120 orders, and which good or toxic documents go.

    A: fewer than 50 words; B: under 65 % distinct words; C: over 5 % capitals; D: a character of ``#$%&*|``; E: the text of
    an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    n_words = F.size("words")
    failing = docs.select(
        "doc_id",
        "source",
        (n_words < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * n_words).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    labels = read(spark, folder, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = with_repeats(checkpointed(failing), "digest", "E").join(labels, "doc_id", "left")
    return along_orders(filter_sizes(judged, "ABCDE", ("good", "toxic")), "ABCDE").drop("filter", "documents")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle text, and of the text restored from that."""
    filled = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return restore(filled).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("filled_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored_text").cast("binary"), 256).alias("restored_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty other vectors with the highest inner product, for every vector whose id is divisible by 20."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
