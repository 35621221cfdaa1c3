"""From raw documents to tokens: filter, remove copies, mix sources, encode.

Each stage takes the documents that the stage before it kept and returns them with the same columns, but for the last one,
which adds token ids. ``run`` writes each stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import toxicity
from streamlens.llm.bpe import encode_and_decode
from streamlens.llm.frames import read, shared_folder
from streamlens.llm.lines import without_repeated_lines
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_copies import near_copy_classes
from streamlens.llm.queries import held_out, word_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are rather not toxic than toxic, as learned from the labels of other ones."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one, if anything is left of them; ``n_chars`` follows the text."""
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    rest = without_repeated_lines(docs).where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_copy_classes(docs).where("id <> component").select(F.col("id").alias("copy"))
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix of all sources to their target weights takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return encode_and_decode(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. Stage results stay in the session's shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
