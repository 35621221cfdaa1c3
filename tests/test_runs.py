import os
import re

from pyspark.sql import functions as F

from streamlens.plans import runs
from streamlens.sources import scan_text_files
from tests.conftest import rows


def test_labelled_text_is_written(spark, tables_dir, scratch):
    lines = runs.labelled_text_files(spark, tables_dir, f"{scratch}/lines", label="raw")
    written = spark.read.option("lineSep", "\n").text(f"{scratch}/lines")
    assert rows(written) == rows(lines, "text")


def test_a_lookup_reads_one_folder_of_the_index(spark, tables_dir, scratch):
    index = runs.word_search_index(spark, tables_dir, f"{scratch}/index")
    word = index.groupBy("word").count().orderBy("count", "word").first()["word"]
    found = runs.look_up_word(spark, f"{scratch}/index", word)
    assert rows(found) == rows(index.where(F.col("word") == word))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(shard#\d+ = \d+\)", plan)
    assert "EqualTo(word," in plan
    assert found.select(F.input_file_name()).distinct().count() < len(index.inputFiles()) / 10
    assert runs.look_up_word(spark, f"{scratch}/index", "no such word").count() == 0


def test_large_text_files_are_read_in_several_tasks(spark, scratch):
    # Made up: odd control characters and separators, and names that paths encode.
    texts = {"a b+c%20.txt": [f"line {i}\r" for i in range(20_000)] + ["", "", "a\x0bb\u2028c\x85 "], "deep/é.txt": ["one", ""]}
    for name, lines in texts.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + ("\n" if name == "deep/é.txt" else ""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        found = scan_text_files(spark, scratch)
        tasks = found.where("file = 'a b+c%20.txt'").select(F.spark_partition_id()).distinct().count()
        assert tasks > 3
        assert rows(found) == sorted((name, line) for name, lines in texts.items() for line in lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
