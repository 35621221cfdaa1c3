"""Batch runs that write job outputs to folders.

Each run reads a tables folder, computes one job and writes its outputs.
Labelled outputs from one scan are written in one pass, partitioned by
label, so the input is read once however many outputs there are. Text
outputs hold one line per record; tables are Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import readings as rops
from streamlens.plans import feed_jobs, reading_jobs, text_jobs
from streamlens.sources.files import work_folder
from streamlens.sources.tables import once

# Folders of a search index; a lookup reads one of them.
INDEX_SHARDS = 64


def write_text(df: DataFrame, text: str, path: str, partition_by: tuple[str, ...] = (),
               mode: str = "errorifexists") -> None:
    """Write column ``text`` as a text folder, one line per row.

    By default an existing ``path`` is an error; pass ``mode="overwrite"`` to replace it.
    """
    writer = df.select(*partition_by, F.col(text).alias("value")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table; an existing ``path`` is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_word_count(spark: SparkSession, tables: str, out: str) -> None:
    """Final word counts of all text files, as a table and as labelled text lines ``wc> (word,cnt)``."""
    counts = text_jobs.file_word_count(spark, tables)
    write_table(counts, f"{out}/word_counts")
    line = F.concat(F.lit("wc> ("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))
    write_text(spark.read.parquet(f"{out}/word_counts").select(line.alias("t")), "t", f"{out}/word_counts_text")


def run_line_fanout(spark: SparkSession, tables: str, out: str, prefix: str = "probe_7") -> None:
    """The map, flatmap and filter outputs of one scan, as text folders ``label=<label>``."""
    rows = reading_jobs.line_basics_fanout(spark, tables, prefix)
    write_text(rows.select("label", F.concat(F.col("label"), F.lit("> "), F.col("text")).alias("t")), "t", out,
               partition_by=("label",))


def run_threshold_streams(spark: SparkSession, tables: str, out: str) -> None:
    """The high, low, warning and union outputs, as one table partitioned by ``output``."""
    write_table(reading_jobs.sensor_threshold_streams(spark, tables), out, partition_by=("output",))


def run_sensor_rolling(spark: SparkSession, tables: str, out: str, keep_first_ts: bool = True) -> None:
    """Running maxima of the valid readings (``running``) and the rejected lines with reasons (``rejects``).

    The two outputs are two writes, each classifying the lines in its own
    pass; the reject pass shuffles only the rejected lines.
    """
    classified = rops.classify_lines(reading_jobs.lines(spark, tables))
    rejects = once(
        classified.where(F.col("reject_reason").isNotNull()).select(
            "file", "line_no", "value", F.col("reject_reason").alias("reason")
        )
    )
    job = reading_jobs.sensor_rolling_max_job if keep_first_ts else reading_jobs.sensor_rolling_reduce_job
    write_table(rejects, f"{out}/rejects")
    write_table(job(spark, tables), f"{out}/running")


def labelled_text_files(spark: SparkSession, tables: str, out: str | None = None, label: str = "raw") -> DataFrame:
    """Write every reading line with ``label`` in front to a text folder; returns file, line_no and text of what was written."""
    rows = reading_jobs.labelled_text_output(spark, tables, label)
    write_text(rows, "text", out or work_folder(spark, "labelled-lines"))
    return rows


def _shard(word) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SHARDS)).cast("int")


def word_search_index(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the search index of the text files and return it: word, file, cnt, file_cnt, weight.

    Words are dealt to folders by hash and lie in order within them, so that ``look_up_word`` reads one folder, and of that only
    the row groups around the word. A word of very many files may take several files of its folder.
    """
    path = out or work_folder(spark, "search-index")
    index = text_jobs.search_index(spark, tables).withColumn("shard", _shard("word"))
    ordered = index.repartitionByRange("shard", "word", "file").sortWithinPartitions("shard", "word", "file")
    write_table(ordered, path, partition_by=("shard",))
    return spark.read.parquet(path).drop("shard")


def look_up_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The files that hold ``word``, from a written search index."""
    shard = spark.range(1).select(_shard(F.lit(word))).first()[0]
    return spark.read.parquet(index).where((F.col("shard") == shard) & (F.col("word") == word)).drop("shard")


def unified_readings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write one clean table of the readings of all feeds to ``readings``, and invalid lines and records to ``rejects``.

    Every feed is parsed once, into ``parsed``, which both are taken from. Returns id, ts_ms, temperature, from_files,
    from_messages and from_gateways.
    """
    path = out or work_folder(spark, "unified-readings")
    write_table(feed_jobs.classified_feeds(spark, tables), f"{path}/parsed")
    parsed = spark.read.parquet(f"{path}/parsed")
    write_table(parsed.where(F.col("reason").isNotNull()).select("source", "place", "text", "reason"), f"{path}/rejects")
    write_table(feed_jobs.settled_readings(parsed), f"{path}/readings")
    return spark.read.parquet(f"{path}/readings")


def recover_quarantine(spark: SparkSession, quarantine: str, recovered: str) -> DataFrame:
    """Add those lines of a quarantine (file, line_no, value, reason) that can be repaired to the table ``recovered``.

    Lines that the table holds already are passed over, so that a second run adds nothing. Returns the lines left in the quarantine, with their
    reason: those that the table doesn't hold.
    """
    held = spark.read.parquet(quarantine)
    repaired = rops.recovered_readings(held)
    try:
        repaired = repaired.join(spark.read.parquet(recovered).select("file", "line_no"), ["file", "line_no"], "left_anti")
    except AnalysisException:
        pass  # the first run makes the table
    write_table(repaired, recovered, mode="append")
    return held.join(spark.read.parquet(recovered), ["file", "line_no"], "left_anti")


def quarantine_recovery(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quarantine the invalid reading lines and recover those with an ISO time or a unit: file, line_no, id, ts_ms, temperature."""
    path = out or work_folder(spark, "quarantine")
    write_table(reading_jobs.reading_parse_rejects(spark, tables), f"{path}/quarantine")
    write_table(recover_quarantine(spark, f"{path}/quarantine", f"{path}/recovered"), f"{path}/left")
    return spark.read.parquet(f"{path}/recovered")
