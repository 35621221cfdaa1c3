"""Folders of landed files, read in batch or watched as a stream.

``scan_text_files`` reads files of any size, each in as many tasks as its length asks for, but
without line numbers. Jobs that need the number of every line read whole files with the ``binaryFile`` source, in batch and
streaming alike, and split them at ``\\n``: each file becomes one row in one task, then one row per
line. This suits landed files of bounded size (thousands of lines each), which is what a watched landing folder holds.
Either way a line keeps its bytes exactly, including a trailing ``\\r``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINE_COLUMNS = ("file", "line_no", "value", "file_mtime")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _relative(path: Column, root: str) -> Column:
    """The part of a file URI after the watched root folder."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _quote(tail) + "/(.*)$", 1)


def _quote(text: str) -> str:
    return re.escape(text)


def _lines_of_files(whole: DataFrame, root: str) -> DataFrame:
    whole = whole.select("path", "modificationTime", F.col("content").cast("string").alias("value"))
    content = F.col("value")
    # A final newline ends the last line; it does not start an empty one.
    body = F.when(content.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(content)
    return (
        whole.select(
            _relative(F.col("path"), root).alias("file"),
            F.col("modificationTime").alias("file_mtime"),
            F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1)).alias("lines"),
        )
        .select("file", F.posexplode("lines").alias("pos", "value"), "file_mtime")
        .select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "value", "file_mtime")
    )


def scan_text_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The lines of all text files under ``folder``, however large each file is: file (relative path), value.

    Only a line feed ends a line. Spark cuts a large file into splits (``spark.sql.files.maxPartitionBytes``), each of which
    reads the lines that begin in it.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    # File paths come percent-encoded; url_decode would also turn "+" into a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return lines.select(_relative(path, folder).alias("file"), "value")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's output, under the checkpoint folder that the driver and all executors share.

    A session of one machine without such a folder gets a temporary one; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def read_text_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Batch read every text file under ``folder``: file (relative path), line_no, value, file_mtime."""
    whole = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(folder)
    )
    return _lines_of_files(whole, folder)


def watch_text_files(
    spark: SparkSession, folder: str, glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream text files as they land in ``folder``, one row per line (same columns as ``read_text_files``).

    The file source records every file it has taken in the checkpoint, so a
    file is read once across restarts.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of_files(reader.load(folder), folder)


def watch_table_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream files of already-typed records (Parquet by default) as they land in ``folder``."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
