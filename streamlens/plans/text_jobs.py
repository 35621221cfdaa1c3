"""Word-count jobs over ``text_lines`` (file, line_no, value, file_mtime)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import text as ops
from streamlens.sources.tables import scan, text_lines

# DuckDB: every line once, cut at single spaces with trailing empty tokens dropped.
_TOKENS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, value, file_mtime FROM text_lines
), parts AS (
  SELECT file, line_no, file_mtime,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM lines
), tokens AS (
  SELECT file, line_no, file_mtime,
         CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
         unnest(words) AS word
  FROM parts
)
"""

TOKENS_SQL = _TOKENS_SQL + "SELECT file, line_no, pos, word FROM tokens"

WORD_COUNTS_SQL = _TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"

WORD_COUNTS_BY_FILE_SQL = (
    _TOKENS_SQL + "SELECT file, word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY file, word"
)

TOP_100_WORDS_SQL = _TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word)
ORDER BY cnt DESC, word LIMIT 100
"""

HEAVY_HITTER_WORDS_SQL = _TOKENS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS est_cnt FROM tokens GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM tokens)
"""

RUNNING_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT file, line_no, pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY file_mtime, file, line_no, pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM tokens
"""

SEARCH_INDEX_SQL = _TOKENS_SQL + """, counts AS (
  SELECT word, file, CAST(count(*) AS BIGINT) AS cnt FROM tokens WHERE word <> '' GROUP BY word, file
), files AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS file_cnt FROM counts
)
SELECT word, file, cnt, file_cnt, cnt * ln((SELECT count(DISTINCT file) FROM text_lines) / file_cnt) AS weight FROM files
"""

COLLOCATIONS_SQL = _TOKENS_SQL + """, neighbours AS (
  SELECT word AS first_word, lead(word) OVER (PARTITION BY file, line_no ORDER BY pos) AS second_word FROM tokens WHERE word <> ''
), counts AS (
  SELECT first_word, second_word, CAST(count(*) AS BIGINT) AS cnt FROM neighbours WHERE second_word IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT *, CAST(sum(cnt) OVER (PARTITION BY first_word) AS BIGINT) AS first_cnt,
         CAST(sum(cnt) OVER (PARTITION BY second_word) AS BIGINT) AS second_cnt FROM counts
)
SELECT *, CAST(cnt AS DOUBLE) * (SELECT sum(cnt) FROM counts) / (CAST(first_cnt AS DOUBLE) * second_cnt) AS lift FROM totals
"""

LINE_UTF16_LENGTHS_SQL = """
SELECT file, line_no,
       CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM (SELECT DISTINCT ON (file, line_no) file, line_no, value FROM text_lines)
"""


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every distinct line: file, line_no, pos, word."""
    return ops.tokenize(text_lines(spark, folder, ("file", "line_no", "value")))


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every distinct token over all text files: word, cnt."""
    return ops.word_count(tokens(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every distinct token within each file: file, word, cnt."""
    return ops.word_count(tokens(spark, folder), by=["file"])


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: rank, word, cnt (ties to the smaller word)."""
    return ops.top_words(file_word_count(spark, folder), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, about 1% standard error)."""
    return ops.approx_distinct_words(tokens(spark, folder))


def heavy_hitter_words(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Tokens making up at least ``phi`` of all tokens, with their counts."""
    return ops.heavy_hitters(file_word_count(spark, folder), phi)


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of every token in file_mtime, file, line_no, pos order (batch form)."""
    lines = text_lines(spark, folder)
    toks = ops.tokenize(lines, keep=("file", "line_no", "file_mtime"))
    order = ["file_mtime", "file", "line_no", "pos"]
    return ops.running_word_count(toks, order, split_source=scan(spark, folder, "text_lines")).select(
        "file", "line_no", "pos", "word", "cnt"
    )


def line_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every text line in UTF-16 code units: file, line_no, length."""
    return ops.line_lengths(text_lines(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of neighbouring words with its counts and lift, to find names and set phrases."""
    return ops.collocations(ops.neighbours(text_lines(spark, folder, ("file", "line_no", "value"))))


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word the files that hold it, weighted by how distinctive it is for each: word, file, cnt, file_cnt, weight."""
    n_files = text_lines(spark, folder, ("file",)).agg(F.count_distinct("file")).first()[0]
    return ops.search_index(tokens(spark, folder), n_files)
