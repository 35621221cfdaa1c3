"""Word-count operators over text lines.

Tokens follow the single-space rule: lines are split at every U+0020, empty
tokens before or between spaces count as words, trailing empty tokens are
dropped, and nothing is case-folded or normalized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import java_split, utf16_length
from streamlens.operators.lookup import with_values_of_key
from streamlens.operators.scan import Running, running_aggregates

LINE_KEY = ("file", "line_no")


def tokenize(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per token: the ``keep`` columns, pos (0-based int) and word."""
    return lines.select(*keep, F.posexplode(java_split(value, " ")).alias("pos", "word"))


def word_count(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct word (within each ``by`` group): by..., word, cnt.

    Counts are combined map-side before the shuffle, so a hot word costs one
    partial row per task rather than one row per occurrence.
    """
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: rank, word, cnt; ties go to the smaller word (code point order).

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no task sees the whole vocabulary.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    ranked = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "word", "cnt")


def running_word_count(tokens: DataFrame, order: Sequence[str], split_source: DataFrame | None = None) -> DataFrame:
    """Add ``cnt``: how many tokens equal to ``word`` occur up to and including this one in ``order``.

    Frequent words are split across tasks by the skew-safe prefix scan.
    """
    return running_aggregates(tokens, ["word"], list(order), [Running("cnt", "count")], split_source=split_source)


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one row: distinct_words)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def heavy_hitters(counts: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens: word, est_cnt.

    The counts are exact (map-side combined), so every reported count has
    zero error; the total is a scalar subquery, not a join.
    """
    total = counts.select(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(phi) * total).select("word", F.col("cnt").alias("est_cnt"))


def line_lengths(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Length of every line in UTF-16 code units: keep..., length (int)."""
    return lines.select(*keep, utf16_length(value).alias("length"))


def explode_fields(lines: DataFrame, value: str = "value", keep: Sequence[str] = LINE_KEY, sep: str = ",") -> DataFrame:
    """One row per separated field (trailing empty fields dropped): keep..., pos, field."""
    return lines.select(*keep, F.posexplode(java_split(value, sep)).alias("pos", "field"))


def prefix_filter(lines: DataFrame, prefix: str, value: str = "value") -> DataFrame:
    """Rows whose ``value`` starts with ``prefix``, compared literally (no wildcards).

    ``startswith`` is pushed down to the Parquet reader as a filter.
    """
    return lines.where(F.col(value).startswith(F.lit(prefix)))


def labelled_text(text, label: str):
    """``label + '> ' + text``, or the text alone when the label is empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(f"{label}> "), col) if label else col


def search_index(tokens: DataFrame, n_files: int, file: str = "file") -> DataFrame:
    """For every word and file holding it: cnt, file_cnt (files holding the word) and weight, cnt * ln(files / file_cnt).

    The empty token is left out. A word of every file weighs 0.
    """
    counts = word_count(tokens.where(F.col("word") != ""), by=[file])
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("file_cnt"))
    weight = F.col("cnt") * F.log(F.lit(float(n_files)) / F.col("file_cnt"))
    return with_values_of_key(counts, files, ["word"], [file]).select("word", file, "cnt", "file_cnt", weight.alias("weight"))


def neighbours(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every two neighbouring words of a line, empty tokens left out: first_word, second_word."""
    split = lines.select(F.filter(java_split(value, " "), lambda word: word != "").alias("words"))
    pairs = F.expr("transform(sequence(1, size(words) - 1), i -> struct(words[i - 1] as first_word, words[i] as second_word))")
    return split.select(F.explode(F.when(F.size("words") > 1, pairs)).alias("pair")).select("pair.*")


def collocations(pairs: DataFrame) -> DataFrame:
    """How much more often two words stand together than by chance: first_word, second_word, cnt, first_cnt, second_cnt, lift.

    A frequent word has many partners, so its pairs are dealt to several tasks.
    """
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt"))
    total = pairs.count()
    scored = counts
    for word, other in (("first", "second"), ("second", "first")):
        of_word = counts.groupBy(f"{word}_word").agg(F.sum("cnt").alias(f"{word}_cnt"))
        scored = with_values_of_key(scored, of_word, [f"{word}_word"], [f"{other}_word"])
    lift = F.col("cnt") * F.lit(float(total)) / (F.col("first_cnt").cast("double") * F.col("second_cnt"))
    return scored.select("first_word", "second_word", "cnt", "first_cnt", "second_cnt", lift.alias("lift"))
