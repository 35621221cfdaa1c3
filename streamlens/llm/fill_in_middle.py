"""Fill-in-the-middle training texts: a text's middle moves to its end, behind a mark, so that a model learns to fill gaps.

A text is cut between lines into prefix, middle and suffix. Each segment gets its mark in front, inside one byte array, and
neighbouring segments change places there by three reversals. The same exchange, done again, restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from streamlens.llm.words import text_pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Let two neighbouring segments change places: reverse each of them, then both as one."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """A text cut at two bytes, with its marks, in the order prefix, suffix, middle, or suffix, prefix, middle."""
    data = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    if suffix_first:
        exchange(data, 0, suffix, len(data))
    else:
        exchange(data, middle, suffix, len(data))
    return bytes(data)


def restored(text: bytes, form: str) -> bytes:
    """The text before ``rearranged``: exchange the segments back and take out the marks."""
    data = bytearray(text)
    if form == "spm":
        exchange(data, 0, data.index(PREFIX), len(data))
    elif form == "psm":
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    else:
        return text
    for mark in MARKS:
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, suffix_first_rate: int = 50) -> DataFrame:
    """Every row with ``n_lines, form, prefix_chars, middle_chars`` and ``filled_text``.

    Hashes of ``seed`` and the row's key choose the cuts, whether the text is rearranged at all (``rate`` of 100) and in which
    order (``spm``: suffix first in ``suffix_first_rate`` of 100, else ``psm``). Null texts are empty. Empty texts and those that
    hold a mark stay ``plain``, without segments. Rows of one key and text come out equal; a null key is as an empty one.
    Columns that bear the new names are replaced.
    """
    new = T.StructType.fromDDL("n_lines long, form string, prefix_chars long, middle_chars long, filled_text string")
    kept = docs.drop(*new.names)

    def changed(id: int | str | None, data: np.ndarray) -> tuple[int, str, int | None, int | None, bytes]:
        whole = data.tobytes()
        cuts = np.concatenate(([0], np.flatnonzero(data == ord("\n")) + 1))
        if cuts[-1] < len(data):
            cuts = np.append(cuts, len(data))
        digest = hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
        one, other, draw, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not whole or draw % 100 >= rate or any(mark in whole for mark in MARKS):
            return len(cuts) - 1, "plain", None, None, whole
        first, second = (int(cuts[k]) for k in sorted((one % len(cuts), other % len(cuts))))
        suffix_first = order % 100 < suffix_first_rate
        filled = rearranged(whole, first, second, suffix_first)
        return len(cuts) - 1, "spm" if suffix_first else "psm", _characters(data[:first]), _characters(data[first:second]), filled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(text)):
                rest = batch.slice(row, len(offsets) - 1)
                ids = rest.column(key).to_pylist()
                rows = [changed(id, data[a:b]) for id, a, b in zip(ids, offsets[:-1], offsets[1:])]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns[:4], columns[4].cast(pa.string())], [*rest.schema.names, *new.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new.fields]))


def restore(filled: DataFrame, text: str = "filled_text", form: str = "form") -> DataFrame:
    """Every row with ``restored_text``, the exact text from which ``fill_in_middle`` made ``text``."""
    kept = filled.drop("restored_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column(text)):
                rest = batch.slice(row, len(offsets) - 1)
                texts = [restored(data[a:b].tobytes(), f) for f, a, b in zip(rest.column(form).to_pylist(), offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*rest.schema.names, "restored_text"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("restored_text", T.StringType())]))
