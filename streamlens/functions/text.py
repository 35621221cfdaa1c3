"""String expressions with the semantics of the original line-oriented jobs.

All of them are built from Spark SQL built-ins, so they run inside
whole-stage code generation and work the same on batch and streaming inputs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, sep: str) -> Column:
    """Split ``text`` at every occurrence of the literal ``sep``, dropping trailing empty pieces.

    This is the rule of ``String.split`` on the JVM: leading and inner empty
    pieces survive, trailing ones are removed, an empty string gives ``[""]``
    and a string made only of separators gives ``[]``. Spark's own ``split``
    keeps trailing empty pieces, so the trailing separators are removed first.
    """
    s = _col(text)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(s, f"(?:{quoted})+\\z", "")
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def trim_control(text: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends (the JVM ``String.trim`` rule)."""
    return F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


# Well-formed UTF-8 byte sequences, as upper-case hex pairs (Unicode Table 3-7):
# one byte 00-7F; two bytes C2-DF then a continuation; three bytes E0 A0-BF,
# E1-EC or EE-EF with a continuation, or ED 80-9F, then a continuation; four
# bytes F0 90-BF, F1-F3 with a continuation, or F4 80-8F, then two continuations.
_CONT = "[89AB][0-9A-F]"
UTF8_SEQUENCE_HEX = "|".join(
    [
        "[0-7][0-9A-F]",
        f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"(?:E[1-9A-CEF]){_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)
REPLACEMENT_HEX = "EFBFBD"  # U+FFFD


def decode_utf8(data: Column | str) -> Column:
    """Decode UTF-8 bytes to text; every byte that is not part of a valid sequence becomes one U+FFFD.

    Valid input is cast directly. Otherwise the bytes are written as hex,
    well-formed sequences are kept and every other byte is replaced by the
    encoding of U+FFFD, all with built-in string functions. Null stays null.
    """
    b = _col(data)
    text = b.cast("string")
    marked = F.regexp_replace(F.hex(b), f"({UTF8_SEQUENCE_HEX})|([0-9A-F]{{2}})", "$1<$2>")
    repaired = F.regexp_replace(F.regexp_replace(marked, "<[0-9A-F]{2}>", REPLACEMENT_HEX), "<>", "")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.unhex(repaired).cast("string"))
