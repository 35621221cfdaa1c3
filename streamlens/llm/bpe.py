"""BPE encoding and decoding with a word-level vocabulary file, over a trie of the distinct words.

The encoding of a word is fixed by the last token of each of its prefixes: if ``t`` is the last token
of a prefix, the tokens before it are the encoding of what is left without ``t``. Words that share a
prefix share those states, so the distinct words of a batch are visited as a trie, depth first, and each
trie node finds its last token once. A token can follow another one exactly if BPE, given the text of
both, returns both; that is computed once for each pair.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A Python worker forgets its encoded words beyond this number; it bounds memory and changes no result.
KEPT_WORDS = 500_000
#: Marks for words met once, of which nothing else is kept: most of them never come again.
MARKS = 1 << 22

_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
_RUNS = regex.compile(r"\S+").findall


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _drop_unmet(kept: dict[str, bytes], new: Iterable[str], met: bytearray) -> None:
    """Take words without a mark out of ``kept`` and mark them."""
    for word in new:
        at = hash(word) % MARKS
        if not met[at]:
            met[at] = 1
            del kept[word]


class WordBpe:
    """Encoder and decoder for one vocabulary file in the JSON format of the ``tokenizers`` library.

    It covers files that compose and lower-case the text, split it by a pattern and mark word ends.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        splits = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
            raise ValueError("only lower-casing vocabularies with a split pattern and word ends are covered")
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.vocab.items()}
        self.merges = {(self.vocab[a], self.vocab[b]): n for n, (a, b) in enumerate(model["merges"])}
        #: Of each merged token: when it is made, as the rank of its merge, and its halves.
        self.made = {self.vocab[a + b]: n for n, (a, b) in enumerate(model["merges"])}
        self.halves = {self.vocab[a + b]: (self.vocab[a], self.vocab[b]) for a, b in model["merges"]}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.split = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.letters = byte_letters()
        self.follows: dict[tuple[int, int], bool] = {}
        #: Ids of words, and of whole runs of text between white space.
        self.ids: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.forget()

    def apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge joins the two sides before rank ``until``.

        Merges happen in the order of their ranks, and the leftmost first among equal ones. Going back in
        time, the token made last falls into halves, and the halves that touch may not merge while both last.
        """
        left_until = right_until = until
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank < until:
                return False
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made > right_made:
                left_until, left = left_made, self.halves[left][1]
            elif right_made >= 0:
                right_until, right = right_made, self.halves[right][0]
            else:
                return True

    def can_follow(self, before: int, token: int) -> bool:
        """Whether BPE keeps both tokens when they stand side by side; ``before`` is -1 at a word's start."""
        found = self.follows.get((before, token))
        if found is None:
            if before >= 0:
                found = self.can_follow(-1, token) and self.apart(before, token, len(self.merges))
            elif token in self.halves:
                a, b = self.halves[token]
                found = self.can_follow(-1, a) and self.can_follow(-1, b) and self.apart(a, b, self.made[token])
            else:
                found = True
            self.follows[before, token] = found
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words. In sorted order they visit their trie depth first, and ``last`` and
        ``begin`` hold, for each node on the path from the root, its last token and where that starts."""
        vocab, follows, can_follow, letters = self.vocab, self.follows, self.can_follow, self.letters
        spelled = sorted((w if w.isascii() and w.isprintable() else "".join([letters[b] for b in w.encode()]), w) for w in words)
        last, begin, path = [-1], [0], ""
        for word, text in spelled:
            same, most = 0, min(len(path), len(word) - 1)
            while same < most and word[same] == path[same]:
                same += 1
            del last[same + 1 :], begin[same + 1 :]
            path = word[:-1]
            for end in [*range(same + 1, len(word)), len(word)]:
                suffix = self.end if end == len(word) else ""
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    token = vocab.get(word[start:end] + suffix)
                    if token is not None:
                        pair = last[start], token
                        if follows[pair] if pair in follows else can_follow(*pair):
                            break
                else:
                    raise ValueError(f"the vocabulary lacks a symbol of {text[:20]!r}")
                if not suffix:
                    last.append(token)
                    begin.append(start)
            ids = [token]
            while start:
                ids.append(last[start])
                start = begin[start]
            ids.reverse()
            self.ids[text] = struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def plain(text: str) -> str:
        # Letter by letter, a capital sigma becomes the same small one wherever it stands.
        return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()

    def runs(self, text: str) -> list[str]:
        """Runs of a text between white space, which no token crosses; special tokens in it stay whole."""
        if self.around is not None and any(s in text for s in self.special):
            parts = self.around(text)
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.runs(p))]
        # str.split() also cuts at four control characters that the split pattern takes as symbols.
        return text.split() if _SEPARATORS.isdisjoint(text) else _RUNS(text)

    def forget(self) -> None:
        self.ids, self.known = {}, {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.met_ids, self.met_known = bytearray(MARKS), bytearray(MARKS)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; a null text has none."""
        if len(self.ids) + len(self.known) > KEPT_WORDS:
            self.forget()
        runs = [self.runs(t or "") for t in texts]
        new = {r: self.split(self.plain(r)) for r in set().union(*runs).difference(self.known)}
        words = set().union(*new.values()).difference(self.ids)
        self.learn(words)
        for run, own in new.items():
            self.known[run] = b"".join([self.ids[w] for w in own])
        known = self.known.__getitem__
        coded = [b"".join(map(known, r)) for r in runs]
        _drop_unmet(self.ids, words, self.met_ids)
        _drop_unmet(self.known, new, self.met_known)
        return coded

    def decode(self, ids: bytes) -> str:
        """The text of token ids: without a decoding rule in the file, tokens joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, 4 bytes little-endian for each id) and ``decoded_text`` to each row.

    ``definition`` is the content of the vocabulary file, which the driver reads; it is the only thing
    sent to all tasks, and its size doesn't depend on the data. Rows never leave their partition. Null and
    empty texts have no ids and decode to an empty text; repeated rows are encoded alike; columns
    that already bear the new names are replaced.
    """
    kept = df.drop("token_ids", "decoded_text")
    # A worker keeps the value between its tasks, and with it the encoder and the words it knows.
    shared = df.sparkSession.sparkContext.broadcast({"definition": definition})
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded_text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_here = shared.value
        if "encoder" not in kept_here:
            kept_here["encoder"] = WordBpe(kept_here["definition"])
        bpe = kept_here["encoder"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = bpe.encode(part.column(text).to_pylist())
                new = [pa.array(ids, pa.binary()), pa.array([bpe.decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "token_ids", "decoded_text"])

    return kept.mapInArrow(run, schema)
