"""Toxic passages as maximum-scoring segments of word log-odds, with extreme-value calibration.

A word's score is its log-odds between toxic and other labelled documents, with a Dirichlet prior that follows the
word's share in all documents. Scores of ordinary text are negative on average, so a run of words with a high sum
is rare, and its highest sum in a text of ``m`` words follows an extreme-value law: ``scale * sum - log(m)`` is
comparable over texts of all lengths.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.llm.labels import MOST_LABELS, labelled_sample, logistic, look_up, probability
from streamlens.llm.words import PUNCTUATION, Words, words

#: Words share this many slots by hash, which bounds the model's size whatever the vocabulary.
SLOTS = 1 << 20
#: A stem is so many leading bytes of a word, which joins its forms.
STEM = 5
#: Words that the prior counts for, and the part of labelled rows kept for calibration (one in so many).
PRIOR, CALIBRATE = 20000.0, 4
#: Standard errors taken off a word's log-odds, and what each word of a passage costs, so that passages end.
CERTAIN, COST = 1.5, 0.1
#: A passage is reported if a clean text of its length has one as high with less than this chance.
SIGNIFICANT = 1e-3

PASSAGES = T.ArrayType(T.StructType([T.StructField(n, k()) for n, k in (("first_byte", T.LongType), ("end_byte", T.LongType), ("sum", T.DoubleType), ("chance", T.DoubleType))]))


@dataclass
class Model:
    scores: np.ndarray  #: log-odds of each slot
    scale: float
    spread: float  #: expected number of segments above a sum of 0 for each word
    weights: np.ndarray  #: of the logistic curve from the calibrated sum to a probability


def _slots(part: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For whole words, then for their stems: the slot of each, and the place of the one before it of its slot and text, or -1."""
    text, found = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first)), []
    for most in (0, STEM):
        slots = (part.hashes(lower=True, most=most) >> np.uint64(40)).astype(np.int64) % SLOTS
        keys = text * SLOTS + slots
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        before = np.full(len(slots), -1)
        before[order[again + 1]] = order[again]
        found.append((slots, before))
    return found


def word_scores(part: Words, scores: np.ndarray) -> np.ndarray:
    """For each word its score, those it has once one and both of its slots are in the segment, and where these last were.

    A word has the higher score of its own and its stem's. Each counts once in a segment: a word repeated a hundred times is
    not a hundred pieces of evidence, but a passage that comes again is a segment of its own.
    """
    (own, own_before), (stem, stem_before) = ((scores[slots], before) for slots, before in _slots(part))
    own_again, stem_again = np.minimum(own, -COST), np.minimum(stem, -COST)
    one = np.where(stem_before >= own_before, np.maximum(own, stem_again), np.maximum(own_again, stem))
    both = np.maximum(own_again, stem_again)
    return np.stack((np.maximum(own, stem), one, both, np.maximum(own_before, stem_before), np.minimum(own_before, stem_before)))


class _Runs:
    """For each word with a positive score, the highest sum of a run of words that ends with it, and where that run starts.

    A later start gains at least as much from each further word as an earlier one, since fewer words repeat in its run. So
    a start that falls behind a later one never is the best again, and the work is nearly linear.
    """

    def __init__(self, scores: np.ndarray):
        new, one, both, last, before = scores if scores.ndim == 2 else (scores, scores, scores, *np.full((2, len(scores)), -1))
        at = np.flatnonzero(new > 0)
        always = new.copy()
        always[at] = both[at]
        self.totals = np.concatenate(([0.0], np.cumsum(always))).tolist()
        self.at = at.tolist()
        # What a word adds for starts behind the earlier, and further for those behind the later one of its slots.
        self.gains = list(zip(before[at].tolist(), (one - both)[at].tolist(), last[at].tolist(), (new - one)[at].tolist()))
        self.sums, self.starts = np.zeros(len(at)), [-1] * len(at)
        self.scan(0, len(at))

    def scan(self, first: int, end: int) -> None:
        """Find the runs of some positive words that start at the first of them or later."""
        starts, ahead = [], []  # starts that may be the best, and how far each is ahead of the next one
        top = 0.0
        for k in range(first, end):
            at = self.at[k]
            if self.starts[k] >= self.at[first]:
                break  # so do all further ones
            low = -self.totals[at]
            if starts:
                ahead.append(newest - low)
            else:
                top = low
            starts.append(at)
            newest = low
            before, some, last, rest = self.gains[k]
            for place, gain in ((at - 1, 0.0), (before, some), (last, rest)):
                i = bisect_right(starts, place)
                newest += gain
                if not i:
                    top += gain
                    continue
                ahead[i - 1] -= gain
                while i and ahead[i - 1] <= 0:
                    i -= 1
                    behind = ahead.pop(i)
                    del starts[i]
                    if i:
                        ahead[i - 1] += behind
                    else:
                        top -= behind
            self.sums[k], self.starts[k] = top + self.totals[at + 1], starts[0]


def segments(scores: np.ndarray, least: float = 0.0) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, end, sum)`` with a sum above ``least``, in order.

    The segment with the highest sum is one, and so are those of the words before it and of the words after it. ``scores`` has
    one score for each word, or the rows of ``word_scores``.
    """
    runs, found = _Runs(scores), []
    parts = [(0, len(runs.at))]
    while parts:
        low, high = parts.pop()
        if low >= high:
            continue
        k = low + int(np.argmax(runs.sums[low:high]))
        if runs.sums[k] > least:
            found.append((runs.starts[k], runs.at[k] + 1, float(runs.sums[k])))
            parts += [(low, bisect_left(runs.at, runs.starts[k])), (k + 1, high)]
            runs.scan(k + 1, high)
    return sorted(found)


def highest_sum(scores: np.ndarray) -> float:
    """The highest sum of a segment, 0 for none above 0."""
    return float(_Runs(scores).sums.max(initial=0.0))


def _counted(docs: DataFrame, key: str, text: str, ids: np.ndarray, labels: np.ndarray) -> DataFrame:
    """Words by slot over all documents, and over labelled ones by label (calibration rows left out)."""
    shared = docs.sparkSession.sparkContext.broadcast((ids, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = shared.value
        counts = np.zeros((3, SLOTS), np.int64)
        for batch in batches:
            keys = batch.column(0).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            found = look_up(ids, labels, keys)
            found[look_up(ids, np.arange(len(ids)), keys) % CALIBRATE == 0] = -1
            for part in words(batch.column(1), PUNCTUATION):
                of = np.repeat(found[part.row : part.row + len(part.first) - 1], np.diff(part.first))
                for slots, before in _slots(part):
                    first = before < 0  # a word counts once in each text
                    np.add.at(counts[0], slots[first], 1)
                    for y in (0, 1):
                        np.add.at(counts[1 + y], slots[first & (of == y)], 1)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["slot", "everywhere", "clean", "toxic"])

    parts = docs.select(key, text).mapInArrow(run, "slot long, everywhere long, clean long, toxic long")
    return parts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("everywhere", "clean", "toxic")))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", most_labels: int = MOST_LABELS) -> Model:
    """Learn from at most ``most_labels`` labelled rows; word counts for the prior come from all documents.

    Without labels of both kinds every text gets the share of label 1 among the labels.
    """
    ids, y = labelled_sample(labels, key, label, most_labels)
    table = _counted(docs, key, text, ids, y).toArrow().to_pandas()  # SLOTS rows at most
    counts = np.zeros((3, SLOTS))
    counts[:, table["slot"].to_numpy(np.int64)] = table[["everywhere", "clean", "toxic"]].to_numpy(float).T
    prior = PRIOR * (counts[0] + 1e-3) / (counts[0].sum() + 1e-3 * SLOTS)
    share = [(c + prior) / (c.sum() + PRIOR) for c in counts[1:]]
    # Only what the counts make certain of a word's log-odds counts; a word in a few copies of a text proves little.
    odds, error = np.log(share[1] / share[0]), np.sqrt(sum(1 / (c + prior) for c in counts[1:]))
    scores = np.sign(odds) * np.maximum(0, np.abs(odds) - CERTAIN * error) - COST
    # The sums follow the extreme-value law at the scale for which exp(scale * score) has mean 1 over clean words.
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share[0] * np.exp(np.minimum(middle * scores, 500))).sum() < 1 else (low, middle)
    model = Model(scores, high, 1.0, np.array([0.0, 0.0]))

    held = ids[::CALIBRATE]
    rows = score(docs, model, key, text, only=held).select(key, "calibrated_sum").toArrow().to_pandas()  # part of the bounded sample
    found, sums = look_up(ids, y, rows[key].to_numpy(np.int64)), rows["calibrated_sum"].to_numpy(float)
    if (found == 0).any():
        # The median of the law exp(-spread * exp(-x)) is log(spread / log(2)).
        model.spread = float(np.log(2) * np.exp(np.median(sums[found == 0])))
    known = found >= 0
    if known.any():
        model.weights = logistic(np.clip(sums[known], -20, 60)[:, None] / 10, found[known])
    return model


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", only: np.ndarray | None = None) -> DataFrame:
    """Each document's ``toxicity`` (0 to 1), ``calibrated_sum`` and ``toxic_passages``, beside all its columns.

    Passages are those significant for the text's length, by their bytes. Empty and null texts have the sum of a text of one
    neutral word. ``only`` restricts the result to some ids. Columns already named like the new ones are replaced.
    """
    new = {"toxicity": pa.float64(), "calibrated_sum": pa.float64(), "toxic_passages": None}
    kept = docs.drop(*new)
    if only is not None:
        kept = kept.select(key, text)
    shared = docs.sparkSession.sparkContext.broadcast((model.scores, model.scale, model.spread, model.weights, None if only is None else np.sort(only)))
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("calibrated_sum", T.DoubleType()), T.StructField("toxic_passages", PASSAGES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *fields, only = shared.value
        model = Model(*fields)
        for batch in batches:
            if only is not None:
                keys = batch.column(key).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
                batch = batch.filter(pa.array(look_up(only, np.ones(len(only), int), keys) == 1))
            sums, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for part in words(batch.column(text), PUNCTUATION):
                scores = word_scores(part, model.scores)
                for i, (a, b) in enumerate(zip(part.first[:-1].tolist(), part.first[1:].tolist())):
                    row, size = part.row + i, np.log(max(1, b - a))
                    own = scores[:, a:b]
                    own[3:] -= a
                    best = highest_sum(own)
                    sums[row] = model.scale * best - size
                    least = (size + np.log(model.spread / -np.log1p(-SIGNIFICANT))) / model.scale
                    if best > least:
                        for first, end, total in segments(own, max(0.0, least)):
                            chance = -np.expm1(-model.spread * np.exp(size - model.scale * total))
                            start = part.offsets[i]
                            passages[row].append({"first_byte": int(part.starts[a + first] - start), "end_byte": int(part.ends[a + end - 1] - start), "sum": total, "chance": float(chance)})
            chances = probability(np.clip(sums, -20, 60)[:, None] / 10, model.weights)
            kind = pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64()), ("sum", pa.float64()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances), pa.array(sums), pa.array(passages, kind)], [*batch.schema.names, *new])

    return kept.mapInArrow(run, schema)
