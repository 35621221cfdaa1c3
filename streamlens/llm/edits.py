"""Edit distances of many pairs of texts at once, up to a limit for each pair.

For each number of edits and each shift between the two texts, the furthest place is kept that so many edits reach; equal
characters after it cost nothing. Half of the edits are made from the start and half from the end, until both meet. The work grows
with the square of the distance, not with length times limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs are taken up in groups of about this many places.
PLACES = 1 << 18


def _runs(texts: list[str], end: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, eight ``end`` after each, with start and length of each text."""
    length = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(t + end * 8 for t in texts).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum(length + 8) - length - 8, length


def _windows(codes: np.ndarray) -> np.ndarray:
    """The 64 bits that begin at each code."""
    padded = np.concatenate((codes, np.zeros(8, codes.dtype)))
    return np.ndarray(len(codes), np.uint64, padded.tobytes(), strides=(codes.itemsize,)).copy()


def _within(one: list[str], two: list[str], most: np.ndarray) -> np.ndarray:
    (codes, start, n), (others, start2, m) = _runs([*one, *(t[::-1] for t in one)], "\0"), _runs([*two, *(t[::-1] for t in two)], "\1")
    used = np.zeros(max(codes.max(), others.max()) + 1, bool)
    used[codes] = used[others] = True
    kind = np.uint8 if used.sum() <= 256 else np.uint32
    rank = (np.cumsum(used) - 1).astype(kind)
    left, right, bits = _windows(rank[codes]), _windows(rank[others]), 8 * np.dtype(kind).itemsize
    start, start2, n, m = start.reshape(2, -1, 1), start2.reshape(2, -1, 1), n[: len(one)], m[: len(one)]
    near, pair, top = np.zeros(len(one), bool), np.flatnonzero(np.abs(n - m) <= most), (int(most.max()) + 1) // 2
    shift = np.arange(-top - 1, top + 2)
    far = np.full((2, len(pair), len(shift)), -(1 << 40))
    far[:, :, top + 1] = 0
    for edits in range(top + 1):
        own = slice(top + 1 - edits, top + 2 + edits)
        # Where the limit is odd, the last edit is made from the start only.
        odd = np.flatnonzero(most[pair] == 2 * edits - 1)
        back = far[1, odd]
        if edits:
            before, after = far[:, :, own.start - 1 : own.stop - 1], far[:, :, own.start + 1 : own.stop + 1]
            far[:, :, own] = np.maximum(np.maximum(far[:, :, own], after) + 1, before)
        now = np.minimum(far[:, :, own], np.minimum(n[pair, None], m[pair, None] - shift[own]))
        at, at2 = (start[:, pair] + now).ravel(), (start2[:, pair] + now + shift[own]).ravel()
        gone, going = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(going):
            differ = left[at[going] + gone[going]] ^ right[at2[going] + gone[going]]
            same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // bits
            gone[going] += same
            going = going[same == 64 // bits]
        far[:, :, own] = now + gone.reshape(now.shape)
        # The same shift, seen from the end. Shifts that were not reached are at both edges.
        facing = np.clip((m - n)[pair, None] - shift[own] + top + 1, 0, len(shift) - 1)
        reach = far[0, :, own] + np.take_along_axis(far[1], facing, 1)
        reach[odd] = far[0, odd, own] + np.take_along_axis(back, facing[odd], 1)
        met = reach.max(1) >= n[pair]
        near[pair[met]] = True
        on = ~met & (most[pair] > 2 * edits)
        if not on.all():
            pair, far = pair[on], far[:, on]
        if not len(pair):
            break
    return near


def within_edits(one: list[str], two: list[str], most: np.ndarray) -> np.ndarray:
    """Whether at most ``most`` edits of a character turn each text of ``one`` into that of ``two``.

    Texts are free of the characters 0 and 1, and ``most`` is less than the length of the longer text, or 0.
    """
    near, order = np.zeros(len(one), bool), np.argsort(most, kind="stable")
    group = np.cumsum(2 * most[order] + 3) // PLACES
    for own in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
        near[own] = _within([one[i] for i in own], [two[i] for i in own], most[own])
    return near


@dataclass
class PairCounts:
    """How often pairs of neighbouring characters come in each text, by 256 kinds of pairs."""

    counts: np.ndarray

    def may_be_within(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """False where texts ``a`` and ``b`` are surely more than ``most`` edits apart: an edit changes four counts by one at most."""
        apart = np.zeros(len(a), np.int64)
        for k in range(0, len(a), 1 << 14):
            one, two = self.counts[a[k : k + (1 << 14)]], self.counts[b[k : k + (1 << 14)]]
            apart[k : k + (1 << 14)] = (np.maximum(one, two) - np.minimum(one, two)).sum(1, dtype=np.int64)
        return apart <= 4 * most


def pair_counts(texts: list[str]) -> PairCounts:
    """Counts above 255 are taken as 255, which brings texts nearer only."""
    counts = np.zeros((len(texts), 256), np.uint8)
    for k in range(0, len(texts), 1 << 10):
        codes, start, length = _runs(texts[k : k + (1 << 10)], "\0")
        kind = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(24)
        inside = (codes[:-1] != 0) & (codes[1:] != 0)
        text = np.repeat(np.arange(len(length)), length + 8)[:-1]
        found = np.bincount(text[inside] * 256 + kind[inside], minlength=256 * len(length))
        counts[k : k + len(length)] = np.minimum(found, 255).reshape(-1, 256)
    return PairCounts(counts)
