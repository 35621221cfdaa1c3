import random
import time

import numpy as np

from streamlens.llm.edits import pair_counts, within_edits


def _distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_edit_limits_equal_plain_distances():
    rng = random.Random(4)
    for letters in ("ab", "abcdefgh é漢😀", "".join(map(chr, range(200, 700)))):
        one, two = [], []
        for _ in range(300):
            text = [rng.choice(letters) for _ in range(rng.randrange(60))]
            other = list(text)
            for _ in range(rng.randrange(9)):
                at = rng.randrange(len(other) + 1)
                other[at : at + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
            one.append("".join(text))
            two.append("".join(other))
        most = np.array([max(len(a), len(b)) // rng.choice([4, 10]) for a, b in zip(one, two)])
        assert within_edits(one, two, most).tolist() == [_distance(a, b) <= k for a, b, k in zip(one, two, most)]


def test_long_texts_are_compared_quickly():
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(100_000))
    edited = "".join(c if i % 1000 else "x" for i, c in enumerate(text))
    began = time.process_time()
    assert within_edits([text, text], [edited, text[::-1]], np.array([100, 99])).tolist() == [True, False]
    assert time.process_time() - began < 5


def test_counts_of_pairs_rule_out_far_texts_only():
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh ") for _ in range(200))
    texts = [text, text[:50] + "x" + text[51:120] + text[123:], "".join(rng.choice("ijklmnop ") for _ in range(200)), ""]
    may_be = pair_counts(texts).may_be_within(np.array([0, 0, 0, 0, 3]), np.array([1, 0, 2, 3, 3]), np.array([4, 0, 20, 20, 0]))
    assert may_be.tolist() == [True, True, False, False, True]
