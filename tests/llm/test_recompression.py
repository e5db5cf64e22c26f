"""Passages shared with earlier documents against a brute-force search of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from visit_analytics.llm import recompression as R
from visit_analytics.llm.blocks import Block


def brute_force(rows: list[tuple[int, str | None]], window: int) -> list[tuple]:
    words = [(k, re.findall("[^\x20\x09-\x0d]+", t or "")) for k, t in rows]
    first: dict[tuple, int] = {}
    for k, w in words:
        for i in range(len(w) - window + 1):
            first[tuple(w[i : i + window])] = min(k, first.get(tuple(w[i : i + window]), k))
    out = []
    for k, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < k:
                gone[i : i + window] = [True] * window
        out.append((k, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out)


def made_up_documents(seed: int) -> list[tuple[int, str | None]]:
    """Random words (made up for the test) with shared passages, whole copies, runs and repeated phrases."""
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choices(["a", "b", "é", "B", "cc", "d.", "e f"], k=n))
    passages = [some(rng.randint(3, 60)) for _ in range(12)] + ["a " * 40, "a b " * 25, "a a b " * 20]
    rows: list[tuple[int, str | None]] = [
        (rng.randint(0, 10**12), rng.choice(["", "\n"]).join(rng.choice([some(rng.randint(0, 30)), rng.choice(passages)]) + rng.choice([" ", "  \t", "\r\n"]) for _ in range(6)))
        for _ in range(120)
    ]
    rows += [(5, None), (6, ""), (7, " \n\t "), (8, rows[0][1]), (9, rows[0][1]), (10, "a " * 2000), (11, "a " * 2500), (12, "short one")]
    # A repeated row: neither has a smaller id.
    return rows + [(13, "zz " + some(40)), (13, "zz " + some(40))] + rows[-1:]


@pytest.mark.parametrize("window", [2, 6, 13, 31])
def test_removes_exactly_the_shared_words(spark, window, monkeypatch):
    rows = made_up_documents(window)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    monkeypatch.setattr(R, "text_blocks", lambda d: text_blocks(d, block_bytes=3000))
    found = R.remove_shared_passages(df, window=window, part_bytes=5000).collect()
    got = sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in found)
    assert got == brute_force(rows, window)


text_blocks = R.text_blocks


def test_equal_windows_have_equal_keys():
    """Whatever stands around a window, the symbols that it decides are the same."""
    rng = random.Random(4)
    for _ in range(200):
        inner = rng.choices("ab", [3, 1], k=13) if rng.random() < 0.5 else rng.choices("abcdefgh", k=13)
        texts = [" ".join([*rng.choices("abc", k=rng.randint(0, 9)), *inner, *rng.choices("abc", k=rng.randint(0, 9))]) for _ in range(3)]
        keys = set()
        for text in texts:
            data = text.encode()
            found = R.Windows(Block(None, np.array([1]), np.array([len(data)]), data), 13)
            words = text.split()
            keys.add(next(int(found.keys[i]) for i in range(len(found.begins)) if words[i : i + 13] == inner))
        assert len(keys) == 1


def test_empty_table(spark):
    assert R.remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
