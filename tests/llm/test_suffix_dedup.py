"""Repeated passages against a brute-force search of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from visit_analytics.llm import suffix_dedup as S


def brute_force(documents: dict[int, str | None], length: int) -> dict[int, bytes]:
    data = {k: (t or "").encode() for k, t in documents.items()}
    windows = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    kept = {}
    for k, d in data.items():
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept[k] = bytes(np.frombuffer(d, np.uint8)[~gone])
    return kept


def made_up_documents(seed: int) -> dict[int, str | None]:
    """Random letters (made up for the test) with shared passages, copies and periodic text."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [letters(rng.randint(15, 90)) for _ in range(4)]
    documents: dict[int, str | None] = {
        k: "".join(rng.choice([letters(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(6)) for k in range(40)
    }
    documents |= {100: None, 101: "", 102: "ab" * 60, 103: "a" * 3000, 104: documents[3], 105: documents[3], 106: "short"}
    return documents


@pytest.mark.parametrize("length, max_stretches", [(20, 4096), (33, 2), (64, 3)])
def test_removes_exactly_the_repeated_bytes(spark, length, max_stretches):
    documents = made_up_documents(length)
    df = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    rows = S.remove_repeats(df, length=length, shard_bytes=2000, max_stretches=max_stretches).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == brute_force(documents, length)
    for r in rows:
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)


def test_suffixes_are_sorted_and_prefixes_exact():
    rng = random.Random(5)
    pieces = [bytes(rng.choices(b"ab", k=rng.randint(30, 80))) for _ in range(30)]
    text, length = b"".join(pieces), 25
    sizes = np.array([len(p) for p in pieces])
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    words = S.words_at(np.frombuffer(text, np.uint8))
    order = S.sort_windows(words, room, length)
    windows = [text[i : i + length] for i in order]
    assert windows == sorted(windows) and len(order) == int((room >= length).sum())
    prefixes = S.common_prefixes(words, room, order)
    for k in range(1, len(order)):
        a, b = order[k - 1], order[k]
        limit = min(room[a], room[b])
        expected = next((n for n in range(limit) if text[a + n] != text[b + n]), limit)
        assert prefixes[k] == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert S.remove_repeats(df).count() == 0
