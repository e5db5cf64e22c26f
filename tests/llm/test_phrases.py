"""Phrases against direct counts of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from visit_analytics.llm import phrases as P
from visit_analytics.llm.blocks import text_blocks


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def brute_force(rows: list[tuple], least: int, longest: int, percent: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        count = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            count.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        found = []
        for p, a in count.items():
            if len(p) < 2 or a < least:
                continue
            longer = [c for q, c in count.items() if len(q) > len(p) and c >= least
                      and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * c >= percent * a for c in longer):
                continue
            score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7)])
def test_matches_direct_counts(spark, longest, top):
    rng = random.Random(longest)
    words = ["New", "new", "York", "city", "hall", "É", "é", "the", "of", "a-b", "x y", "ÀB"]
    # Made-up word salad with odd separators, so that many sequences repeat.
    text = lambda: "".join(rng.choices(words, [9, 3, 8, 5, 4, 1, 1, 9, 9, 1, 1, 1])[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " \x0b "])
                           for _ in range(rng.randint(0, 60)))
    rows = [(k, rng.choice(["en", "de", None, "und", ""]), text()) for k in range(150)]
    rows += [(900, "en", None), (901, "fr", ""), (902, "fr", None), (903, "en", "new york " * 400), (903, "en", "new york " * 400)]
    df = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, lang string, text string, phrase string")
    got = P.mine_phrases(df, least=10, longest=longest, top=top).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10, longest, 50, top)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    for _ in range(30):
        runs = []
        for _ in range(rng.integers(1, 12)):
            keys, counts = np.unique(rng.zipf(1.3, 400).astype(np.uint32) % 5000, return_counts=True)
            runs.append((keys.astype(np.uint32), counts.astype(np.int32)))
        total: Counter = Counter()
        for keys, counts in runs:
            total.update(dict(zip(keys.tolist(), counts.tolist())))
        kept = P.frequent_keys(runs, 10)
        assert {k for k, c in total.items() if c >= 10} <= set(kept.tolist())
        # It is a summary: far fewer keys stay than there are.
        assert len(kept) <= sum(total.values()) // 10 + 1


def test_counts_do_not_depend_on_blocks_and_parts(spark):
    rows = [(k, "en", f"one two three w{k % 7} four, one two") for k in range(300)]
    df = spark.createDataFrame(rows, "id long, label string, text string")
    expected = sorted(map(tuple, P.phrase_counts(text_blocks(df), 3, 40).collect()))
    small = P.phrase_counts(text_blocks(df, block_bytes=500), 3, 40, part_bytes=400)
    assert sorted(map(tuple, small.collect())) == expected
    assert ("en", "one two", 2, 600) in expected and ("en", "", 0, 2100) in expected


def test_empty_table(spark):
    assert P.mine_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
