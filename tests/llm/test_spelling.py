"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from visit_analytics.llm import spelling as S


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None], ratio: int) -> list[tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(around[w]), n[form[w]] if form[w] else 0) for w in n)


@pytest.mark.parametrize("cells", [{}, {"cell_words": 20}, {"cell_words": 6, "sample_words": 40}])
def test_matches_all_pairs(spark, cells):
    rng = random.Random(7)
    base = ["".join(rng.choices("abcdeÉéß", k=rng.randint(5, 11))) for _ in range(60)] + ["Banana", "aaaaaa", "÷÷÷÷÷÷×", "abcdefgh" * 40]

    def word() -> str:  # made up for the test: words with typing errors, some of them twice
        w = rng.choice(base[: rng.choice([5, 20, 64])])
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            at = rng.randint(0, len(w))
            w = w[:at] + rng.choice(["", "a", "É"]) + w[at + rng.randint(0, 1) :]
        return w

    texts: list[str | None] = [rng.choice([" ", "1", "-", "Ÿ"]).join(word() for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "short", "listen silent enlist tinsel inlets " * 6]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in S.group_variants(df, ratio=2, **cells).collect())
    assert got == brute_force(texts, 2)


def test_words_with_equal_letters_fill_several_cells(spark):
    """Anagrams have one vector of counts, so only their hash can divide them."""
    rng = random.Random(1)
    words = sorted({"".join(rng.sample("abcdefgh", 8)) for _ in range(300)} | {"".join(rng.sample("abcdefgh", 7)) for _ in range(300)})
    cells = S.plan_cells(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), 10, 10**6)
    assert max(cells[8].pieces) > 5
    found = S.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), cell_words=10).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if near(a, b))


def test_chains_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(9)], "word string, form string")
    assert {r.root for r in S.follow_forms(links, 9).collect()} == {"w9"}


def test_search_compares_a_small_part(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(97, 117, (20000, 8)).astype(np.uint8)
    counts = S.letter_counts(codes)
    tree = S.grow(counts, 12)
    row, leaf = tree.search(counts[:500], 1, 1)
    assert sum(len(tree.members[k]) for k in leaf.tolist()) < 0.05 * 500 * len(codes)


def test_empty_table(spark):
    assert S.group_variants(spark.createDataFrame([], "text string")).count() == 0
