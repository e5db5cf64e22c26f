"""Quality rules, BPE coding and the n-gram join against plain definitions."""

from __future__ import annotations

import random
from collections import Counter

from visit_analytics.llm import bpe, ngram_join, quality

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c a b c a b", "x\nx\n\ny x", "# * $ <a> | & %", "the the the the"]


def counts_by_definition(text: str) -> tuple[int, ...]:
    for white in "\t\n\v\f\r":
        text = text.replace(white, "\n" if white == "\n" else " ")
    words = text.split()  # made-up texts hold ASCII white space only
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.split()]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(repeated)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choices(["aé", "b", "cc#", "d\n", "longer"], k=rng.randint(1, 120))) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "kept")
    rows = quality.judge_documents(df.withColumnRenamed("kept", "doc_id")).collect()
    kept = set()
    for r in rows:
        expected = counts_by_definition(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        document = quality.Document(texts[r.doc_id] or "")
        assert r.kept == (not any(rule.fails(document) for rule in quality.RULES))
        kept |= {r.doc_id} if r.kept else set()
    assert {r.kept for r in quality.filter_documents(df.withColumnRenamed("text", "t"), "t").collect()} == kept


def test_cascade_order_prefers_cheap_rejections():
    a, b, c = (quality.Rule(name, lambda d: False) for name in "abc")
    order = quality.order_rules([a, b, c], {a: 5, b: 5, c: 0}, {a: 2.0, b: 1.0, c: 0.1})
    assert [r.name for r in order] == ["b", "a", "c"]


def test_bpe_in_chunks_equals_encoding_in_one_go(spark):
    rng = random.Random(2)
    parts = ["word", " the", "'s", "!!'", "  ", "\n\n", " 12", "é", "日本", "\t", "🙂", "a" * 90]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(60)] + ["z" * 2000, " " * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = bpe.rank_file()
    encoded = bpe.encode_documents(df, path, chunk_chars=64, overlap_chars=24)
    rows = bpe.decode_documents(encoded, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == bpe.encoding(path).encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def made_up_copies(seed: int) -> dict[int, str | None]:
    """Random words (made up for the test) with copies that differ in some words."""
    rng = random.Random(seed)
    documents: dict[int, str | None] = {}
    for _ in range(12):
        base = rng.choices([f"w{k}" for k in range(500)], k=rng.randint(30, 200))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            documents[len(documents)] = " ".join(copy)
    return documents | {1000 + k: t for k, t in enumerate(ODD_TEXTS)}


def test_similarity_join_finds_every_link(spark):
    documents = made_up_copies(4)

    def grams(text: str | None) -> frozenset:
        words = (text or "").lower().split()
        n = min(5, len(words))
        return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else frozenset()

    sets = {d: grams(t) for d, t in documents.items()}
    alike = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    group = {d: d for d in documents}
    for a in sorted(documents):
        for b in sorted(documents):
            if a < b and alike(sets[a], sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    df = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    for members in (2048, 5):  # the second splits buckets over several tasks
        rows = ngram_join.join_documents(df, max_members=members, tolerance=1e-6).collect()
        assert {r.doc_id: r.class_id for r in rows} == group
        for r in rows:
            others = {s for s in sets.values() if s != sets[r.doc_id]}
            assert r.n_links == sum(alike(sets[r.doc_id], s) for s in others)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_documents(df).count() == 0
    assert bpe.encode_documents(df, bpe.rank_file()).count() == 0
    assert ngram_join.join_documents(df).count() == 0


def test_links_at_the_threshold_are_kept(spark):
    """Pairs of made-up texts whose similarity is exactly the threshold of 0.8."""
    rows = []
    for k in range(1500):
        words = [f"w{k}x{n}" for n in range(54)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:44]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.join_documents(df).collect()}
    assert found == {d: (d - d % 2, 1) for d in range(3000)}
