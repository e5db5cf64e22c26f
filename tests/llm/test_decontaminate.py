"""Leaks with planted edits: recall, exact distances, and clean documents left alone."""

from __future__ import annotations

import random

from visit_analytics.llm import decontaminate as D


def edit_distance_within(item: list[str], words: list[str]) -> int:
    """Fewest edits between the item and any part of the words (plain dynamic program)."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def made_up_case(seed: int):
    """Random words (made up for the test); half of the documents hold an edited item."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and"] * 40 + [f"w{k}" for k in range(600)]
    some = lambda n: rng.choices(vocabulary, k=n)
    items = {k: some(rng.randint(15, 60)) for k in range(60)}
    documents, planted = {}, {}
    for d in range(400):
        words = some(rng.randint(0, 300))
        if d % 2:
            k = rng.randrange(60)
            copy = list(items[k])
            for _ in range(rng.randint(0, len(copy) // 5)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = some(rng.randint(0, 1))
            at = rng.randint(0, len(words))
            words[at:at] = copy
            planted[d] = k
        documents[d] = words
    return items, documents, planted


def test_recall_and_distances(spark):
    items, documents, planted = made_up_case(3)
    docs = spark.createDataFrame([(d, " ".join(w).title() + ".") for d, w in documents.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_edits for r in D.find_leaks(docs, bench, block_chars=4000).collect()}
    for (d, k), edits in found.items():
        assert edits == edit_distance_within(items[k], documents[d]) <= len(items[k]) // 5
    true = {(d, k) for d, k in planted.items() if edit_distance_within(items[k], documents[d]) <= len(items[k]) // 5}
    assert len(true) > 150 and len(true & set(found)) >= 0.95 * len(true)
    assert {d for d, _ in found} <= set(planted)


def test_leaks_with_all_edits_at_one_end(spark):
    """Made-up items that lost, or have reworded, a fifth of their words at the start or end."""
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {k: some(15 + k % 90) for k in range(180)}
    documents = {}
    for k, item in items.items():
        cut = len(item) // 5
        for form, copy in enumerate((item[cut:], some(cut) + item[cut:], item[:-cut], item[:-cut] + some(cut))):
            documents[4 * k + form] = some(rng.randint(0, 50)) + copy + some(rng.randint(0, 50))
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in documents.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in D.find_leaks(docs, bench).collect()}
    for form in range(4):
        assert sum((4 * k + form, k) in found for k in items) >= 0.98 * len(items)


def test_short_items_match_exactly(spark):
    texts = ["so: what is the capital of france? paris", "what is a capital of france", "what is the", "capital of france"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Paris"), (3, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.item_words, r.n_edits, r.last_word) for r in D.find_leaks(docs, bench).collect())
    assert found == [(0, 1, 6, 0, 7), (0, 2, 1, 0, 8)]


def test_odd_rows(spark):
    item = " ".join(f"word{k}" for k in range(20))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, item), (4, item + " " + item)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short"), (None, item)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.n_edits) for r in D.find_leaks(docs, bench).collect())
    assert found == [(3, 7, 0), (3, 8, 0), (4, 7, 0), (4, 8, 0)]
    assert D.find_leaks(docs.limit(0), bench).count() == 0
    assert D.find_leaks(docs, bench.limit(0)).count() == 0
