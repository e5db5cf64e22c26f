"""Find benchmark items that leaked into documents, edited copies included.

Edit distance is costly to search by, Hamming distance is cheap. The CGK random
walk reads a word sequence with a pointer: every step writes the word under the
pointer, then a random function of step and word decides whether the pointer
moves on. Two sequences with few edits soon read the same words at the same
steps again, so their walks differ in few places.

Each document is read through windows that start every ``STRIDE`` words. Every
item is embedded from each word that can begin an intact part of it, so whatever
is cut off or reworded, one of its walks starts where a window starts. Repeated
samples of a few steps, drawn from walks as long as the rest of the item, are
looked up among the items' samples. The repetitions give the recall; exact edit
distance then decides every candidate.

Benchmarks are compared in blocks of bounded size, each against all documents.

Defined results for odd input: case and punctuation do not matter; null and
empty texts match nothing; items under ``min_words`` words are too short to tell
an edited copy from chance, so only exact copies of them are reported; equal items
are each reported; a document that holds an item several times gets one row with the closest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import ALPHANUMERIC, mix64, texts, word_hashes

STRIDE = 8
WALKS, SAMPLES, PLACES = 4, 8, 4
# What is left of an item from a start on is rounded down to one of these; long items have parts of the largest all over.
SIZES = (5, 8, 16, 32)
STEPS = SIZES[-1] * 3 // 2
FILTER_BITS = 22


def words_of(text: str) -> np.ndarray:
    return word_hashes(text, ALPHANUMERIC)


@lru_cache(maxsize=1)
def sampled_steps() -> np.ndarray:
    """Steps of each sample, for every (size, walk, sample): one from each part of the size's walk.

    Neighbouring steps often read the same word, so they are drawn apart.
    """
    draws = np.random.default_rng(20).random((len(SIZES), WALKS, SAMPLES, PLACES))
    part = np.array(SIZES)[:, None, None, None] * 1.5 / PLACES
    return ((np.arange(PLACES) + draws) * part).astype(np.int64)


def walk(words: np.ndarray, starts: np.ndarray, number: int, steps: int) -> np.ndarray:
    """What walk ``number`` writes at each step from every start, as (steps, starts).

    ``starts`` are sorted. After the end of ``words`` its last word, a filler, goes on.
    """
    out = np.empty((steps, len(starts)), np.uint64)
    if len(starts):
        # Only the words within reach; the last one repeats for walks that pass the end.
        words = words[starts[0] : starts[-1] + steps]
        words = np.append(words, np.full(steps, words[-1]))
        at = starts - starts[0]
    for step in range(steps if len(starts) else 0):
        if step % 64 == 0:
            moves = mix64(words + np.uint64(1000 * number + step))
        np.take(words, at, out=out[step], mode="wrap")
        at += ((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).view(np.int64)
    return out


def sample_keys(written: np.ndarray, size: int, number: int) -> Iterator[np.ndarray]:
    """One key per start for every sample of a walk at one size."""
    for sample, steps in enumerate(sampled_steps()[size, number]):
        key = np.full(written.shape[1], size * 10_000 + number * 100 + sample, np.uint64)
        for step in steps:
            key = (key ^ written[step]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        yield key


def run_keys(words: np.ndarray, n: int) -> np.ndarray:
    """One key for every run of ``n`` words."""
    key = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for k in range(n):
        key = (key ^ words[k : k + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key


class ItemIndex:
    """Samples of a block of items, and their words for the exact comparison."""

    def __init__(self, items: tuple[tuple[int, str], ...], min_words: int, max_edit_share: float):
        self.items = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if len(w)]
        self.limits = [int(max_edit_share * len(w)) if len(w) >= min_words else 0 for _, w in self.items]
        self.masks: list[dict[int, int]] = []
        for _, words in self.items:
            masks: dict[int, int] = {}
            for place, word in enumerate(words.tolist()):
                masks[word] = masks.get(word, 0) | 1 << place
            self.masks.append(masks)
        # Items lie in one array, with fillers after each for walks that pass its end.
        lengths = np.array([len(w) for _, w in self.items], np.int64)
        begins = np.cumsum(lengths + STEPS) - lengths - STEPS
        padded = np.concatenate([np.zeros(0, np.uint64), *(p for _, w in self.items for p in (w, np.zeros(STEPS, np.uint64)))])
        # Parts of the largest size cover a long item; with all edits at the front, a window starts within STRIDE words after them.
        last = np.maximum(lengths - SIZES[-1], np.array(self.limits, np.int64) + STRIDE - 1)
        count = np.where(lengths < min_words, 0, np.minimum(last + 1, lengths))
        self.item = np.repeat(np.arange(len(self.items)), count)
        self.offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = np.arange(len(self.item))
        starts = begins[self.item] + self.offset
        fits = np.searchsorted(SIZES, lengths[self.item] - self.offset, side="right") - 1
        self.sizes = np.unique(fits[fits >= 0]).tolist()
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number in range(WALKS if self.sizes else 0):
            written = walk(padded, starts, number, STEPS)
            for size in self.sizes:
                for key in sample_keys(written[:, fits == size], size, number):
                    keys.append(key)
                    owners.append(owner[fits == size])
        key, owner = np.concatenate(keys), np.concatenate(owners)
        by = np.argsort(key, kind="stable")
        self.keys, self.owners = key[by], owner[by]
        # Most windows share no sample with any item; a bit table rules them out quickly.
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        # Short items by length: the key of all their words, and who has it.
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, (_, w) in enumerate(self.items):
            if len(w) < min_words:
                self.short.setdefault(len(w), {}).setdefault(int(run_keys(w, len(w))[0]), []).append(k)

    def exact_copies(self, words: np.ndarray) -> np.ndarray:
        """(start, start, item) wherever ``words`` hold a short item."""
        found = []
        for n, items in self.short.items():
            keys = run_keys(words, n)
            for at in np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64))).tolist():
                found += [(at, at, item) for item in items[int(keys[at])]]
        return np.array(found, np.int64).reshape(-1, 3)

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """(window, start of the item in ``words``, item) wherever a window and an item share a sample."""
        found = []
        steps = SIZES[self.sizes[-1]] * 3 // 2 if self.sizes else 0
        for number in range(WALKS if steps else 0):
            written = walk(words, starts, number, steps)
            for size in self.sizes:
                for key in sample_keys(written, size, number):
                    hit = np.flatnonzero(self.seen[key >> np.uint64(64 - FILTER_BITS)])
                    low = np.searchsorted(self.keys, key[hit], "left")
                    count = np.searchsorted(self.keys, key[hit], "right") - low
                    hit, low, count = hit[count > 0], low[count > 0], count[count > 0]
                    if len(hit):
                        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                        owner = self.owners[np.repeat(low, count) + place]
                        window = np.repeat(starts[hit], count)
                        found.append(np.stack([window, window - self.offset[owner], self.item[owner]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)

    def closest(self, item: int, words: list[int]) -> tuple[int, int]:
        """(edits, end) of the part of ``words`` nearest to an item, by bit-parallel edit distance."""
        masks, n = self.masks[item], len(self.items[item][1])
        full, top = (1 << n) - 1, 1 << (n - 1)
        up, down, edits = full, 0, n
        best = (n, 0)
        for end, word in enumerate(words, 1):
            equal = masks.get(word, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            right, left = down | (full & ~(diagonal | up)), up & diagonal
            edits += bool(right & top) - bool(left & top)
            right, left = right << 1 & full, left << 1 & full
            up, down = left | (full & ~(diagonal | right)), right & diagonal
            best = min(best, (edits, end))
        return best


@lru_cache(maxsize=2)
def item_index(items: tuple[tuple[int, str], ...], min_words: int, max_edit_share: float) -> ItemIndex:
    """The index of a block of items, built once per worker process."""
    return ItemIndex(items, min_words, max_edit_share)


def find_in_document(index: ItemIndex, words: np.ndarray, candidates: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(item_id, item words, edits, last word) of the items that a document holds.

    ``candidates`` are (start, item) pairs sorted by start.
    """
    passages: dict[int, list[list[int]]] = {}
    for start, item in candidates.tolist():
        n, limit = len(index.items[item][1]), index.limits[item]
        first, last = max(0, start - limit), start + n + limit
        held = passages.setdefault(item, [])
        if held and first <= held[-1][1]:
            held[-1][1] = last
        else:
            held.append([first, last])
    found = []
    for item, held in passages.items():
        best = None
        for first, last in held:
            part = words[first:last].tolist()
            # Every distinct word of the item that the passage lacks costs an edit.
            if len(index.masks[item].keys() - set(part)) <= index.limits[item]:
                edits, end = index.closest(item, part)
                if edits <= index.limits[item]:
                    best = min(best or (edits, first + end), (edits, first + end))
        if best:
            found.append((index.items[item][0], len(index.items[item][1]), *best))
    return found


def _search(docs: DataFrame, items: tuple[tuple[int, str], ...], min_words: int, max_edit_share: float) -> DataFrame:
    names = ["id", "item_id", "item_words", "n_edits", "last_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = item_index(items, min_words, max_edit_share)

        def search(held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            # Documents lie in one array with a filler word after each.
            sizes = np.array([len(w) + 1 for _, w in held])
            begins = np.cumsum(sizes) - sizes
            words = np.concatenate([part for _, w in held for part in (w, np.zeros(1, np.uint64))])
            starts = np.concatenate([np.arange(b, b + n - 1, STRIDE) for b, n in zip(begins, sizes)])
            found = [index.candidates(words, starts[k : k + 5_000]) for k in range(0, len(starts), 5_000)]
            hits = np.concatenate([*found, index.exact_copies(words)])
            # An item may begin before its document; the window that found it does not.
            owner = np.searchsorted(begins, hits[:, 0], side="right") - 1
            hits = np.unique(np.stack([owner, hits[:, 1] - begins[owner], hits[:, 2]], axis=1), axis=0)
            rows = []
            for own in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1) if len(hits) else []:
                key, words_held = held[own[0, 0]]
                rows += [(key, *hit) for hit in find_in_document(index, words_held, own[:, 1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            held, size = [], 0
            for key, text in zip(batch.column("id").to_pylist(), texts(batch)):
                words = words_of(text)
                if len(words):
                    held.append((key, words))
                    size += len(words)
                if size >= 500_000:
                    yield from search(held)
                    held, size = [], 0
            if held:
                yield from search(held)

    return docs.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    min_words: int = 12, max_edit_share: float = 0.2, block_chars: int = 2_000_000,
) -> DataFrame:
    """``key``, ``item_id``, ``item_words``, ``n_edits`` and ``last_word`` of every leaked item.

    An item (item_id, text) has leaked into a document that holds a passage within
    ``max_edit_share`` word edits per item word, or, if it has under ``min_words``
    words, an exact copy. ``block_chars`` bounds what of the
    benchmark is held in memory at once.
    """
    source = docs.select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search(source, tuple(sorted((r.item_id, r.text) for r in rows)), min_words, max_edit_share)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", key)
