"""Group words with their likely right spelling: near words, the common form, and where forms lead.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such an edit changes letter counts by two at most: one letter more, one
less, or one of each. So the words of each length are kept in k-d trees over their
letter counts, and a word looks through the box around its own counts in the tree
of its length and of the next one. Only what lies in the box is compared letter by
letter.

The upper part of every tree is grown on the session's driver from a bounded sample
of the words and deals all words to cells; a task grows the rest of the tree for its
cells. Words with equal counts cannot be told apart by a tree: a cell of many such
words is divided by hash, and searched in all its pieces.

Defined results for odd input: null and empty texts have no words; repeated rows
count each time.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import grouped_rows, materialize, texts

# Letters are a to z and U+00C0 to U+00FF, all of which have one byte in Latin-1.
LETTERS = 26 + 64
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = np.arange(26)
_LETTER[192:256] = np.arange(26, LETTERS)

SAMPLE_WORDS = 100_000
CELL_WORDS = 8_000
LEAF_WORDS = 12
PAIRS_AT_ONCE = 1 << 20


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` for runs of letters with enough letters and occurrences; A to Z count as a to z."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in texts(batch):
                # Bytes lower-case ASCII letters only.
                held.update(run.findall(value.encode().lower().decode()))
                if len(held) > 200_000:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    found = docs.select(docs[text].alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row; 255 stands for more, which only widens a search."""
    at = _LETTER[codes] + np.arange(len(codes))[:, None] * LETTERS
    return np.minimum(np.bincount(at.ravel(), minlength=len(codes) * LETTERS), 255).astype(np.uint8).reshape(-1, LETTERS)


@dataclass
class Tree:
    """A k-d tree: inner nodes send counts up to ``cut`` of letter ``axis`` to ``below``, others to the node after it."""

    axis: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    members: list[np.ndarray] = field(default_factory=list)

    def search(self, counts: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) wherever a leaf may hold counts with ``more`` letters added and ``less`` taken away, 0 or 1 each."""
        axis, cut, below = (np.array(x) for x in (self.axis, self.cut, self.below))
        row, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        up, down = np.full(len(counts), more, np.int8), np.full(len(counts), less, np.int8)
        found = []
        while len(row):
            leaf = below[node] < 0
            found.append((row[leaf], node[leaf]))
            row, node, up, down = row[~leaf], node[~leaf], up[~leaf], down[~leaf]
            value, limit = counts[row, axis[node]].astype(np.int16), cut[node]
            side = (value > limit).astype(np.int64)
            # The other side is one letter away, and that letter is then spent.
            rise, fall = (value == limit) & (up > 0), (value == limit + 1) & (down > 0)
            row, node, up, down = (
                np.concatenate(x) for x in (
                    (row, row[rise], row[fall]),
                    (below[node] + side, below[node[rise]] + 1, below[node[fall]]),
                    (up, up[rise] - 1, up[fall]),
                    (down, down[rise], down[fall] - 1),
                )
            )
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (row, node)


def grow(counts: np.ndarray, leaf_size: int) -> Tree:
    """Divide rows of letter counts, each time by the letter and count that halves them best."""
    tree = Tree()

    def add(members: np.ndarray) -> None:
        for values, new in ((tree.axis, 0), (tree.cut, 0), (tree.below, -1), (tree.members, members)):
            values.append(new)

    add(np.arange(len(counts)))
    node = 0
    while node < len(tree.axis):
        members = tree.members[node]
        if len(members) > leaf_size:
            here = counts[members]
            limits = np.stack([np.full(LETTERS, t) for t in range(3)] + [np.median(here, axis=0).astype(np.int64)])
            share = np.stack([(here <= t).mean(axis=0) for t in limits])
            share[share == 1] = 0
            best = np.unravel_index(np.argmin(np.abs(share - 0.5)), share.shape)
            if 0 < share[best]:
                axis, cut = int(best[1]), int(limits[best])
                tree.axis[node], tree.cut[node], tree.below[node] = axis, cut, len(tree.axis)
                low = here[:, axis] <= cut
                add(members[low])
                add(members[~low])
                tree.members[node] = members[:0]
        node += 1
    return tree


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row by row one edit turns ``a`` into ``b``, which is as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def search_cell(stored: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of ``asking``, row of ``stored``) for words one edit apart; ``stored`` may be one letter longer."""
    tree = grow(letter_counts(stored), LEAF_WORDS)
    sizes = np.array([len(m) for m in tree.members])
    begins, members = np.cumsum(sizes) - sizes, np.concatenate(tree.members)
    row, leaf = tree.search(letter_counts(asking), 1, int(stored.shape[1] == asking.shape[1]))
    ends = np.cumsum(sizes[leaf])
    at = 0
    while at < len(row):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        n = sizes[leaf[at:stop]]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = np.repeat(row[at:stop], n), members[np.repeat(begins[leaf[at:stop]], n) + inside]
        hit = one_edit_apart(asking[a], stored[b])
        yield a[hit], b[hit]
        at = stop


@dataclass
class Cells:
    """The upper tree of one word length: for each leaf its first cell and number of pieces."""

    tree: Tree
    first: np.ndarray
    pieces: np.ndarray


def plan_cells(words: DataFrame, cell_words: int, sample_words: int) -> dict[int, Cells]:
    """Upper trees by word length, from a sample of about ``sample_words`` words at most."""
    total = words.count()
    step = max(1, -(-total // sample_words))
    sample = [r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(step)) == 0).select("word").toLocalIterator()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    cells, used = {}, 0
    for length, some in sorted(by_length.items()):
        tree = grow(letter_counts(letters_of(some)), max(1, cell_words // step))
        pieces = np.array([max(1, -(-len(m) * step // (2 * cell_words))) for m in tree.members])
        tree.members = []
        cells[length] = Cells(tree, used + np.cumsum(pieces) - pieces, pieces)
        used += int(pieces.sum())
    return cells


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """``word``, ``near`` and the ``near_n`` of the latter for words (word, n) one edit apart, both ways."""
    planned = plan_cells(words, cell_words, sample_words)
    # A length that the sample missed has few words: one cell is enough.
    rest = 1 + max((int(c.first[-1] + c.pieces[-1]) for c in planned.values()), default=0)

    def cells_of(length: int) -> Cells:
        return planned.get(length) or Cells(Tree([0], [0], [-1]), np.array([rest + length]), np.array([1]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths).tolist():
                here = np.flatnonzero(lengths == length)
                counts = letter_counts(letters_of(words[here].tolist()))
                own, longer = cells_of(length), cells_of(length + 1)
                row, leaf = own.tree.search(counts, 0, 0)
                piece = np.array([zlib.crc32(words[here[r]].encode()) for r in row.tolist()]) % own.pieces[leaf]
                out = [(row, own.first[leaf] + piece, np.full(len(row), length), False)]
                for cells, size, less in ((own, length, 1), (longer, length + 1, 0)):
                    row, leaf = cells.tree.search(counts, 1, less)
                    times = cells.pieces[leaf]
                    piece = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    out.append((np.repeat(row, times), np.repeat(cells.first[leaf], times) + piece, np.full(times.sum(), size), True))
                for row, cell, size, asks in out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell, pa.int64()), pa.array(size, pa.int32()), pa.array([asks] * len(row), pa.bool_()),
                         pa.array(words[here[row]], pa.string()), pa.array(n[here[row]], pa.int64())],
                        ["cell", "size", "asks", "word", "n"],
                    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, ["cell", "size"]):
            size = group.column("size")[0].as_py()
            words, n, asks = (group.column(c).to_numpy() for c in ("word", "n", "asks"))
            lengths = np.array([len(w) for w in words], np.int64)
            stored = np.flatnonzero(~asks)
            if not len(stored):
                continue
            codes = letters_of(words[stored].tolist())
            for length in (size - 1, size):
                asking = np.flatnonzero(asks & (lengths == length))
                if not len(asking):
                    continue
                for a, b in search_cell(codes, letters_of(words[asking].tolist())):
                    a, b = asking[a], stored[b]
                    if length < size:
                        # Words of one length find each other; here only the shorter one looks.
                        a, b = np.concatenate([a, b]), np.concatenate([b, a])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(n[b], pa.int64())],
                        ["word", "near", "near_n"],
                    )

    dealt = words.mapInArrow(deal, "cell bigint, size int, asks boolean, word string, n bigint")
    return (
        dealt.repartition("cell").sortWithinPartitions("cell", "size")
        .mapInArrow(search, "word string, near string, near_n bigint")
    )


def follow_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``: where chains of (word, form) of up to ``longest`` steps end; each round doubles the steps."""
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, longest))))):
        links = materialize(links)
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links


def group_variants(
    docs: DataFrame, text: str = "text", min_letters: int = 6, least: int = 5, ratio: int = 5, **cells: int
) -> DataFrame:
    """Every word with its more common spelling: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (of several the first in code-point
    order) if it occurs at least ``ratio`` times as often, ``root`` the end of the
    chain of forms, the word itself if it has none.
    """
    words = materialize(count_words(docs, text, min_letters, least))
    near = near_words(words, **cells).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    common = -F.col("best.n") >= F.col("n") * ratio
    known = materialize(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    ))
    # Counts grow by the ratio with every step, which bounds the length of a chain.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(known.where("form is not null"), int(math.log(max(1, most / least), ratio)) + 1)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
