"""Remove passages that an earlier document holds too, by recompression of word sequences.

Recompression shortens a sequence in rounds: runs of one symbol become a symbol,
then neighbouring pairs of a left and a right symbol do. A symbol's name depends on
what it stands for only, so all tasks agree on names, and equal passages get equal
symbols except near their ends, where the text around them has a say. For every
symbol the words that decided on it are known.

Two exchanges between blocks of documents name and compare what the rounds leave:

1. Every window of ``window`` words is known by the symbols that its own words
   decided. Equal windows have equal symbols there, so a window whose symbols no
   other document has is unique. Most text ends here.
2. The other windows are compared as a whole, by names 128 bits wide. Each block
   learns which of its windows start in a document with a smaller id.

Defined results for odd input: null texts are empty; texts shorter than a window
lose nothing; repeats within one document stay, as do rows with one id. A task
holds one text at a time, and needs about 30 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.blocks import PART_BYTES, Block, ask, blocks_in, part_count, rows_by_part, text_blocks, to_parts
from visit_analytics.llm.common import NOT_WHITE, materialize, mix64, runs_of, span_hashes

ROUNDS = 2
_PAIR, _RUN, _SIDE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass
class Symbols:
    """Symbols in text order: names, whether a document starts there, and the words that decided on each."""

    names: np.ndarray
    opens: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """``low`` of each symbol's left neighbour and ``high`` of its right one.

        Beyond a document's ends any word could follow elsewhere, so no window holds what decides there.
        """
        before, after = np.empty_like(self.low), np.empty_like(self.high)
        before[1:], after[:-1] = self.low[:-1], self.high[1:]
        first = np.flatnonzero(self.opens)
        last = np.append(first[1:], len(self.names)) - 1
        before[first], after[last] = self.low[first] - 1, self.high[last] + 1
        return before, after


def name_runs(s: Symbols) -> Symbols:
    """Replace every run of one symbol by a symbol; who neighbours it decides where the run ends."""
    head = np.ones(len(s.names), bool)
    head[1:] = (s.names[1:] != s.names[:-1]) | s.opens[1:]
    at = np.flatnonzero(head)
    count = np.diff(at, append=len(head))
    before, after = s.around()
    names = np.where(count > 1, mix64(s.names[at] * _RUN + count.astype(np.uint64)), s.names[at])
    return Symbols(names, s.opens[at], before[at], after[at + count - 1])


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """Replace every left symbol and the right symbol after it by one; names are dealt to sides by hash."""
    right = (mix64(s.names ^ (_SIDE * np.uint64(turn + 1))) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(right), bool)
    pair[:-1] = ~right[:-1] & right[1:] & ~s.opens[1:]
    second = np.zeros(len(right), bool)
    second[1:] = pair[:-1]
    before, after = s.around()
    names, low, high = s.names.copy(), np.where(right, before, s.low), np.where(right, s.high, after)
    at = np.flatnonzero(pair)
    names[at] = mix64(s.names[at] * _PAIR + s.names[at + 1])
    low[at], high[at] = s.low[at], s.high[at + 1]
    keep = ~second
    return Symbols(names[keep], s.opens[keep], low[keep], high[keep])


class Windows:
    """All windows of a block's documents, known by the symbols that they decide."""

    def __init__(self, block: Block, window: int):
        self.text = block.joined()
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.ends = runs_of(NOT_WHITE[data])
        self.words = span_hashes(data, self.starts, self.ends)
        self.window = window
        n = len(self.words)
        # Words of document k lie between bounds k and k + 1.
        self.bounds = np.append(0, np.searchsorted(self.starts, block.ends + np.arange(len(block.ends))))
        self.document = np.repeat(np.arange(len(block.ends), dtype=np.int32), np.diff(self.bounds))
        self.begins = np.flatnonzero(np.arange(window, n + window) <= self.bounds[1:][self.document]) if n else np.zeros(0, np.int64)
        self.keys = self._keys() if len(self.begins) else np.zeros(0, np.uint64)

    def _keys(self) -> np.ndarray:
        n = len(self.words)
        opens = np.zeros(n, bool)
        opens[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        symbols = Symbols(self.words, opens, np.arange(n), np.arange(1, n + 1))
        for turn in range(ROUNDS):
            symbols = name_pairs(name_runs(symbols), turn)
        # Symbols from the first that nothing before the window decides to the last that nothing after it does.
        first = np.cumsum(np.bincount(np.maximum(symbols.low + 1, 0), minlength=n + 2))[self.begins]
        last = np.cumsum(np.bincount(np.maximum(symbols.high, 0), minlength=n + 2))[self.begins + self.window]
        keys = span_hashes(symbols.names, first, np.maximum(first, last))
        # A window that decides no symbol, such as one of equal words, is known by all its words.
        bare = np.flatnonzero(last <= first)
        keys[bare] = span_hashes(self.words, self.begins[bare], self.begins[bare] + self.window)
        return keys

    def alive(self, shared: np.ndarray, parts: int) -> np.ndarray:
        """Which windows have one of the sorted ``shared`` keys."""
        if not len(shared):
            return np.zeros(0, np.int64)
        keys = to_parts(self.keys, parts)
        change = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        found = shared[np.minimum(np.searchsorted(shared, keys[change]), len(shared) - 1)] == keys[change]
        return np.flatnonzero(np.repeat(found, np.diff(change, append=len(keys))))

    def whole_names(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of all words of some windows."""
        begins = self.begins[which]
        return tuple(span_hashes(w, begins, begins + self.window) for w in (self.words, mix64(self.words ^ _RUN)))


def _row_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * (len(names) - 2)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _answers(value: list[dict] | None) -> list[tuple[int, bytes]]:
    return sorted((a["part"], a["data"]) for a in value or [])


def _shared_keys(answers: list[dict] | None) -> np.ndarray:
    keys = [np.frombuffer(d, np.uint32) + (np.uint64(p) << np.uint64(32)) for p, d in _answers(answers)]
    return np.concatenate([np.zeros(0, np.uint64), *keys])


def _grouped(found: Windows, block: Block, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows in the order of their names, heads of equal names, and both names of the heads."""
    one, two = found.whole_names(which)
    order = np.lexsort([block.ids[found.document[found.begins[which]]], two, one])
    one, two = one[order], two[order]
    head = np.ones(len(order), bool)
    head[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    return order, np.flatnonzero(head), one[head], two[head]


def shared_windows(blocks: DataFrame, window: int, parts: int) -> DataFrame:
    """Each block's window keys that another document has too."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block in blocks_in(batch):
                found = Windows(block, window)
                if not len(found.keys):
                    continue
                document = found.document[found.begins]
                new = np.flatnonzero((np.diff(found.keys, prepend=~found.keys[:1]) != 0) | (np.diff(document, prepend=-1) != 0))
                keys, document = to_parts(found.keys[new], parts), document[new]
                order = np.argsort(keys, kind="stable")
                keys, document = keys[order], document[order]
                heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                # Documents are in order among equal keys, so the ends tell whether there are several.
                several = document[heads] != document[np.append(heads[1:], len(keys)) - 1]
                keys = keys[heads]
                rows = [(p, name, keys[s].astype(np.uint32).tobytes(), np.packbits(several[s]).tobytes()) for p, s in rows_by_part(keys)]
                yield _row_batch(rows, ["part", "block", "hashes", "several"])

    def answer(rows: list[dict[str, bytes]]) -> Iterator[tuple[int, bytes]]:
        runs = [np.frombuffer(r["hashes"], np.uint32) for r in rows]
        inside = [k[np.unpackbits(np.frombuffer(r["several"], np.uint8), count=len(k)).astype(bool)] for k, r in zip(runs, rows)]
        every = np.sort(np.concatenate([*runs, *inside]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        for k, keys in enumerate(runs):
            hit = keys[np.isin(keys, shared, assume_unique=True)]
            if len(hit):
                yield k, hit.tobytes()

    sent = blocks.mapInArrow(send, "part int, block bigint, hashes binary, several binary")
    return ask(sent, answer, ["hashes", "several"]).withColumnRenamed("answers", "shared")


def earlier_windows(revealed: DataFrame, window: int, parts: int) -> DataFrame:
    """For each block a bit per distinct shared window: whether a document with a smaller id has it elsewhere."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (name, block) in enumerate(blocks_in(batch)):
                found = Windows(block, window)
                which = found.alive(_shared_keys(batch.column("shared")[k].as_py()), parts)
                order, heads, one, two = _grouped(found, block, which)
                first = block.ids[found.document[found.begins[which[order[heads]]]]]
                rows = [(p, name, one[s].tobytes(), two[s].tobytes(), first[s].tobytes()) for p, s in rows_by_part(to_parts(one, parts))]
                if rows:
                    yield _row_batch(rows, ["part", "block", "one", "two", "first"])

    def answer(rows: list[dict[str, bytes]]) -> Iterator[tuple[int, bytes]]:
        one, two = (np.concatenate([np.frombuffer(r[c], np.uint64) for r in rows]) for c in ("one", "two"))
        first = np.concatenate([np.frombuffer(r["first"], np.int64) for r in rows])
        order = np.lexsort([first, two, one])
        head = np.ones(len(order), bool)
        head[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        smallest = first[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
        earlier = np.empty(len(order), bool)
        earlier[order] = smallest < first[order]
        at = 0
        for k, r in enumerate(rows):
            n = len(r["first"]) // 8
            yield k, np.packbits(earlier[at : at + n]).tobytes()
            at += n

    sent = revealed.mapInArrow(send, "part int, block bigint, one binary, two binary, first binary")
    return ask(sent, answer, ["one", "two", "first"]).withColumnRenamed("answers", "earlier")


def _without(found: Windows, block: Block, removed: np.ndarray) -> pa.RecordBatch:
    """Each document of a block after the ``removed`` words are cut."""
    sizes, spans, kept = [], [], []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        gone = removed[a:b]
        sizes.append(b - a)
        spans.append([{"start": s, "end": e} for s, e in zip(*(x.tolist() for x in runs_of(gone)))])
        stays = [slice(found.starts[a + s], found.ends[a + e - 1]) for s, e in zip(*runs_of(~gone))]
        kept.append(b" ".join(b" ".join(found.text[s].split()) for s in stays))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.RecordBatch.from_arrays(
        [pa.array(block.ids), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary()).cast(pa.string())],
        ["id", "n_words", "removed", "kept"],
    )


def remove_shared_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``key``, ``n_words``, ``removed`` (array of (start, end) word ranges) and ``kept`` (the other words).

    A word goes if it lies in ``window`` words that also stand, in this order, in
    a document with a smaller id. Kept words are joined by single spaces.
    """
    source = docs.select(docs[key].cast("bigint").alias("id"), F.lit(None).cast("string").alias("label"), docs[text].alias("text"))
    blocks = text_blocks(source)
    parts = part_count(blocks, part_bytes)
    shared = materialize(shared_windows(blocks, window, parts))
    revealed = blocks.join(shared, "block", "left")
    judged = revealed.join(earlier_windows(revealed, window, parts), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, block) in enumerate(blocks_in(batch)):
                found = Windows(block, window)
                which = found.alive(_shared_keys(batch.column("shared")[k].as_py()), parts)
                order, heads, one, _ = _grouped(found, block, which)
                earlier = np.zeros(len(heads), bool)
                slices = dict(rows_by_part(to_parts(one, parts)))
                for p, bits in _answers(batch.column("earlier")[k].as_py()):
                    n = slices[p].stop - slices[p].start
                    earlier[slices[p]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                # Elsewhere in a smaller document, or in a smaller one of this block.
                ids = block.ids[found.document[found.begins[which[order]]]]
                group = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(order)))
                gone = earlier[group] | (ids > ids[heads][group])
                steps = np.zeros(len(found.words) + 1, np.int64)
                begins = found.begins[which[order[gone]]]
                np.add.at(steps, begins, 1)
                np.add.at(steps, begins + window, -1)
                removed = np.cumsum(steps[:-1]) > 0
                yield _without(found, block, removed)

    schema = "id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept string"
    return judged.mapInArrow(cut, schema).withColumnRenamed("id", key)
