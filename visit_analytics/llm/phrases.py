"""Find the word sequences of each language that occur together far more often than by chance.

Counting every sequence of words exactly would keep mostly sequences that occur
once. So the corpus is read twice:

1. Blocks of documents send the hashes of their sequences, with counts, to parts
   of the hash range. Each part merges them into a Misra-Gries summary whose
   capacity exceeds the part's mass divided by the least count asked for. What
   such a summary loses of any count is less than that least count, so every
   frequent sequence survives.
2. The blocks learn which of their sequences survived and count those exactly,
   by their text.

A sequence of all lengths from one word on is counted, because the frequency of
a phrase's parts is needed to score it.

Defined results for odd input: null texts are empty; a null language is
``und``; words are told apart by everything but the case of A to Z; repeated rows
count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.llm.blocks import PART_BYTES, Block, ask, blocks_in, part_count, rows_by_part, text_blocks, to_parts
from visit_analytics.llm.common import hash64, materialize, mix64, runs_of, span_hashes

# Phrases end at these characters; spaces and tabs stand between words.
BREAKS = b".,;:!?\n\v\f\r"
BETWEEN = b" \t"

_LOWER = bytes(range(256)).translate(
    bytes.maketrans(bytes(range(65, 91)) + BREAKS + BETWEEN, bytes(range(97, 123)) + b"\n" * len(BREAKS) + b"  ")
)
COUNT_TYPE = "decimal(15,0)"


class Sequences:
    """All sequences of up to ``longest`` words in a block, by hash."""

    def __init__(self, block: Block, longest: int):
        # Texts lie side by side; a break between them keeps phrases apart.
        self.text = block.joined().translate(_LOWER)
        data = np.frombuffer(self.text, np.uint8)
        is_break = data == 10
        self.starts, self.ends = runs_of(~is_break & (data != 32))
        words = span_hashes(data, self.starts, self.ends)
        piece = np.cumsum(is_break, dtype=np.int32)[self.starts]
        seed = np.uint64(hash64((block.label or "").encode()) & 0xFFFFFFFFFFFFFFFF)
        hashes, value = [], np.full(len(words), seed, np.uint64)
        self.first = [0]
        self.places = []
        for n in range(1, longest + 1):
            last = words[n - 1 :]
            value = mix64(value[: len(last)] * np.uint64(0x9E3779B97F4A7C15) + last)
            whole = np.flatnonzero(piece[: len(last)] == piece[n - 1 :])
            hashes.append(value[whole])
            self.places.append(whole)
            self.first.append(self.first[-1] + len(whole))
        self.hashes = np.concatenate(hashes)

    def phrase(self, k: int) -> tuple[bytes, int]:
        """The words of the sequence at index ``k`` of ``hashes``, with single spaces, and their number."""
        n = next(n for n, end in enumerate(self.first[1:], 1) if k < end)
        at = int(self.places[n - 1][k - self.first[n - 1]])
        found = self.text[self.starts[at] : self.ends[at + n - 1]]
        return (b" ".join(found.split()) if b"  " in found else found), n


def frequent_keys(runs: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Sorted keys that may occur ``least`` times over all runs of (keys, counts); none that does is missing.

    Runs are merged into one Misra-Gries summary. When it overflows, all counts
    drop by that of the first key beyond the capacity.
    """
    mass = sum(int(c.sum()) for _, c in runs)
    capacity = mass // least + 1
    keys, counts, lost = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for k, run in enumerate(runs):
        held.append(run)
        if k + 1 < len(runs) and sum(len(r[0]) for r in held) < capacity:
            continue
        every = np.concatenate([keys, *(r[0] for r in held)])
        weight = np.concatenate([counts, *(r[1] for r in held)])
        held = []
        order = np.argsort(every)
        every = every[order]
        heads = np.flatnonzero(np.diff(every, prepend=every[:1] ^ np.uint32(1)))
        keys, counts = every[heads], np.add.reduceat(weight[order], heads) if len(heads) else weight
        if len(keys) > capacity:
            drop = int(np.partition(counts, -capacity - 1)[-capacity - 1])
            keys, counts = keys[counts > drop], counts[counts > drop] - drop
            lost += drop
    return keys[counts + lost >= least]


def within(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the sorted keys are among the sorted wanted ones."""
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def phrase_counts(blocks: DataFrame, longest: int, least: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and exact ``n`` of sequences that occur ``least`` times.

    One row of length 0 per language has the number of all its words.
    """
    parts = part_count(blocks, part_bytes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block in blocks_in(batch):
                hashes, counts = np.unique(Sequences(block, longest).hashes, return_counts=True)
                keys, counts = to_parts(hashes, parts), counts.astype(np.int32)
                rows = [(p, name, keys[s].astype(np.uint32).tobytes(), counts[s].tobytes()) for p, s in rows_by_part(keys)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                        ["part", "block", "hashes", "counts"],
                    )

    def answer(rows: list[dict[str, bytes]]) -> Iterator[tuple[int, bytes]]:
        runs = [(np.frombuffer(r["hashes"], np.uint32), np.frombuffer(r["counts"], np.int32)) for r in rows]
        frequent = frequent_keys(runs, least)
        for k, (keys, _) in enumerate(runs):
            found = keys[within(keys, frequent)]
            if len(found):
                yield k, found.tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, block) in enumerate(blocks_in(batch)):
                found = Sequences(block, longest)
                hashes, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
                answers = sorted((a["part"], a["data"]) for a in batch.column("answers")[k].as_py() or [])
                wanted = [np.frombuffer(d, np.uint32) + (np.uint64(p) << np.uint64(32)) for p, d in answers]
                hit = np.flatnonzero(within(to_parts(hashes, parts), np.concatenate([np.zeros(0, np.uint64), *wanted])))
                phrases, lengths = zip(*[(b"", 0), *map(found.phrase, first[hit].tolist())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.label] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(lengths, pa.int32()), pa.array([len(found.starts), *counts[hit].tolist()], pa.int64())],
                    ["lang", "phrase", "length", "n"],
                )

    sent = blocks.mapInArrow(send, "part int, block bigint, hashes binary, counts binary")
    answered = blocks.join(ask(sent, answer, ["hashes", "counts"]), "block", "left")
    counted = answered.mapInArrow(count, "lang string, phrase string, length int, n bigint")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("length") == 0))


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, longest: int = 3,
    covered_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times. Cut in
    two, its parts occur ``l`` and ``r`` times; the score, in millionths, is
    a * a / (l * r) for the cut where that is lowest. A phrase goes if a longer one
    around it occurs at least ``covered_percent`` percent as often. ``n`` is the
    number of words in the language.
    """
    source = docs.select(F.lit(0).cast("bigint").alias("id"), F.coalesce(docs[lang], F.lit("und")).alias("label"), docs[text].alias("text"))
    counts = materialize(phrase_counts(text_blocks(source), longest, least))
    words, size = F.split("phrase", " "), F.col("length")
    phrases = counts.where("length >= 2").withColumnRenamed("n", "a")

    cut = phrases.select("lang", "phrase", "a", size, words.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("left"),
                     _joined(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right"))
    known = counts.where("length >= 1")
    a, l, r = (F.col(c).cast(COUNT_TYPE) for c in "alr")
    scored = (
        cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.call_function("div", a * a * F.lit(1000000).cast("decimal(7,0)"), l * r))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )

    # Every shorter phrase inside a phrase, with the count of the most frequent one around it.
    inner = phrases.where("length >= 3").select("lang", "a", size, words.alias("words"), F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    inner = inner.select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at"))
    around = inner.groupBy("lang", _joined(F.col("words"), F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("length = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
