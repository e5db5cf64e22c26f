"""Score documents by masked pseudo-likelihood.

A small network sees the words on both sides of a masked word and predicts it.
The sum of the log-probabilities that it gives to each word of a document is the
document's score: fluent text scores high per word, noise low.

Vocabulary: every word of the corpus. The most frequent ones have numbers of their
own, given by frequency; all others share a range of numbers by hash. The network
predicts a number, and a word that shares its number has the part of its probability
that it has of the number's occurrences in the corpus. So each word has its own
probability, and those of all words add up to one. Numbers are dealt to ``SIDE``
classes, and the network predicts the class, then the number within the class, so
that a prediction costs two short softmaxes instead of one long one.

Training: in each round every task starts from the current weights and learns
from a share of the positions of every document it holds, another share each
time, so that all rounds together learn from every position; the tasks' weights
are averaged by the number of words they saw. What is learnt from grows with the
corpus; what reaches the driver are weights and the counts of frequent words, both of
fixed size. Counts of rarer words are joined to the documents that hold them.

Defined results for odd input: null and empty texts have no words and score 0;
a single word is predicted from an empty neighbourhood; repeated rows get equal
scores; only the key and text are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import WORD, hash64, materialize, texts

SIDE = 32
SIZE = SIDE * SIDE
HASHED = SIDE
# So many words that share numbers are frequent enough for every task to hold their counts.
HELD = 50_000
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
PADDING = SIZE


@dataclass
class Network:
    """``near``: a vector per offset and word; ``classes`` and ``members``: what predicts a word."""

    near: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @staticmethod
    def fresh(seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        near = rng.normal(0, 0.1, (len(OFFSETS), SIZE + 1, WIDTH)).astype(np.float32)
        # The last column stands for the bias: its input is always one.
        return Network(near, np.zeros((SIDE, WIDTH + 1), np.float32), np.zeros((SIDE, SIDE, WIDTH + 1), np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.near, self.classes, self.members]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.near[0][around[0]]
        for table, words in zip(self.near[1:], around[1:]):
            total += table[words]
        return np.concatenate([np.tanh(total), np.ones((total.shape[0], 1), np.float32)], axis=1)

    def log_likelihood(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each masked word."""
        order, kind, place, most = by_class(words)
        h, member = self.hidden([a[order] for a in around]), words[order] // SIDE
        dealt = _deal(h, kind, place, most)
        result = np.empty(len(words), np.float32)
        result[order] = _log_share(h @ self.classes.T, kind) + _log_share(
            np.matmul(dealt, self.members.transpose(0, 2, 1))[kind, place], member
        )
        return result

    def learn(self, words: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One gradient step on a batch."""
        step = np.float32(rate / len(words))
        order, kind, place, most = by_class(words)
        around, member = [a[order] for a in around], words[order] // SIDE
        h = self.hidden(around)
        error = _softmax_error(h @ self.classes.T, kind)
        back = error @ self.classes
        self.classes -= step * (error.T @ h)
        dealt = _deal(h, kind, place, most)
        error = _softmax_error(np.matmul(dealt, self.members.transpose(0, 2, 1))[kind, place], member)
        error = _deal(error, kind, place, most)
        back += np.matmul(error, self.members)[kind, place]
        self.members -= step * np.matmul(error.transpose(0, 2, 1), dealt)
        inner = (back * (1 - h * h))[:, :WIDTH] * step
        rows = np.stack(around) + np.arange(len(OFFSETS))[:, None] * (SIZE + 1)
        cells = rows[:, :, None] * WIDTH + np.arange(WIDTH)
        np.subtract.at(self.near.reshape(-1), cells.ravel(), np.tile(inner.ravel(), len(OFFSETS)))


def by_class(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """An order that sorts words by class; in it, each one's class and place there; the largest class's size."""
    kind = words % SIDE
    order = np.argsort(kind, kind="stable")
    sizes = np.bincount(kind, minlength=SIDE)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order, kind[order], place, int(sizes.max())


def _deal(rows: np.ndarray, kind: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Rows in one block per class, filled up with zeros, so that all classes are multiplied at once."""
    dealt = np.zeros((SIDE, most, rows.shape[1]), np.float32)
    dealt[kind, place] = rows
    return dealt


def _log_share(scores: np.ndarray, true: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(true)), true] - np.log(np.exp(scores).sum(axis=1))


def _softmax_error(scores: np.ndarray, true: np.ndarray) -> np.ndarray:
    error = np.exp(scores - scores.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(true)), true] -= 1
    return error


def neighbours(flat: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The numbers around each position of ``flat``, which has two fillers between documents."""
    return [flat[at + offset] for offset in OFFSETS]


def joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents in one array with fillers around each, and the positions of their words."""
    filler = np.full(2, PADDING, np.int64)
    flat = np.concatenate([filler, *(part for d in documents for part in (d, filler))])
    return flat, np.flatnonzero(flat != PADDING)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; each task adds up its own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )
            counts.clear()
            return out

        for batch in batches:
            for text in texts(batch):
                counts.update(WORD.findall(text.lower()))
                if len(counts) > 300_000:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def number_words(docs: DataFrame, vocabulary: list[str], counts: list[int]) -> DataFrame:
    """``words``, the word numbers of each text as 16-bit integers, beside its ``id`` and ``row``.

    ``log_counts`` adds up the logarithms of the counts of words that share numbers;
    those that ``vocabulary`` lacks are listed in ``rare`` instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared(word: str) -> int:
            return SIZE - HASHED + hash64(word.encode()) % HASHED

        known = {word: k for k, word in enumerate(vocabulary)}
        number = np.array([k if k < SIZE - HASHED else shared(word) for k, word in enumerate(vocabulary)] + [0], np.int16)
        log_count = np.log(np.array(counts + [1], np.float64))
        log_count[: SIZE - HASHED] = 0
        for batch in batches:
            out, logs, rare = [], [], []
            for text in texts(batch):
                words = WORD.findall(text.lower())
                # Words that are not known get the last place, which counts nothing.
                at = np.array([known.get(word, -1) for word in words], np.int64)
                missing = np.flatnonzero(at < 0)
                others = [words[k] for k in missing.tolist()]
                numbers = number[at]
                numbers[missing] = [shared(word) for word in others]
                out.append(numbers.tobytes())
                logs.append(log_count[at].sum() if len(vocabulary) > SIZE - HASHED else 0.0)
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(out, pa.binary()), pa.array(logs, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                ["id", "row", "words", "log_counts", "rare"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, row bigint, words binary, log_counts double, rare array<string>")


def log_sizes(numbered: DataFrame) -> np.ndarray:
    """For each number the logarithm of its occurrences if words share it, else 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE, np.int64)
        for batch in batches:
            for words in batch.column("words").to_pylist():
                total += np.bincount(np.frombuffer(words, np.int16), minlength=SIZE)
        shared = range(SIZE - HASHED, SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(shared, pa.int32()), pa.array(total[SIZE - HASHED :])], ["number", "n"])

    logs = np.zeros(SIZE)
    for row in numbered.select("words").mapInArrow(run, "number int, n bigint").groupBy("number").agg(F.sum("n").alias("n")).collect():
        logs[row.number] = np.log(max(row.n, 1))
    return logs


def _documents(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w, np.int16).astype(np.int64) for w in batch.column("words").to_pylist()]


def positions_of_round(at: np.ndarray, turn: int, share: int) -> np.ndarray:
    """Every ``share``-th position; any ``share`` rounds in a row take each position once."""
    return at[(at + turn) % share == 0]


def train_round(numbered: DataFrame, network: Network, turn: int, share: int, rate: float) -> Network:
    """The average of the tasks' networks after each learnt from every ``share``-th position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*(a.copy() for a in network.arrays()))
        seen = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                flat, at = joined(_documents(batch.slice(start, 2000)))
                at = positions_of_round(at, turn, share)
                # Neighbouring positions repeat each other; a batch takes them from all over.
                at = np.random.default_rng(turn).permutation(at)
                for k in range(0, len(at), 256):
                    some = at[k : k + 256]
                    own.learn(flat[some], neighbours(flat, some), rate)
                seen += len(at)
        if seen:
            weights = [a.tobytes() for a in own.arrays()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(weights)), pa.int32()), pa.array([seen] * len(weights), pa.int64()), pa.array(weights, pa.binary())],
                ["part", "seen", "weights"],
            )

    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        seen: Counter[int] = Counter()
        for frame in rows:
            for part, n, weights in frame.itertuples(index=False):
                totals[part] = totals.get(part, 0) + n * np.frombuffer(weights, np.float32).astype(np.float64)
                seen[part] += n
        yield pd.DataFrame({
            "part": list(totals), "seen": [seen[p] for p in totals],
            "weights": [(totals[p] / seen[p]).astype(np.float32).tobytes() for p in totals],
        })

    schema = "part int, seen bigint, weights binary"
    learnt = numbered.select("words").mapInArrow(run, schema)
    # Sixteen tasks add up first, so that no task reads the weights of all.
    partial = learnt.repartition(16).mapInPandas(add, schema)
    total: dict[int, np.ndarray] = {}
    seen: Counter[int] = Counter()
    for row in partial.collect():
        total[row.part] = total.get(row.part, 0) + row.seen * np.frombuffer(row.weights, np.float32).astype(np.float64)
        seen[row.part] += row.seen
    if not total:
        return network
    return Network(*((total[k] / seen[k]).astype(np.float32).reshape(a.shape) for k, a in enumerate(network.arrays())))


def score_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 4, share: int = 4, rate: float = 8.0
) -> DataFrame:
    """``key``, ``n_words``, ``log_likelihood`` (the sum) and ``per_word`` (its mean) of every document.

    Each of ``rounds`` rounds of training learns from every ``share``-th position of every document.
    With fewer rounds than ``share`` the shares are larger, so that no position is left out.
    """
    share = min(share, rounds)
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"), F.monotonically_increasing_id().alias("row"))
    counts = materialize(count_words(source))
    frequent = counts.orderBy(F.desc("n"), "word").limit(SIZE - HASHED + HELD).collect()
    numbered = materialize(number_words(source, [r.word for r in frequent], [r.n for r in frequent]))
    sizes_of_numbers = log_sizes(numbered)
    network = Network.fresh()
    for turn in range(rounds):
        network = train_round(numbered, network, turn, share, rate)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                documents = _documents(part)
                sizes = np.array([len(d) for d in documents])
                flat, at = joined(documents)
                ends = np.cumsum(sizes)
                sums = np.zeros(len(at) + 1)
                for k in range(0, len(at), 8192):
                    some = at[k : k + 8192]
                    likely = network.log_likelihood(flat[some], neighbours(flat, some))
                    sums[k + 1 : k + 1 + len(some)] = likely - sizes_of_numbers[flat[some]]
                sums = np.cumsum(sums)
                total = sums[ends] - sums[ends - sizes] + part.column("log_counts").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("row"), pa.array(sizes, pa.int64()), pa.array(total)],
                    ["id", "row", "n_words", "score"],
                )

    kind = source.schema["id"].dataType.simpleString()
    scored = numbered.select("id", "row", "words", "log_counts").mapInArrow(run, f"id {kind}, row bigint, n_words bigint, score double")
    # Whole numbers add up to the same total in any order.
    log_count = F.sum(F.round(F.log("n") * 1e9).cast("bigint")) / 1e9
    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(log_count.alias("log_rare"))
    total = F.col("score") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(key), "n_words", total.alias("log_likelihood"), (total / F.greatest("n_words", F.lit(1))).alias("per_word")
    )
