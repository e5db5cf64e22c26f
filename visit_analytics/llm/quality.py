"""Quality rules as a short-circuit cascade.

A document is kept when it passes every rule. Rules differ in price (counting
words against comparing all three-word windows) and in how much they reject, so
each task tries all rules on the first documents it sees, estimates every
rule's cost and selectivity there, and from then on tries the rule with the
most rejections per second first and stops at the first that fails. The order
changes the speed only: a document is kept or not whatever the order, so a task
that runs again after a lost executor gives the same rows.

Defined results for odd input: a null or empty text has no words and is not
kept; texts are always read whole; input rows are judged one by one, so ties
and repeated rows each get their own result.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from visit_analytics.llm.common import WORD, texts

SYMBOL = re.compile(r"[#*$%&|<>]")
LETTER = re.compile(r"[^\W\d_]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Document:
    """Features of one text, each computed at most once and only when a rule asks."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOL.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if WORD.search(line)]

    @property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text holds twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_letter_words(self) -> int:
        return sum(1 for word in self.words if LETTER.search(word))


@dataclass(frozen=True)
class Rule:
    """``fails`` tells whether a document breaks the rule."""

    name: str
    fails: Callable[[Document], bool]


BASE_RULES = (
    Rule("few_words", lambda d: d.n_words < 50),
    Rule("repeated_windows", lambda d: 100 * d.n_repeat_words > 50 * d.n_words),
)

# Limits in whole numbers, so that no rounding decides.
RULES = BASE_RULES + (
    Rule("symbols", lambda d: 10 * d.n_symbols > d.n_words),
    Rule("word_length", lambda d: not 3 * d.n_words <= d.word_chars <= 10 * d.n_words),
    Rule("repeated_lines", lambda d: 100 * d.n_dup_lines > 40 * len(d.lines)),
    Rule("words_without_letters", lambda d: 100 * d.n_letter_words < 80 * d.n_words),
    Rule("exclamations", lambda d: 5 * d.text.count("!") > d.n_words),
)


class Cascade:
    """Decides documents by rules, cheapest rejection first.

    The first ``sample`` documents run every rule and are timed; each rule starts
    from fresh features there, so one rule's cost does not hide in another's.
    """

    def __init__(self, rules: tuple[Rule, ...], sample: int = 50):
        self.rules = list(rules)
        self._left = sample
        self._seconds = dict.fromkeys(rules, 0.0)
        self._rejected = dict.fromkeys(rules, 0)

    def keeps(self, document: Document) -> bool:
        if self._left > 0:
            return self._measure(document)
        return not any(rule.fails(document) for rule in self.rules)

    def _measure(self, document: Document) -> bool:
        kept = True
        for rule in self.rules:
            fresh = Document(document.text)
            start = time.perf_counter()
            fails = rule.fails(fresh)
            self._seconds[rule] += time.perf_counter() - start
            self._rejected[rule] += fails
            kept = kept and not fails
        self._left -= 1
        if not self._left:
            self.rules = order_rules(self.rules, self._rejected, self._seconds)
        return kept


def order_rules(rules: list[Rule], rejected: dict[Rule, int], seconds: dict[Rule, float]) -> list[Rule]:
    """Most rejections per second first; rules that rejected nothing go last, cheapest first."""
    return sorted(rules, key=lambda r: (-rejected[r] / max(seconds[r], 1e-9), seconds[r]))


def filter_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes every rule."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            yield batch.filter(pa.array([cascade.keeps(Document(t)) for t in texts(batch, text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def judge_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``key``, the base counts, whether a base rule fails, and the cascade's verdict.

    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    rest = tuple(rule for rule in rules if rule not in BASE_RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rest)
        for batch in batches:
            counts: dict[str, list[int]] = {name: [] for name in COUNTS}
            failed, kept = [], []
            for value in texts(batch, "text"):
                document = Document(value)
                for name in COUNTS:
                    counts[name].append(getattr(document, name))
                failed.append(any(rule.fails(document) for rule in BASE_RULES))
                kept.append(not failed[-1] and cascade.keeps(document))
            arrays = [pa.array(counts[name], pa.int64()) for name in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *arrays, pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                ["key", *COUNTS, "base_failed", "kept"],
            )

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'{name} bigint' for name in COUNTS)}, base_failed boolean, kept boolean"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
