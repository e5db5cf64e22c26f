"""Line dedup against brute force, and the edit distance against Spark's own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visit_analytics.llm import line_dedup as L


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def brute_force(documents: dict[int, str | None], max_edits: int, min_chars: int) -> dict[int, str | None]:
    """Documents without repeats; lines are in the order of their first places."""
    first: dict[str, tuple[int, int]] = {}
    for d in sorted(documents):
        for at, line in enumerate((documents[d] or "").split("\n")):
            if line.strip():
                first.setdefault(line, (d, at))
    lines = list(first)
    near = {
        a for k, a in enumerate(lines) for b in lines[:k]
        if min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits and edits(a, b) <= max_edits
    }
    out: dict[int, str | None] = {}
    for d, text in documents.items():
        kept, seen = [], set()
        for line in (text if text is not None else "").split("\n"):
            if line.strip() and (line in seen or first[line][0] != d or line in near):
                continue
            seen.add(line)
            kept.append(line)
        out[d] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("max_edits, frequent", [(1, 100), (2, 100), (3, 100), (4, 100), (1, 0), (2, 1), (4, 0), (4, 2)])
def test_matches_brute_force(spark, max_edits, frequent):
    rng = random.Random(max_edits)
    base = ["".join(rng.choices("abcé ", k=rng.randint(0, 40))) for _ in range(25)]

    def line() -> str:  # made up for the test: letters with random typing edits
        chars = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randint(0, len(chars))
            chars[at : at + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
        return "".join(chars)

    documents: dict[int, str | None] = {d: "\n".join(line() for _ in range(rng.randint(1, 4))) for d in range(90)}
    documents |= {200: None, 201: "", 202: "x\n\n \nx\ny\n", 203: "y\nz\n\n"}
    df = spark.createDataFrame([(d, t, "kept") for d, t in documents.items()], "doc_id long, text string, id string")
    rows = L.dedup_lines(df, max_edits=max_edits, min_chars=12, frequent=frequent).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(documents, max_edits, 12)
    assert {r.id for r in rows} == {"kept"}


def test_edit_distance(spark):
    rng = random.Random(9)
    pairs = []
    for _ in range(400):
        a = rng.choices("abé", k=rng.randint(0, 25))
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
        pairs.append(("".join(a), "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    for k in (1, 2, 4):
        wrong = df.where(L.within_edits(F.col("a"), F.col("b"), k) != (F.levenshtein("a", "b") <= k))
        assert wrong.count() == 0


def test_lines_with_a_common_beginning_are_not_all_paired(spark):
    # Made-up lines: one beginning, then a number's digest; every hundredth has a typing error's twin.
    beginning = F.lit("The following notice was received by the office on the day named: ")
    lines = spark.range(20_000).select(
        F.struct(F.struct("id").alias("id")).alias("id"), F.lit(0).alias("pos"), F.concat(beginning, F.sha2(F.col("id").cast("string"), 256)).alias("line")
    )
    twins = lines.where("id.id.id % 100 = 0").select("id", F.lit(1).alias("pos"), F.concat(F.lit("x"), "line").alias("line"))
    pairs = L.rare_segment_pairs(lines.union(twins), 4).distinct().cache()
    assert pairs.where("x.id = y.id").select("x.id").distinct().count() == 200
    assert pairs.count() < 50 * 20_000


def test_copies_with_added_words_are_told_apart_before_their_texts_are_fetched(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshr", k=10)) for _ in range(45)]
    lines = []
    for n in range(300):  # Made-up copies of one line, each with one word more; every tenth has a typing error's twin.
        copy = list(words)
        copy.insert(rng.randrange(45), "".join(rng.choices("etaoi", k=rng.randint(4, 20))))
        lines.append((n, 0, " ".join(copy)))
        if n % 10 == 0:
            lines.append((n, 1, "x" + " ".join(copy)))
    df = spark.createDataFrame(lines, "n long, pos int, line string").select(F.struct(F.col("n").alias("id")).alias("id"), "pos", "line")
    pairs = L.rare_segment_pairs(df, 4).distinct().cache()
    assert pairs.where("x.id = y.id").select("x.id").distinct().count() == 30
    assert pairs.count() < len(lines) ** 2 / 8


def test_long_lines_with_a_few_edits_go_by_default(spark):
    line = "The committee met on Tuesday to discuss the budget for the coming year, and all members were present."
    # Made-up edits: two letters swapped twice, a changed word, and a line that says something else.
    texts = [line, line.replace("Tuesday", "Tuedsay").replace("budget", "bugdet"), line.replace("year", "week"),
             line.replace("all members were", "only the chair was")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in L.dedup_lines(df).orderBy("doc_id").collect()] == [line, "", "", texts[3]]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a\nb", "x"), (1, "a\nb", "x"), (None, "a\nc", "y"), (2, "b\nd", None)]
    got = L.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    # A missing id sorts first, so its lines are the first ones.
    assert sorted((r.doc_id or 0, r.text, r.row or "") for r in got) == [(0, "a\nc", "y"), (1, "b", "x"), (1, "b", "x"), (2, "d", "")]


def test_empty_table(spark):
    assert L.dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
