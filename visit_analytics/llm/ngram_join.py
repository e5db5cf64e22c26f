"""Join documents whose word n-grams have a Jaccard similarity of at least a threshold.

1. Every text becomes a set of hashed n-grams and a MinHash signature. Texts with
   equal sets are one class, represented by its smallest id, so copies are joined
   once however many there are.
2. Classes that agree on a whole band of MinHash values meet in a bucket. Buckets
   with the same members are handled once. A bucket larger than one task should
   hold is split into parts, and every pair of parts meets in a task of its own:
   nothing is capped, memory stays bounded.
3. In a bucket, pairs are pruned by Bayes' rule: MinHash values are compared a few
   at a time, and a pair is dropped once the posterior probability of its
   similarity reaching the threshold falls below a tolerance. The rest are
   verified on the full n-gram sets.
4. A bucket returns the number of links of each member and just enough links to
   connect those that belong together, never all pairs of a group. Connected
   classes get one group id.

Defined results for odd input: a text shorter than n words is one gram of all its
words; texts without words (null, empty) resemble nothing, not even each other;
case and white space do not matter. Document ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import grouped_rows, materialize, mix64, texts, word_hashes
from visit_analytics.llm.components import connected_components

BANDS, ROWS, STEP = 25, 5, 16
HASHES = 128


@lru_cache(maxsize=1)
def _seeds() -> tuple[np.ndarray, np.ndarray]:
    values = mix64(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (values[:HASHES] | np.uint64(1)).astype(np.uint32), values[HASHES:].astype(np.uint32)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a sequence of word hashes."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = len(words) - n + 1
    grams = np.zeros(total, np.uint64)
    for k, factor in enumerate(mix64(np.arange(1, n + 1)) | np.uint64(1)):
        grams += words[k : k + total] * factor
    return np.unique(mix64(grams))


def minhash(grams: np.ndarray) -> np.ndarray:
    """``HASHES`` minima of the set under independent hash functions, as 32-bit values."""
    a, b = _seeds()
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(grams), 512):
        low = np.minimum(low, (short[start : start + 512, None] * a + b).min(axis=0))
    return low


@lru_cache(maxsize=8)
def matches_needed(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values (STEP, 2 STEP, ...) the least matches that keep a pair.

    The posterior of the similarity s after m matches of n, from a uniform prior,
    is proportional to s^m (1 - s)^(n - m); its mass above the threshold is
    summed on a fine grid.
    """
    s = (np.arange(2000) + 0.5) / 2000
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            mass = np.exp(log - log.max())
            if mass[s >= threshold].sum() >= tolerance * mass.sum():
                break
        least.append(m)
    return tuple(least)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    rows = low[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def _gram_sets(docs: DataFrame, n: int, fields: str, make) -> DataFrame:
    """``id`` and what ``make`` derives from the gram set, for every text that has words."""
    names = ["id", *(f.split()[0] for f in fields.split(", "))]
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    types = [pa.int64(), *(kinds[f.split()[1]] for f in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for key, text in zip(part.column("id").to_pylist(), texts(part)):
                    grams = gram_hashes(word_hashes(text), n)
                    if len(grams):
                        rows.append((key, *make(grams)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)], names
                )

    return docs.select("id", "text").mapInArrow(run, f"id bigint, {fields}")


def _whole_and_bands(grams: np.ndarray) -> tuple:
    whole = np.array([grams.sum(), mix64(grams).sum()], np.uint64)
    return whole.tobytes(), len(grams), band_keys(minhash(grams))


def _minhash_and_grams(grams: np.ndarray) -> tuple:
    return minhash(grams).tobytes(), grams.tobytes()


def buckets(classes: DataFrame, max_members: int, max_grams: int) -> DataFrame:
    """``id``, ``bucket``, ``band``, ``part``, ``parts`` for classes that share a band with others.

    ``classes`` has ``id``, ``size`` and ``bands``. Of buckets with equal members
    only that of the first band stays.
    """
    members = classes.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    h = F.xxhash64("id")
    found = (
        members.groupBy("bucket", "band")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("grams"), F.min("id").alias("low"),
            # Hashes are summed as 32-bit halves, which cannot overflow.
            F.sum(F.shiftrightunsigned(h, 32)).alias("h1"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("h2"),
        )
        .where("n > 1")
        .groupBy("n", "low", "h1", "h2")
        .agg(F.min(F.struct("band", "bucket", "grams")).alias("first"))
        .select("first.band", "first.bucket", F.greatest(
            F.ceil(F.col("n") / max_members), F.ceil(F.col("first.grams") / max_grams)).cast("int").alias("parts"))
    )
    return members.join(found, ["bucket", "band"]).select(
        "id", "bucket", "band", "parts", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int").alias("part")
    )


def link_bucket(
    ids: np.ndarray, low: np.ndarray, grams: list[np.ndarray], band: int, side: np.ndarray | None,
    threshold: float, tolerance: float,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Number of links of each member, and links that connect all that are linked.

    A pair counts in the first band it shares only, so that it counts once however
    many buckets it meets in. With ``side`` only pairs of different sides count.
    """
    m = len(ids)
    degree, label, links = np.zeros(m, np.int64), np.arange(m), []
    sizes = np.array([len(g) for g in grams])
    flat = np.unique(np.concatenate(grams), return_inverse=True)[1]
    local = np.split(flat, np.cumsum(sizes)[:-1])
    mark = np.zeros(int(flat.max()) + 1, np.int32)
    least = matches_needed(threshold, tolerance)
    for i in range(m - 1):
        alive = np.arange(i + 1, m)
        if side is not None:
            alive = alive[side[alive] != side[i]]
        # Sets of too different sizes cannot be similar enough.
        ratio = np.minimum(sizes[alive], sizes[i]) / np.maximum(sizes[alive], sizes[i])
        alive = alive[ratio >= threshold - 1e-12]
        matches = np.zeros(len(alive), np.int64)
        for step, need in enumerate(least):
            cut = slice(step * STEP, (step + 1) * STEP)
            matches += (low[alive, cut] == low[i, cut]).sum(axis=1)
            alive, matches = alive[matches >= need], matches[matches >= need]
            if not len(alive):
                break
        if not len(alive):
            continue
        same = (low[alive, : BANDS * ROWS] == low[i, : BANDS * ROWS]).reshape(-1, BANDS, ROWS).all(axis=2)
        alive = alive[same.argmax(axis=1) == band]
        if not len(alive):
            continue
        mark[local[i]] = 1
        starts = np.concatenate([[0], np.cumsum(sizes[alive])[:-1]])
        common = np.add.reduceat(mark[np.concatenate([local[j] for j in alive])], starts)
        mark[local[i]] = 0
        linked = alive[common >= (threshold - 1e-12) * (sizes[i] + sizes[alive] - common)]
        degree[i] += len(linked)
        degree[linked] += 1
        for other, j in zip(*np.unique(label[linked], return_index=True)):
            if other != label[i]:
                links.append((int(ids[i]), int(ids[linked[j]])))
                label[label == other] = label[i]
    return degree, links


def similarity_links(docs: DataFrame, classes: DataFrame, n: int, threshold: float, tolerance: float,
                     max_members: int, max_grams: int) -> DataFrame:
    """Rows (a, b, n_links): the connecting links (n_links 0) and each class's link counts (b null)."""
    members = buckets(classes, max_members, max_grams)
    sets = _gram_sets(
        docs.join(members.select("id").distinct(), "id", "left_semi"), n, "minhash binary, grams binary", _minhash_and_grams
    )
    # A member of part i meets the members of part j in task (i, j).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        members.withColumn("other", other)
        .select("id", "bucket", "band", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .join(sets, "id")
        .repartition("bucket", "band", "p", "q")
        .sortWithinPartitions("bucket", "band", "p", "q")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, ["bucket", "band", "p", "q"]):
            ids = group.column("id").to_numpy()
            low = np.frombuffer(b"".join(group.column("minhash").to_pylist()), np.uint32).reshape(-1, HASHES)
            grams = [np.frombuffer(g, np.uint64) for g in group.column("grams").to_pylist()]
            one = group.column("p")[0].as_py() == group.column("q")[0].as_py()
            side = None if one else group.column("part").to_numpy()
            degree, links = link_bucket(ids, low, grams, group.column("band")[0].as_py(), side, threshold, tolerance)
            own = np.flatnonzero(degree)
            if len(own):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*ids[own].tolist(), *(a for a, _ in links)], pa.int64()),
                        pa.array([*[None] * len(own), *(b for _, b in links)], pa.int64()),
                        pa.array([*degree[own].tolist(), *[0] * len(links)], pa.int64()),
                    ],
                    ["a", "b", "n_links"],
                )

    return dealt.mapInArrow(run, "a bigint, b bigint, n_links bigint")


def join_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    max_members: int = 2048,
    max_grams: int = 2_000_000,
) -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for every document.

    ``class_id`` is the smallest id that the document is connected with through
    links (its own without any); equal gram sets share it. ``n_links`` counts the
    other gram sets that are at least ``threshold`` similar to the document's.
    """
    source = docs.select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    signed = materialize(_gram_sets(source, n, "whole binary, size bigint, bands array<bigint>", _whole_and_bands))
    firsts = signed.groupBy("whole").agg(F.min("id").alias("first"))
    classes = signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    found = materialize(similarity_links(source, classes, n, threshold, tolerance, max_members, max_grams))
    groups = connected_components(found.where("b is not null"))
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    of_class = counts.join(groups.withColumnRenamed("id", "first"), "first")
    by_id = signed.select("id", "whole").join(firsts, "whole").join(of_class, "first", "left")
    return (
        source.select("id").join(by_id, "id", "left")
        .select(
            F.col("id").alias(key), F.coalesce("group", "first", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
