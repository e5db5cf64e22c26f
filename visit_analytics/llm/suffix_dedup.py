"""Remove passages that occur more than once, byte-exactly, with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else in the corpus. Sorting all suffixes of a large corpus is not affordable, and
most text cannot repeat, so the text is narrowed first:

1. Every window of ``length`` bytes is labelled with its smallest gram hash. Equal
   windows have equal labels, so a window whose label is unique has no copy.
   Neighbouring windows mostly share their label and form one stretch.
2. Stretches whose label occurs again are dealt to shards by label. Stretches
   that are equal as a whole are stored once, with their number of occurrences.
3. Each shard builds the suffix array of its stretches by Larsson-Sadakane
   refinement (ranks of prefixes double in length, only unsorted groups are
   sorted again) and the common prefixes of neighbours by Kasai's recurrence.
   Neighbours that share ``length`` bytes are repeats.
4. A label with more stretches than a shard should hold is split over several.
   Their sorted windows are merged by binary search.

Defined results for odd input: null texts are empty; texts shorter than
``length`` lose nothing; the first copy goes like all others; overlapping copies
count. Document ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import grouped_rows, hash64, materialize, texts

MAX_STRETCH_WINDOWS = 1024


def words_at(x: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as a number that sorts like the bytes; zeros follow the end."""
    padded = np.concatenate([x, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(x)].copy().view(">u8").ravel().astype(np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` bytes (at least 8), from ``words_at``."""
    n = len(words) - length + 1
    h = np.zeros(n, np.uint64)
    for k in [*range(0, length - 8, 8), length - 8]:
        h ^= words[k : k + n]
        h *= np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sliding_minimum(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks of that width."""
    blocks = np.concatenate([h, np.full(-len(h) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(h) - width + 1], ahead[width - 1 : len(h)])


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int, bool, int]]:
    """(label, first window, windows, whether the label's gram repeats inside, hash of the bytes)."""
    if len(data) < length:
        return
    gram = 8 * max(1, min(3, length // 16))
    words = words_at(np.frombuffer(data, np.uint8))
    grams = window_hashes(words, gram)
    width = length - gram + 1
    labels = sliding_minimum(grams, width)
    edges = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(labels)]):
        label = labels[a]
        inside = np.count_nonzero(grams[a : b + width - 1] == label) > 1
        for start in range(a, b, MAX_STRETCH_WINDOWS):
            n = min(MAX_STRETCH_WINDOWS, b - start)
            yield int(label.view(np.int64)), start, n, inside, hash64(data[start : start + n + length - 1])


def sort_windows(words: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Positions with ``room`` for a window, sorted by their first ``length`` bytes.

    ``room`` is the number of bytes from a position to the end of its stretch.
    Positions leave the refinement once their stretch ends before the next depth:
    no window can depend on them any more.
    """
    order = np.argsort(words)
    key = words[order]
    head = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(len(words), np.int64)
    rank[order] = np.flatnonzero(head)[np.cumsum(head) - 1]
    depth, active = 8, order[~(head & np.append(head[1:], True))]
    while depth < length and len(active):
        step = min(depth, length - depth)
        active = active[room[active] >= depth + step]
        if not len(active):
            break
        old = rank[active]
        key = old * np.int64(len(words) + 1) + rank[active + step]
        by = np.argsort(key)
        active, key, old = active[by], key[by], old[by]
        at = np.arange(len(active))
        group = np.concatenate([[True], old[1:] != old[:-1]])
        head = np.concatenate([[True], key[1:] != key[:-1]])
        # A subgroup is ranked by its first place within the old group.
        rank[active] = old + at[head][np.cumsum(head) - 1] - at[group][np.cumsum(group) - 1]
        active = active[~(head & np.append(head[1:], True))]
        depth += step
    starts = np.flatnonzero(room >= length)
    return starts[np.argsort(rank[starts], kind="stable")]


def common_prefixes(words: np.ndarray, room: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each position of ``order`` shares with the one before it (0 for the first).

    Kasai's recurrence: if the neighbour of the next position in the text is the
    next position of the neighbour, the common prefix is one byte shorter. Only
    where that fails are bytes compared, eight at a time for all such positions.
    """
    n = len(words)
    before = np.full(n + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    text_order = np.sort(order[1:])
    follows = np.zeros(len(text_order), bool)
    follows[1:] = (text_order[1:] == text_order[:-1] + 1) & (before[text_order[1:]] == before[text_order[:-1]] + 1)
    # Stretches lie side by side; a run ends with its stretch.
    follows[1:] &= room[text_order[1:]] == room[text_order[:-1]] - 1
    follows[1:] &= room[before[text_order[1:]]] == room[before[text_order[:-1]]] - 1
    fresh = text_order[~follows]
    limit = np.minimum(room[fresh], room[before[fresh]])
    shared, left = np.zeros(len(fresh), np.int64), np.arange(len(fresh))
    while len(left):
        a, b = fresh[left] + shared[left], before[fresh[left]] + shared[left]
        differ = words[a] ^ words[b]
        equal = differ == 0
        # Each leading byte that is zero in the difference is shared.
        shared[left] += sum((differ < np.uint64(1) << np.uint64(bits)).astype(np.int64) for bits in range(8, 64, 8))
        shared[left[equal]] += 1
        left = left[equal]
        left = left[shared[left] < limit[left]]
    shared = np.minimum(shared, limit)
    source = np.flatnonzero(~follows)[np.cumsum(~follows) - 1] if len(text_order) else text_order
    prefix = np.zeros(n, np.int64)
    prefix[text_order] = shared[np.cumsum(~follows) - 1] - (text_order - text_order[source])
    return np.concatenate([[0], prefix[order[1:]]]).astype(np.int64) if len(order) else order


def repeated_windows(pieces: list[bytes], weights: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted window starts in the joined pieces, which of them repeat, and the class each belongs to."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    words = words_at(np.frombuffer(b"".join(pieces), np.uint8))
    room = np.repeat(ends, sizes) - np.arange(len(words))
    order = sort_windows(words, room, length)
    new = common_prefixes(words, room, order) < length
    if len(new):
        new[0] = True
    kind = np.cumsum(new) - 1
    total = np.bincount(kind, np.repeat(weights, sizes)[order]) if len(order) else np.zeros(0)
    return order, total[kind] > 1, kind


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Byte ranges (from, to, from, to, ...) covered by windows at sorted ``starts``."""
    if not len(starts):
        return np.zeros(0, np.int32)
    gap = np.flatnonzero(np.diff(starts) > length)
    first, last = np.append(0, gap + 1), np.append(gap, len(starts) - 1)
    return np.stack([starts[first], starts[last] + length], axis=1).ravel().astype(np.int32)


SHARD_SCHEMA = "label bigint, stretch bigint, spans binary, slice int, hashes binary, stretches binary, offsets binary"


def _search_shards(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeats within each shard, and the sorted windows of labels that are split over several shards."""
    held: list[pa.Table] = []
    size = 0
    for group in grouped_rows(batches, ["label", "part"]):
        held.append(group)
        size += group.column("data").nbytes
        if size >= shard_bytes:
            yield from _search_shard(pa.concat_tables(held), length)
            held, size = [], 0
    if held:
        yield from _search_shard(pa.concat_tables(held), length)


def _search_shard(shard: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    pieces = shard.column("data").to_pylist()
    order, repeated, kind = repeated_windows(pieces, shard.column("weight").to_numpy(), length)
    begins = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    labels, names, parts = (shard.column(c).to_numpy() for c in ("label", "stretch", "parts"))
    rows = []
    found = np.sort(order[repeated])
    cuts = np.searchsorted(found, begins)
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        spans = _spans(found[cuts[k] : cuts[k + 1]] - begins[k], length)
        rows.append((int(labels[k]), int(names[k]), spans.tobytes(), None, None, None, None))
    if (parts > 1).any():
        owner = np.searchsorted(begins, order, side="right") - 1
        whole = b"".join(pieces)
        hashes = window_hashes(words_at(np.frombuffer(whole, np.uint8)), length)
        for label in np.unique(labels[parts > 1]).tolist():
            own = np.flatnonzero(labels[owner] == label)
            n = int(parts[labels == label][0])
            h = hashes[order[own]]
            by = np.argsort(h, kind="stable")
            own, h = own[by], h[by]
            ranges = ((h >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
            for r in np.unique(ranges).tolist():
                sel = ranges == r
                at = order[own[sel]]
                rows.append((label, None, None, r, h[sel].tobytes(), names[owner[own[sel]]].tobytes(),
                             (at - begins[owner[own[sel]]]).astype(np.int32).tobytes()))
    if rows:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        names = [f.split()[0] for f in SHARD_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def shared_between(runs: list[np.ndarray]) -> list[np.ndarray]:
    """For each sorted array, which values another one holds too, by binary search in their merger."""
    merged = np.sort(np.concatenate([np.unique(r) for r in runs]))
    return [np.searchsorted(merged, r, "right") - np.searchsorted(merged, r, "left") > 1 for r in runs]


def _merge_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that several shards of one label hold, as spans of their stretches."""
    for group in grouped_rows(batches, ["label", "slice"]):
        runs = [np.frombuffer(h, np.uint64) for h in group.column("hashes").to_pylist()]
        owners = np.concatenate([np.frombuffer(s, np.int64) for s in group.column("stretches").to_pylist()])
        offsets = np.concatenate([np.frombuffer(o, np.int32) for o in group.column("offsets").to_pylist()])
        hit = np.concatenate(shared_between(runs))
        owners, offsets = owners[hit], offsets[hit]
        by = np.lexsort([offsets, owners])
        owners, offsets = owners[by], offsets[by]
        names, first = np.unique(owners, return_index=True)
        if len(names):
            spans = [_spans(o, length).tobytes() for o in np.split(offsets.astype(np.int64), first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.column("label")[0].as_py()] * len(names), pa.int64()), pa.array(names, pa.int64()),
                 pa.array(spans, pa.binary())], ["label", "stretch", "spans"]
            )


def repeated_spans(docs: DataFrame, length: int, shard_bytes: int, max_stretches: int) -> DataFrame:
    """``id`` and ``found`` (array of (start, spans)) for documents (id, text) with repeated passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "label", "start", "windows", "inside", "stretch"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [(key, *s) for key, text in zip(part.column("id").to_pylist(), texts(part))
                        for s in stretches(text.encode(), length)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    every = materialize(docs.mapInArrow(
        cut, "id bigint, label bigint, start int, windows int, inside boolean, stretch bigint"))
    distinct = every.groupBy("label", "stretch").agg(
        F.count(F.lit(1)).alias("weight"), F.max("inside").alias("inside"),
        F.min(F.struct("id", "start", "windows")).alias("at"),
    )
    again = (
        distinct.groupBy("label")
        .agg(F.sum("weight").alias("n"), F.max("inside").alias("inside"), F.count(F.lit(1)).alias("stretches"))
        .where("n > 1 or inside")
        .select("label", F.ceil(F.col("stretches") / max_stretches).cast("int").alias("parts"))
    )
    wanted = (
        distinct.drop("inside").join(again, "label")
        .groupBy(F.col("at.id").alias("id"))
        .agg(F.collect_list(F.struct("label", "stretch", "weight", "parts", "at.start", "at.windows")).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted_here in zip(texts(batch), batch.column("wanted")):
                data = text.encode()
                for w in wanted_here.as_py():
                    piece = data[w["start"] : w["start"] + w["windows"] + length - 1]
                    rows.append((w["label"], w["stretch"] % w["parts"], w["parts"], w["stretch"], w["weight"], piece))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["label", "part", "parts", "stretch", "weight", "data"]
            )

    dealt = (
        docs.join(wanted, "id").select("text", "wanted")
        .mapInArrow(fetch, "label bigint, part int, parts int, stretch bigint, weight bigint, data binary")
        .repartition("label", "part").sortWithinPartitions("label", "part")
    )
    searched = materialize(dealt.mapInArrow(lambda b: _search_shards(b, length, shard_bytes), SHARD_SCHEMA))
    merged = (
        searched.where("slice is not null").select("label", "slice", "hashes", "stretches", "offsets")
        .repartition("label", "slice").sortWithinPartitions("label", "slice")
        .mapInArrow(lambda b: _merge_shards(b, length), "label bigint, stretch bigint, spans binary")
    )
    spans = searched.where("slice is null").select("label", "stretch", "spans").unionByName(merged)
    return (
        every.select("id", "start", "label", "stretch").join(spans, ["label", "stretch"])
        .groupBy("id").agg(F.collect_list(F.struct("start", "spans")).alias("found"))
    )


def merge_spans(found: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal byte ranges from the spans of a document's stretches."""
    if not found:
        return []
    parts = [np.frombuffer(f["spans"], np.int32).reshape(-1, 2).astype(np.int64) + f["start"] for f in found]
    out: list[tuple[int, int]] = []
    for a, b in sorted(map(tuple, np.concatenate(parts).tolist())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
    shard_bytes: int = 4 << 20, max_stretches: int = 4096,
) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (array of (start, end) byte ranges) and ``kept`` (the other bytes).

    ``length`` is at least 16. ``kept`` is binary, as a range may end inside a character.
    """
    source = docs.select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    found = repeated_spans(source, length, shard_bytes, max_stretches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, spans in zip(texts(batch), batch.column("found")):
                data, ranges = value.encode(), merge_spans(spans.as_py())
                begins, ends = [0, *(b for _, b in ranges)], [*(a for a, _ in ranges), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(begins, ends)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    schema = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return source.join(found, "id", "left").mapInArrow(run, schema).withColumnRenamed("id", key)
