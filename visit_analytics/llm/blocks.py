"""Documents in large blocks, and questions that blocks ask all other blocks.

Some operators need to know which of a document's many small keys (phrases,
windows) occur elsewhere. Sending every key as a row is too slow, so documents
are first packed into blocks of some megabytes. A block sends its distinct keys
to parts, each part sees all blocks' keys of one range of hashes, and its
answer goes back to the blocks. A key that a third of all documents hold is one
entry per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import grouped_rows, materialize, texts

BLOCK_BYTES = 2 << 20
# Text per part: a part holds the keys of about so many bytes of text at a time.
PART_BYTES = 16 << 20
# Bounds what a reader holds at a time.
BLOCKS_PER_FILE = 32


@dataclass
class Block:
    """Whole texts in UTF-8, one after the other; ``ends`` has the byte after each."""

    label: str | None
    ids: np.ndarray
    ends: np.ndarray
    data: bytes

    def joined(self) -> bytes:
        """All texts with a line break between them."""
        ends = self.ends.tolist()
        return b"\n".join(self.data[a:b] for a, b in zip([0, *ends], ends))


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack documents (id, label, text) into blocks of one label each, as a written table.

    A text is never divided, so a text longer than ``block_bytes`` is a block of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, tuple[list[int], list[bytes]]] = {}
        sizes: dict[str | None, int] = {}

        def row(label: str | None) -> pa.RecordBatch:
            ids, parts = held.pop(label)
            ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
            # Compressed here, the text stays small in every later shuffle too.
            data = pa.compress(b"".join(parts), "zstd", asbytes=True)
            del sizes[label]
            values = [uuid.uuid4().int >> 65, label, int(ends[-1]), np.array(ids, np.int64).tobytes(), ends.tobytes(), data]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, kinds)], ["block", "label", "n_bytes", "ids", "ends", "data"]
            )

        for batch in batches:
            for key, label, text in zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(), texts(batch)):
                data = text.encode()
                if label in held and sizes[label] + len(data) >= block_bytes:
                    yield row(label)
                ids, parts = held.setdefault(label, ([], []))
                ids.append(key)
                parts.append(data)
                # One more for the break between texts.
                sizes[label] = sizes.get(label, 0) + len(data) + 1
        for label in list(held):
            yield row(label)

    schema = "block bigint, label string, n_bytes bigint, ids binary, ends binary, data binary"
    packed = docs.select("id", "label", "text").mapInArrow(pack, schema)
    return materialize(packed, maxRecordsPerFile=BLOCKS_PER_FILE)


def blocks_in(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    """The blocks of a batch with their names, one at a time."""
    for k in range(batch.num_rows):
        value = lambda name: batch.column(name)[k].as_py()
        data = pa.decompress(value("data"), value("n_bytes"), "zstd", asbytes=True)
        yield value("block"), Block(
            value("label"), np.frombuffer(value("ids"), np.int64), np.frombuffer(value("ends"), np.int64), data
        )


def part_count(blocks: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many parts hold the keys of all blocks; it grows with the text."""
    return max(1, -(-(blocks.agg(F.sum("n_bytes")).first()[0] or 0) // part_bytes))


def to_parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Unsigned 64-bit hashes cut to (part, 32 further bits) in one number, in the same order."""
    low = np.uint64(0xFFFFFFFF)
    n = np.uint64(parts)
    return (hashes >> np.uint64(32)) * n + ((hashes & low) * n >> np.uint64(32))


def rows_by_part(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts that sorted keys of ``to_parts`` go to, each with its range of the keys."""
    part = (keys >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]):
        if b > a:
            yield int(part[a]), slice(a, b)


def ask(
    sent: DataFrame, answer: Callable[[list[dict[str, bytes]]], Iterator[tuple[int, bytes]]], columns: list[str],
) -> DataFrame:
    """Let every part answer what blocks sent it: ``block`` and ``answers``, an array of (part, data).

    ``sent`` has rows of (part, block, binary ``columns``). ``answer`` takes the
    part's rows and yields the number of a row and the answer to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, ["part"]):
            part, blocks = group.column("part")[0].as_py(), group.column("block").to_pylist()
            rows = [(blocks[k], part, data) for k, data in answer(group.select(columns).to_pylist())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.binary()])], ["block", "part", "data"]
                )

    dealt = sent.repartition("part").sortWithinPartitions("part")
    return (
        dealt.mapInArrow(run, "block bigint, part int, data binary")
        .groupBy("block").agg(F.collect_list(F.struct("part", "data")).alias("answers"))
    )
