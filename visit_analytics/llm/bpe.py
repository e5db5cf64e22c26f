"""Byte-level BPE encoding and decoding of texts of any length.

Text is split by a pattern into pre-tokens, and each pre-token is encoded by
merge ranks. A very long text is cut into overlapping chunks that are
pre-tokenised in parallel. A chunk starts at an arbitrary place, so its first
pre-tokens may be wrong, but the pattern only looks ahead: once a chunk and the
one before it share a pre-token boundary in their overlap, they agree on
everything after it. The text is cut at these shared boundaries and the pieces
are encoded in parallel. Where an overlap has no shared boundary (one enormous
word) the two chunks stay one piece. Decoding concatenates the raw bytes of the
ids, in the order of the pieces.

Defined results for odd input: a null or empty text has no ids; special tokens'
strings in a text are ordinary text; each row is encoded by itself, so repeated
rows give repeated results. Keys must be unique: the pieces of one text are put
together by key.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.llm.common import texts

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> str:
    """The English rank file in ``folder`` (default: what TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The encoder for a rank file, loaded once per worker process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _pattern():
    import regex

    return regex.compile(PATTERN)


def boundaries(text: str) -> list[int]:
    """Ends of pre-tokens where a text can be cut without changing any pre-token.

    White space before a cut would lose sight of what follows it, so only ends
    after other characters count.
    """
    return [m.end() for m in _pattern().finditer(text) if not text[m.end() - 1].isspace()]


def _chunk_edges(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Boundaries in the first and last overlap of every chunk, as offsets in the whole text."""
    for batch in batches:
        heads, tails = [], []
        for number, text in zip(batch.column("chunk").to_pylist(), texts(batch)):
            start, ends = number * size, boundaries(text)
            # The end of the slice is a cut of ours, not a boundary.
            ends = [e for e in ends if e < len(text)]
            heads.append([start + e for e in ends if e <= overlap])
            tails.append([start + e for e in ends if e > size])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("chunk"), pa.array(heads, kind), pa.array(tails, kind)],
            ["key", "chunk", "head", "tail"],
        )


def cut_long_texts(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """``key``, ``piece``, ``text``: texts longer than ``size`` cut where chunks agree."""
    long = docs.where(F.length("text") > size)
    kind = docs.schema["key"].dataType.simpleString()
    last_chunk = F.floor((F.length("text") - 1) / size).cast("int")
    chunks = (
        long.select("key", "text", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk"))
        .select("key", "chunk", F.substr("text", F.col("chunk") * size + 1, F.lit(size + overlap)).alias("text"))
    )
    edges = chunks.mapInArrow(
        lambda batches: _chunk_edges(batches, size, overlap),
        f"key {kind}, chunk int, head array<int>, tail array<int>",
    )
    following = F.lead("head").over(Window.partitionBy("key").orderBy("chunk"))
    cuts = (
        edges.select("key", F.array_min(F.array_intersect("tail", following)).alias("cut"))
        .groupBy("key").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    )
    begins = F.concat(F.array(F.lit(0)), "cuts")
    ends = F.concat("cuts", F.array(F.length("text")))
    return (
        long.join(cuts, "key")
        .select("key", "text", F.posexplode(F.arrays_zip(begins.alias("a"), ends.alias("b"))).alias("piece", "range"))
        .select("key", "piece", F.substr("text", F.col("range.a") + 1, F.col("range.b") - F.col("range.a")).alias("text"))
    )


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Batches cut to few rows, so that results are handed on before they pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _encode(docs: DataFrame, path: str) -> DataFrame:
    """Encode each row's text by itself, keeping the columns before it."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        for part in _parts(batches):
            # Ids as Python objects take nine times the room, so they last for one text only.
            ids = [np.array(encode(t), np.int32) for t in texts(part)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names), pa.array(ids, pa.list_(pa.int32()))], [*names, "tokens"]
            )

    fields = [f"{n} {docs.schema[n].dataType.simpleString()}" for n in names]
    return docs.mapInArrow(run, ", ".join([*fields, "tokens array<int>"]))


def encode_documents(
    docs: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """``key`` and ``tokens`` (array of ids) of every text, as encoded in one go.

    Only ``key`` and ``text`` are read, so other columns cannot clash.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    short = source.where(F.col("text").isNull() | (F.length("text") <= chunk_chars))
    pieces = _encode(cut_long_texts(source, chunk_chars, overlap_chars), path)
    joined = pieces.groupBy("key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "tokens"))), lambda p: p["tokens"]))
        .alias("tokens")
    )
    return _encode(short, path).unionByName(joined).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, path: str, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """``key``, ``tokens`` and ``decoded``: the raw bytes that the ids stand for.

    Bytes rather than text: a sequence of ids may end inside a character. Null
    ids decode to no bytes.
    """
    source = encoded.select(encoded[key].alias("key"), encoded[tokens].alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(path).decode_bytes
        for batch in _parts(batches):
            # Whole lists at once: one Python object per id from Arrow is slow.
            lists = (ids.values for ids in batch.column("tokens"))
            raw = [decode(ids.to_numpy().tolist()) if ids else b"" for ids in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("tokens"), pa.array(raw, pa.binary())],
                ["key", "tokens", "decoded"],
            )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, tokens array<int>, decoded binary").withColumnsRenamed(
        {"key": key, "tokens": tokens}
    )
