"""Every operator of this subpackage applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``conversations.parquet``, uses the
operator's production parameters and returns its whole result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visit_analytics.llm import (
    bpe, chat, decontaminate, line_dedup, masked_lm, ngram_join, phrases, quality, recompression, suffix_dedup,
    warc, wrappers,
)
from visit_analytics.llm.common import read_table, shared_folder


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of the quality rules for every document."""
    return quality.judge_documents(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    path = bpe.rank_file()
    encoded = bpe.encode_documents(read_table(spark, root, "documents"), path)
    decoded = bpe.decode_documents(encoded, path)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return ngram_join.join_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each capture's payload."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, root, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, with_payload=False))
    page = captures.select(
        warc.page_id_of(F.col("metadata")).alias("page_id"), "record_id",
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.col("response.refers_to").alias("refers_to_record"),
    )
    stored = page.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")
    )
    return page.join(stored, "refers_to_record", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation rendered as one training text."""
    return chat.format_conversations(read_table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = wrappers.extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each document as passages of 400 bytes that occur elsewhere too."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return cleaned.select(
        "doc_id", "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses as passages of 13 words that an earlier document holds."""
    cleaned = recompression.remove_shared_passages(read_table(spark, root, "documents"))
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return cleaned.select(
        "doc_id", "n_words", F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or slightly edited."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document after repeated lines are cut: its text, and lines before and after."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    return line_dedup.dedup_lines(docs).withColumn("n_kept_lines", F.size(F.split("text", "\n")))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's masked pseudo-likelihood under a network trained on all documents."""
    return masked_lm.score_documents(read_table(spark, root, "documents"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
