"""From raw documents to token ids, in five stages.

Each stage works on everything that the one before it kept. ``run`` writes every
stage's documents to the session's shared folder as Parquet and reads them
again, so a lost executor or a failed stage never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visit_analytics.llm import bpe, decontaminate, line_dedup, ngram_join, quality
from visit_analytics.llm.common import materialize, read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.filter_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those with no line left go."""
    cleaned = line_dedup.dedup_lines(docs).where(F.regexp_like("text", F.lit(r"\S")))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    firsts = ngram_join.join_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the digest of the text they decode to for later checks."""
    path = bpe.rank_file()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
