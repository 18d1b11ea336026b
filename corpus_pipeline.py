"""From raw documents to token ids: filter, remove near copies and benchmark text, mask, encode.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
same columns; the last returns token ids. Stages are joined by Parquet tables, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.byte_bpe import (decode_ids, default_vocabulary, encode_texts, read_vocabulary,
                                   with_digests)
from reelwise.llm.columns import packed, unpacked
from reelwise.llm.decontamination import benchmark_hits
from reelwise.llm.ngram_quality import judge_documents
from reelwise.llm.secret_scan import mask_secrets
from reelwise.llm.simhash_groups import near_copy_groups
from reelwise.session import join_path, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and resemble trusted text."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    rows = packed(docs).withColumn("doc_id", F.col("document.doc_id"))
    return unpacked(judge_documents(rows, labels).filter("kept"), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the least doc_id, one without an id last.

    Rows are told apart by doc_id and text, so different texts under one doc_id, or without any,
    are different documents.
    """
    doc_id = F.col("document.doc_id")
    rows = packed(docs).withColumn("key", F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")))
    first = (near_copy_groups(rows.select(F.col("key").alias("doc_id"), "text"))
             .filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct())
    row = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpacked(rows.join(first, "key", "left_semi").withColumn("row", row).filter("row = 1"),
                    docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(join_path(sf_dir, "benchmark.parquet"))
    found = benchmark_hits(packed(docs), benchmark, ["document", "text"])
    return unpacked(found.filter(F.size("hits") == 0), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts masked and their lengths counted anew."""
    masked = mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast("long"))
    return masked


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and the packed token ids, with digests of the ids and of their text."""
    tokens = read_vocabulary(default_vocabulary())
    encoded = encode_texts(docs, tokens, ["doc_id", "lang", "source"])
    return with_digests(decode_ids(encoded, tokens).withColumn("tokens", F.col("token_ids")))


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", keep_unseen),
    ("secret scans", hide_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's table."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
