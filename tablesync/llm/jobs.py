"""One job per data-preparation step over a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import decontaminate, id_files, license_scan, near_dups, packing, quality_model, quality_rules, repeats, sharding, token_counts, warc
from tablesync.llm.ranks import numbered
from tablesync.llm.storage import written
from tablesync.llm.token_ids import tokenizer_file

SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Python workers are told where this package lies, in case it is not installed."""
    home, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [home, known]))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 8, its place there, and its shard if a ninth were added."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.with_shard(docs, "doc_id", sharding.topology(SHARDS))
    placed = written(sharding.with_shard(placed, "doc_id", sharding.topology(SHARDS + 1), "grown_shard"), "shards")
    slots = numbered(placed, ["shard"], ["doc_id", "size", "text_crc32"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under the unigram vocabulary."""
    return token_counts.count_tokens(table(spark, folder, "documents"), token_counts.unigram_scores())


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to packed files and list them as read back."""
    docs = table(spark, folder, "documents")
    return id_files.read_documents(docs, *id_files.write_ids(docs, tokenizer_file()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to WARC archives and list the records as read back."""
    pages = table(spark, folder, "pages")
    return warc.read_archives(spark, *warc.write_archives(pages), dict(pages.dtypes)["page_id"])


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares with benchmark items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels and where its licence phrases stand."""
    return license_scan.license_labels(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model fitted to the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, table(spark, folder, "labels"))
    good = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return quality_model.scored(docs, model).select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of exact and near copies."""
    return near_dups.near_duplicates(table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    return quality_rules.judged(table(spark, folder, "documents")).drop("row_key")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that it repeats from earlier ones, and a hash of what is left."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
