"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of docs; its result is written
as Parquet and read again before the next one.  The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import decontaminate, near_dups, packing, quality_model, quality_rules
from tablesync.llm.jobs import table
from tablesync.llm.storage import row_key, without, written
from tablesync.llm.token_ids import tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality_model.train(docs, table(spark, folder, "labels"))
    name = "_quality_score"
    return quality_model.scored(docs, model, name=name).where(F.col(name) >= quality_model.THRESHOLD).drop(name)


def pass_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that many documents of their host share."""
    return quality_rules.cleaned(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dups.deduplicated(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    keyed = docs.select(row_key("doc_id", "text").alias("row"), "text")
    found = decontaminate.contamination(keyed, table(spark, folder, "benchmark"), key="row")
    return without(docs, found.where("contaminated").select("doc_id"), row_key("doc_id", "text"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", pass_rules),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
