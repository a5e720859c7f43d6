"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, and writes what it keeps as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm.bin_packing import TEXT_CLUSTER, TEXT_SIZE, pack
from hrlens.llm.line_dedup import without_repeated_lines
from hrlens.llm.near_duplicates import near_duplicate_groups
from hrlens.llm.quality_rules import passes, rule_ledger
from hrlens.llm.toxicity import learn_severity, with_severity
from hrlens.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return rule_ledger(docs).where(passes("v2")).select(docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = learn_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_severity(docs, model).where("not toxic").select(docs.columns)


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without repeated lines; the first of each stays."""
    cleaned = without_repeated_lines(docs)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    copies = near_duplicate_groups(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or part of a long one, in the training sequences."""
    return pack(docs, TEXT_SIZE, "source", TEXT_CLUSTER)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("line dedup", documents_without_repeated_lines),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
