"""From raw documents to packed training sequences, one stage after the other.

Every stage works on all that the one before it kept.  A stage takes
(spark, docs, data_dir) and returns the documents that stay, with their
columns; the last returns the packed pieces.  ``data_dir`` holds the label
table that the first two stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.llm import queries
from postlytics.session import stored


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.keep_regular(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.keep_distinct(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.keep_different(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``data_dir``, each written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
