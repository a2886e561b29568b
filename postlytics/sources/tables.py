"""Batch sources: the feed and the tables the analytics jobs read beside it.

Every reader takes the folder that holds the tables as an argument and
selects declared columns, so scans prune columns and push filters down
to Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.schema import FEED_LINES, STORED_POSTS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed_lines(spark: SparkSession, data_dir: str, name: str = "feed_lines") -> DataFrame:
    """A raw feed by its declared schema: line_id, arrived_at, landing_file, line."""
    return spark.read.schema(FEED_LINES).parquet(table_path(data_dir, name))


def read_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of normalized posts loaded earlier (may repeat ids)."""
    df = read_table(spark, data_dir, "stored_posts")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORED_POSTS.fields])


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon").select(
        F.col("word").cast("string"), F.col("score").cast("int"))


def read_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_terms").select(
        F.col("term_id").cast("long"), F.col("term").cast("string"),
        F.col("added_at").cast("timestamp"))


def read_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_labels").select(
        F.col("label_id").cast("long"), F.col("post_id").cast("long"),
        F.col("annotator_id").cast("int"), F.col("label").cast("string"),
        F.col("labeled_at").cast("timestamp"))
