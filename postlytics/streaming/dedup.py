"""Streaming deduplication: each post id is emitted once, at its first delivery.

State per id lives in the checkpointed state store (RocksDB on large
deployments), so a redelivery hours later, or after a restart, is still
recognised.  Within one micro-batch all deliveries of an id reach the
same group, and the one with the smallest line_id is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import ensure_folder
from postlytics.streaming.counts import write_batch
from postlytics.streaming.state import state_partitions

FIRST_DELIVERY = ("id long, line_id long, arrived_at timestamp, created_at timestamp, "
                  "user_id long, is_retweet boolean")
COLUMNS = [column.split()[0] for column in FIRST_DELIVERY.split(", ")]


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Stream of first deliveries, for update mode; redeliveries in later batches are swallowed.

    ``current_timestamp`` is one fixed time per micro-batch, also when the
    batch is replayed.  An updated id whose deliveries all carry the same
    time is therefore new in this batch.
    """
    first = posts.withColumn("batch_time", F.current_timestamp()).groupBy("id").agg(
        F.min("line_id").alias("line_id"), *[F.min_by(c, "line_id").alias(c) for c in COLUMNS[2:]],
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
    return first.filter(F.col("first_batch") == F.col("last_batch")).select(*COLUMNS)


def start_dedup(posts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append first deliveries to a Parquet table; a replayed batch replaces its own rows."""
    writer = (first_deliveries(posts).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(posts.sparkSession):
        return writer.start()


def read_dedup(spark, out_dir: str) -> DataFrame:
    return spark.read.schema(FIRST_DELIVERY).parquet(ensure_folder(spark, out_dir)).select(*COLUMNS)
