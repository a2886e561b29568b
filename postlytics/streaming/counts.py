"""Windowed counts of the feed, each window written once, when it has closed.

Each count runs as its own streaming aggregation over the posts stream:
tumbling windows and a watermark, in append mode.  The state holds open
windows only; a window that the watermark has passed is written and
forgotten.  ``foreachBatch`` writes closed windows into a folder named
after the batch id and overwrites it on a replay, so a restart from the
checkpoint neither loses nor repeats a window.

A watermark only moves when rows arrive.  A second, tiny stream of clock
ticks moves it too: a tick says that everything up to a time has arrived,
which closes the last windows of a feed that pauses or ends.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.geo import shortest_float_text
from postlytics.functions.text import explode_words, lowered_hashtags
from postlytics.operators.counts import tweet_type
from postlytics.session import ensure_folder
from postlytics.streaming.state import state_partitions

#: Result -> its key columns.
KEYS = {"word": "word string", "hashtag": "hashtag string", "type": "tweet_type string", "geo": "lat float, lon float"}
KINDS = tuple(KEYS)


def key_columns(kind: str) -> list[str]:
    return [column.split()[0] for column in KEYS[kind].split(", ")]


def keyed_rows(posts: DataFrame, kind: str, time_col: str) -> DataFrame:
    """(t, key columns...) rows to count for one kind of result."""
    if kind == "word":
        return explode_words(posts.select(F.col(time_col).alias("t"), "text"), keep=["t"])
    if kind == "hashtag":
        return posts.select(F.col(time_col).alias("t"),
                            F.explode(lowered_hashtags(F.col("hashtags"))).alias("hashtag"))
    if kind == "type":
        return posts.select(F.col(time_col).alias("t"), tweet_type(F.col("is_retweet")).alias("tweet_type"))
    if kind == "geo":
        return posts.filter(F.col("location").isNotNull()).select(
            F.col(time_col).alias("t"), F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"))
    raise ValueError(f"unknown count kind {kind!r}")


def clock_stream(spark: SparkSession, clock_dir: str) -> DataFrame:
    """The ticks written so far and from now on."""
    return spark.readStream.schema("t timestamp").parquet(ensure_folder(spark, clock_dir))


def tick(spark: SparkSession, clock_dir: str, until_micros: int) -> None:
    """Promise that all rows up to a time (microseconds since 1970) have arrived; rows that come later count as late."""
    spark.range(1).select(F.timestamp_micros(F.lit(until_micros)).alias("t")).coalesce(1).write.mode("append").parquet(clock_dir)


def windowed_counts(rows: DataFrame, keys: list[str], clock: DataFrame, seconds: int, delay: str) -> DataFrame:
    """Final counts of ``rows`` (t and keys) per window; ticks of ``clock`` add no row."""
    # A batch may hold rows of one stream only.  Keys that depend on t keep the state's schema the same even then.
    absent = {key: F.when(F.col("t").isNull(), F.lit("0").cast(rows.schema[key].dataType)) for key in keys}
    ticks = clock.select((F.col("t") + F.expr(f"INTERVAL '{delay}'")).alias("t"), F.lit(0).alias("one")).withColumns(absent)
    both = rows.select("t", F.lit(1).alias("one"), *keys).unionByName(ticks) \
        .withColumns({key: F.when(F.col("t").isNotNull(), F.col(key)) for key in keys})
    counted = both.withWatermark("t", delay) \
        .groupBy(F.window("t", f"{int(seconds)} seconds").alias("w"), *keys).agg(F.sum("one").alias("count"))
    return counted.filter(F.col("count") > 0) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")


def start_query(frame: DataFrame, checkpoint_dir: str, write: Callable[[DataFrame, int], None],
                available_now: bool = True, interval: str = "10 seconds"):
    """Start an append query that hands every batch with new rows to ``write(batch, batch_id)``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            write(batch, batch_id)
        batch.unpersist()

    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    with state_partitions(frame.sparkSession):
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": interval})).start()


def write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add a batch to the table in ``out_dir``; a replayed batch replaces itself."""
    batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={int(batch_id)}"))


def read_counts(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The counts of all closed windows."""
    rows = spark.read.schema(f"window_start timestamp, window_end timestamp, {KEYS[kind]}, count long") \
        .parquet(ensure_folder(spark, out_dir)).select("window_start", "window_end", *key_columns(kind), "count")
    return with_start_millis(rows, kind)


def with_start_millis(rows: DataFrame, kind: str) -> DataFrame:
    """Type counts carry their window's start in epoch milliseconds as well."""
    if kind != "type":
        return rows
    return rows.select("window_start", "window_end", "tweet_type", F.unix_millis("window_start").alias("start_millis"), "count")


def late_rows(posts: DataFrame, counted: DataFrame, kind: str, time_col: str) -> int:
    """How many rows of ``posts`` missed their window: those of closed windows that no count holds."""
    closed, found = counted.agg(F.unix_micros(F.max("window_end")), F.sum("count")).first()
    if closed is None:
        return 0
    return keyed_rows(posts, kind, time_col).filter(F.col("t") < F.timestamp_micros(F.lit(closed))).count() - found


def long_form(spark: SparkSession, out_dirs: dict[str, str]) -> DataFrame:
    """The four counts as (result, window_start, window_end, key, count)."""
    out = None
    for kind, path in out_dirs.items():
        df = read_counts(spark, path, kind)
        if kind == "geo":
            key = F.concat(shortest_float_text(F.col("lat")), F.lit(","), shortest_float_text(F.col("lon")))
        else:
            key = F.col(key_columns(kind)[0])
        part = df.select(F.lit(kind).alias("result"), "window_start", "window_end", key.alias("key"), "count")
        out = part if out is None else out.unionByName(part)
    return out
