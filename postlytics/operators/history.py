"""Combine the stored history of posts with the live feed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.windows import utc_timestamp
from postlytics.operators.counts import word_counts
from postlytics.schema import STORED_POSTS

DEFAULT_AS_OF = dt.datetime(2026, 5, 4, 6, 15, 0)
DEFAULT_LOOK_BACK_SECONDS = 30 * 60


def history_backfill(posts: DataFrame, stored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     look_back_seconds: int = DEFAULT_LOOK_BACK_SECONDS,
                     with_text: bool = False) -> DataFrame:
    """One row per post id created in [as_of - look_back, as_of).

    The feed wins over the history: the chosen row is the feed line with
    the smallest line_id, else the stored row with the smallest
    created_at, then the smallest text.  A single ``min`` over a struct
    led by the source rank makes that choice inside one aggregation.
    ``as_of`` is read as UTC.
    """
    hi = utc_timestamp(as_of)
    lo = hi - F.expr(f"INTERVAL {int(look_back_seconds)} SECONDS")
    in_range = (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    feed = posts.filter(in_range).select(
        "id", F.lit(0).alias("src"), F.col("line_id").alias("k1"), "created_at", "text",
        "user_id", "is_retweet")
    hist = stored.filter(in_range).select(
        "id", F.lit(1).alias("src"), F.lit(None).cast("long").alias("k1"), "created_at", "text",
        "user_id", "is_retweet")
    both = feed.unionByName(hist)
    chosen = F.min(F.struct("src", "k1", "created_at", "text", "user_id", "is_retweet"))
    agg = both.groupBy("id").agg(
        chosen.alias("_c"),
        F.max(F.col("src") == 0).alias("in_feed"),
        F.max(F.col("src") == 1).alias("in_history"))
    cols = ["id", F.col("_c.created_at").alias("created_at"), F.col("_c.user_id").alias("user_id"),
            F.col("_c.is_retweet").alias("is_retweet"), "in_feed", "in_history"]
    if with_text:
        cols.append(F.col("_c.text").alias("text"))
    return agg.select(*cols)


def backfill_word_counts(posts: DataFrame, stored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         look_back_seconds: int = DEFAULT_LOOK_BACK_SECONDS,
                         seconds: int = 60) -> DataFrame:
    """Word counts over the backfilled posts, each post id counted once."""
    chosen = history_backfill(posts, stored, as_of, look_back_seconds, with_text=True)
    return word_counts(chosen, seconds)


def merged_history(stored: DataFrame, posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """The stored history with the feed's posts folded in: one row per id, without ids in ``deleted``.

    A post that the feed carries is taken from its first delivery.  Other
    ids keep, column by column, the smallest value that is not null on
    their stored rows.  Likes are the most ever seen, on the post or inside
    a repost of it.  Merging the same feed again changes nothing.
    """
    columns = [field.name for field in STORED_POSTS.fields]
    first = posts.groupBy("id").agg(F.min(F.struct("line_id", *[c for c in columns if c != "id"])).alias("post")) \
        .select("id", *[F.col("post")[c].alias(c) for c in columns if c != "id"])
    older = stored.groupBy("id").agg(*[F.min(c).alias(c) for c in columns if c != "id"])
    likes = [rows.select(F.col(of).alias("id"), F.col(n).alias("likes")) for rows in (stored, posts)
             for of, n in (("id", "favorite_count"), ("retweeted_id", "retweeted_favorite_count"))]
    most = reduce(DataFrame.unionByName, likes).dropna().groupBy("id").agg(F.max("likes").alias("likes"))
    merged = first.unionByName(older.join(first, "id", "left_anti")).join(deleted, "id", "left_anti").join(most, "id", "left")
    return merged.withColumn("favorite_count", F.coalesce("likes", "favorite_count")).select(*columns)
