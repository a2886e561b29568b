"""Per-user activity, sessions and the repost graph's edge statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.windows import window_start

DEFAULT_GAP_SECONDS = 30 * 60


def user_activity(posts: DataFrame) -> DataFrame:
    """Per user: distinct posts and reposts, first/last post, active minutes."""
    return posts.groupBy("user_id").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct(F.when(F.col("is_retweet"), F.col("id"))).alias("reposts"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
        F.countDistinct(window_start(F.col("created_at"), 60)).alias("active_minutes"))


def user_sessions(posts: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Bursts of activity per user, split where the user is silent for ``gap``.

    A very active account would put all its rows into one task under a
    plain per-user window.  Instead sessions are built in two levels:
    first inside (user, time bucket) partitions, then the per-bucket
    pieces -- a few per bucket, since a new piece needs a silence of at
    least ``gap`` -- are stitched per user with the same gap rule.
    """
    gap = int(gap_seconds)
    each = posts.groupBy("user_id", "id").agg(F.min("created_at").alias("t"))
    each = each.withColumn("_ts", F.unix_micros("t")).withColumn(
        "_bucket", F.floor(F.col("_ts") / F.lit(int(bucket_seconds) * 1_000_000)).cast("long"))
    w = Window.partitionBy("user_id", "_bucket").orderBy("_ts")
    new_piece = F.coalesce(F.col("_ts") - F.lag("_ts").over(w) >= gap * 1_000_000, F.lit(True))
    local = each.withColumn("_new", new_piece.cast("int")).withColumn(
        "_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("user_id", "_bucket", "_piece").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_last"), F.count(F.lit(1)).alias("posts"))
    u = Window.partitionBy("user_id").orderBy("_start")
    prev_last = F.max("_last").over(u.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("_start") - prev_last >= gap * 1_000_000, F.lit(True))
    stitched = pieces.withColumn("_open", opens.cast("int")).withColumn(
        "_session", F.sum("_open").over(u.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = stitched.groupBy("user_id", "_session").agg(
        F.min("_start").alias("_s"), F.max("_last").alias("_e"), F.sum("posts").alias("posts"))
    return sessions.select(
        "user_id", F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros(F.col("_e") + gap * 1_000_000).alias("session_end"),
        F.col("posts").cast("long").alias("posts"))


def retweet_graph(posts: DataFrame) -> DataFrame:
    """Edges reposter -> author weighted by distinct repost ids."""
    rts = posts.filter(F.col("retweeted_user_id").isNotNull())
    return rts.groupBy(F.col("user_id").alias("reposter"), F.col("retweeted_user_id").alias("author")) \
        .agg(F.countDistinct("id").alias("weight"))


def user_degrees(edges: DataFrame) -> DataFrame:
    """In/out degree and weight per user; both ends of an edge in one pass."""
    sides = edges.select(F.explode(F.array(
        F.struct(F.col("reposter").alias("user_id"), F.lit(1).alias("out"), F.col("weight").alias("w")),
        F.struct(F.col("author").alias("user_id"), F.lit(0).alias("out"), F.col("weight").alias("w")),
    )).alias("s")).select("s.*")
    return sides.groupBy("user_id").agg(
        F.count(F.when(F.col("out") == 1, 1)).alias("out_degree"),
        F.count(F.when(F.col("out") == 0, 1)).alias("in_degree"),
        F.coalesce(F.sum(F.when(F.col("out") == 1, F.col("w"))), F.lit(0)).cast("long").alias("out_weight"),
        F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("w"))), F.lit(0)).cast("long").alias("in_weight"))


def retweet_cascades(posts: DataFrame) -> DataFrame:
    rts = posts.filter(F.col("retweeted_id").isNotNull())
    return rts.groupBy("retweeted_id").agg(
        F.countDistinct("id").alias("reposts"),
        F.countDistinct("user_id").alias("reposters"),
        F.min("created_at").alias("first_repost_at"),
        F.max("created_at").alias("last_repost_at"),
        F.max("retweeted_favorite_count").cast("long").alias("max_likes"))
