"""Top-k reports, trends and geographic heat maps.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as a
per-task top-k followed by a small merge.  Per-window top-k uses
``row_number`` with a rank filter, which Spark pushes into the window
sort as a group limit.  Ties are broken by the key in code-point order
(Spark compares strings by their UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.geo import float_in_box, grid_cell
from postlytics.functions.text import explode_words
from postlytics.functions.windows import window_end, window_start
from postlytics.operators.counts import hashtag_counts


def top_k(df: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """The k rows with the largest ``value``, ties by ascending ``key``; rank 1..k."""
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(int(k))
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def top_k_per_window(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rank the rows of each window by count, ties by key; keep ranks 1..k."""
    w = Window.partitionBy("window_start", "window_end").orderBy(F.col("count").desc(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= int(k)).select(
        "window_start", "window_end", "rank", key, "count")


def top_words(posts: DataFrame, k: int = 10) -> DataFrame:
    totals = explode_words(posts.select("text")).groupBy("word").count()
    return top_k(totals, "word", "count", k)


def top_liked(posts: DataFrame, k: int = 10) -> DataFrame:
    """Posts with most likes, seen on the post or embedded in a repost."""
    own = F.struct("id", F.col("favorite_count").cast("long").alias("likes"))
    embedded = F.when(F.col("retweeted_id").isNotNull() & F.col("retweeted_favorite_count").isNotNull(), F.struct(
        F.col("retweeted_id").alias("id"), F.col("retweeted_favorite_count").cast("long").alias("likes")))
    seen = posts.select(F.explode(F.array(own, embedded)).alias("seen")).filter(F.col("seen").isNotNull())
    per_id = seen.groupBy("seen.id").agg(F.max("seen.likes").alias("likes"))
    return top_k(per_id, "id", "likes", k)


def retweet_totals(posts: DataFrame) -> DataFrame:
    """Per reposted original: distinct reposts and the (smallest) author."""
    rts = posts.filter(F.col("retweeted_id").isNotNull())
    return rts.groupBy("retweeted_id").agg(
        F.min("retweeted_user_id").alias("author"),
        F.countDistinct("id").alias("reposts"))


def top_retweeted(posts: DataFrame, k: int = 10) -> DataFrame:
    totals = retweet_totals(posts)
    best = totals.orderBy(F.col("reposts").desc(), F.col("retweeted_id").asc()).limit(int(k))
    w = Window.orderBy(F.col("reposts").desc(), F.col("retweeted_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "retweeted_id", "author", "reposts")


def trending_hashtags(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Hourly hashtag counts with the previous hour's count and the change.

    The previous window is found with ``lag`` over each tag's own short
    series (one row per window it occurs in), so even the hottest tag
    puts only a handful of rows into its partition.
    """
    counts = hashtag_counts(posts, seconds)
    w = Window.partitionBy("hashtag").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_count = F.lag("count").over(w)
    is_prev = prev_start == F.col("window_start") - F.expr(f"INTERVAL {int(seconds)} SECONDS")
    out = counts.withColumn("previous", F.when(is_prev, prev_count).otherwise(F.lit(0)).cast("long"))
    return out.select("window_start", "window_end", "hashtag", "count", "previous",
                      (F.col("count") - F.col("previous")).alias("change"))


def _in_box_cells(posts: DataFrame, cell: float, keep=()) -> DataFrame:
    located = posts.filter(F.col("location").isNotNull() & float_in_box(F.col("location")))
    return located.select(*keep, grid_cell(F.col("location.lat"), cell).alias("cell_lat"),
                          grid_cell(F.col("location.lon"), cell).alias("cell_lon"))


def geo_heatmap(posts: DataFrame, cell: float = 1.0) -> DataFrame:
    """Located posts in the North America box per grid cell."""
    return _in_box_cells(posts, cell).groupBy("cell_lat", "cell_lon").count()


def geo_heatmap_hourly(posts: DataFrame, cell: float = 1.0, seconds: int = 3600) -> DataFrame:
    timed = posts.withColumn("window_start", window_start(F.col("created_at"), seconds))
    counted = _in_box_cells(timed, cell, keep=["window_start"]).groupBy(
        "window_start", "cell_lat", "cell_lon").count()
    return counted.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                          "cell_lat", "cell_lon", "count")
