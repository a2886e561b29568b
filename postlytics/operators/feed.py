"""Feed hygiene: duplicates, deletions, late lines, health and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.json import DIGITS
from postlytics.functions.windows import window_end, window_start


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its first delivery (smallest line_id) and the count.

    ``min`` over a struct led by line_id picks the whole first row in one
    partial-then-final aggregation; no line is assumed to be a byte copy.
    """
    first = F.min(F.struct("line_id", "arrived_at", "created_at", "user_id", "is_retweet"))
    agg = posts.groupBy("id").agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select("id", "_first.line_id", "_first.arrived_at", "_first.created_at",
                      "_first.user_id", "_first.is_retweet", "deliveries")


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    agg = posts.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
    return agg.filter(F.col("deliveries") >= 2)


def deletion_notices(parsed: DataFrame) -> DataFrame:
    """Per id named by a delete notice: earliest notice time and notice count."""
    notices = parsed.filter(F.col("delete_id").isNotNull())
    ts = F.when(F.col("delete_ts_ms").rlike(DIGITS),
                F.timestamp_millis(F.col("delete_ts_ms").try_cast("long")))
    return notices.groupBy(F.col("delete_id").alias("id")).agg(
        F.min(ts).alias("deleted_at"), F.count(F.lit(1)).alias("notices"))


def apply_deletions(parsed: DataFrame, posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Deleted ids with whether the feed and the stored history hold them."""
    notices = deletion_notices(parsed)
    feed_ids = posts.select("id").distinct().withColumn("in_feed", F.lit(True))
    hist_ids = stored.select("id").distinct().withColumn("in_history", F.lit(True))
    out = notices.join(feed_ids, "id", "left").join(hist_ids, "id", "left")
    return out.select("id", "deleted_at", "notices",
                      F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
                      F.coalesce("in_history", F.lit(False)).alias("in_history"))


def remove_deleted(table: DataFrame, deletions: DataFrame) -> DataFrame:
    """The table without rows whose id a deletion notice names."""
    return table.join(deletions.select("id"), "id", "left_anti")


def late_arrivals(posts: DataFrame, seconds: int = 60, delay_seconds: int = 0,
                  chunk_lines: int = 1_000_000) -> DataFrame:
    """Lines whose window had closed under the watermark when they arrived.

    The watermark before a line is the running maximum of created_at over
    earlier lines (by line_id), minus the delay.  The running maximum is
    computed without a global sort: lines are cut into chunks of
    consecutive line_ids; each chunk's maximum is prefix-combined over the
    (few) chunks, and within a chunk a window function adds the local
    running maximum.  Every chunk is an independent task.
    """
    chunked = posts.select("line_id", "id", "created_at", "arrived_at",
                           F.floor(F.col("line_id") / F.lit(chunk_lines)).cast("long").alias("_chunk"))
    chunk_max = chunked.groupBy("_chunk").agg(F.max("created_at").alias("_cmax"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_cmax").over(before).alias("_prior"))
    in_chunk = Window.partitionBy("_chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    running = chunked.withColumn("_local", F.max("created_at").over(in_chunk))
    joined = running.join(prefix, "_chunk")
    wm = F.greatest(F.col("_prior"), F.col("_local")) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    start = window_start(F.col("created_at"), seconds)
    out = joined.select("line_id", "id", "created_at", start.alias("window_start"), wm.alias("watermark"),
                        F.floor((F.unix_micros("arrived_at") - F.unix_micros("created_at")) / 1_000_000)
                        .cast("long").alias("lag_seconds"))
    end = window_end(F.col("window_start"), seconds)
    return out.filter(F.col("watermark").isNotNull() & (end <= F.col("watermark")))


def feed_health(parsed: DataFrame, seconds: int = 60) -> DataFrame:
    """Per arrival minute: lines, posts, delete and limit notices, rejects, lag."""
    is_post = F.col("reason").isNull()
    is_delete = ~is_post & F.col("is_delete")
    is_limit = ~is_post & ~F.col("is_delete") & F.col("is_limit")
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("created_at")) / 1_000_000).cast("long")
    timed = parsed.select(window_start(F.col("arrived_at"), seconds).alias("window_start"),
                          is_post.alias("p"), is_delete.alias("d"), is_limit.alias("l"),
                          F.when(is_post, lag).alias("lag"))
    agg = timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("p"), 1)).alias("posts"),
        F.count(F.when(F.col("d"), 1)).alias("deletes"),
        F.count(F.when(F.col("l"), 1)).alias("limits"),
        F.max("lag").alias("max_lag_seconds"))
    return agg.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                      "lines", "posts", "deletes", "limits",
                      (F.col("lines") - F.col("posts") - F.col("deletes") - F.col("limits")).alias("rejected"),
                      "max_lag_seconds")


def feed_health_from_ingest(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """:func:`feed_health` from an ingest table, using its reject reasons.

    A rejected line with a delete key is a ``delete_notice`` and one with
    only a limit key a ``limit_notice``, so the table alone gives the
    same counts without parsing the JSON again.
    """
    from postlytics.operators.parse import REASON_DELETE, REASON_LIMIT
    flags = lines.select(
        "arrived_at", "created_at", "reason",
        (F.col("reason") == REASON_DELETE).alias("is_delete"),
        (F.col("reason") == REASON_LIMIT).alias("is_limit"))
    return feed_health(flags.fillna(False, subset=["is_delete", "is_limit"]), seconds)


def place_counts(parsed: DataFrame) -> DataFrame:
    """Per place id: names from the first line, lines, distinct posts, located lines."""
    rows = parsed.filter(F.col("reason").isNull() & F.col("has_place") & F.col("place_id").isNotNull())
    agg = rows.groupBy(F.col("place_id")).agg(
        F.min(F.struct("line_id", "place_full_name", "place_country_code")).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("id").alias("posts"),
        F.count("location").alias("located"))
    return agg.select("place_id", F.col("_first.place_full_name").alias("full_name"),
                      F.col("_first.place_country_code").alias("country_code"),
                      "lines", "posts", "located")
