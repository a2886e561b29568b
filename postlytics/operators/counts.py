"""Windowed counts of words, hashtags, post types and locations.

Each count is one grouping on (window start, key): Spark aggregates
partially inside every task before the shuffle, so hot keys (a viral
hashtag, a bot's favourite word) reach the exchange as one row per task
and window.  Counts restart in every window and absent keys give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import explode_words, lower_text, lowered_hashtags
from postlytics.functions.windows import window_end, window_start

DEFAULT_WINDOW_SECONDS = 60


def _finish(counted: DataFrame, seconds: int, keys: list[str]) -> DataFrame:
    return counted.select(
        "window_start",
        window_end(F.col("window_start"), seconds).alias("window_end"),
        *keys, "count")


def word_counts(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                time_col: str = "created_at") -> DataFrame:
    """Occurrences of each word per tumbling window on ``time_col``."""
    timed = posts.select(window_start(F.col(time_col), seconds).alias("window_start"), "text")
    words = explode_words(timed, keep=["window_start"])
    counted = words.groupBy("window_start", "word").count()
    return _finish(counted, seconds, ["word"])


def hashtag_occurrences(posts: DataFrame, keep=()) -> DataFrame:
    """One row per non-empty hashtag of a post, lowercased after the dedup."""
    return posts.select(*keep, F.explode(lowered_hashtags(F.col("hashtags"))).alias("hashtag"))


def hashtag_counts(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                   time_col: str = "created_at") -> DataFrame:
    """Occurrences of each lowercased hashtag per tumbling window."""
    timed = posts.select(window_start(F.col(time_col), seconds).alias("window_start"), "hashtags")
    counted = hashtag_occurrences(timed, keep=["window_start"]).groupBy(
        "window_start", "hashtag").count()
    return _finish(counted, seconds, ["hashtag"])


def tweet_type(is_retweet) -> F.Column:
    return F.when(is_retweet, F.lit("Retweet")).otherwise(F.lit("Tweet"))


def type_counts(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                time_col: str = "created_at") -> DataFrame:
    """Originals ('Tweet') versus reposts ('Retweet') per tumbling window."""
    timed = posts.select(window_start(F.col(time_col), seconds).alias("window_start"),
                         tweet_type(F.col("is_retweet")).alias("tweet_type"))
    counted = timed.groupBy("window_start", "tweet_type").count()
    return counted.select(
        "window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
        "tweet_type", F.unix_millis("window_start").alias("start_millis"), "count")


def geo_counts(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
               time_col: str = "created_at") -> DataFrame:
    """Posts at each exact float location per tumbling window."""
    located = posts.filter(F.col("location").isNotNull()).select(
        window_start(F.col(time_col), seconds).alias("window_start"),
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"))
    counted = located.groupBy("window_start", "lat", "lon").count()
    return _finish(counted, seconds, ["lat", "lon"])


def language_counts(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Posts per trimmed, lowercased language per window; NULL is its own group."""
    timed = posts.select(window_start(F.col("created_at"), seconds).alias("window_start"),
                         lower_text(F.trim(F.col("lang"))).alias("lang"))
    counted = timed.groupBy("window_start", "lang").count()
    return _finish(counted, seconds, ["lang"])


def word_count_of(text) -> F.Column:
    """Number of counted words of a text, without exploding it."""
    from postlytics.functions.text import words_of
    return F.size(words_of(text))


def window_summary(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """One dashboard row per window: volume, reposts, located, users, words, tags."""
    timed = posts.select(
        window_start(F.col("created_at"), seconds).alias("window_start"),
        "id", "user_id", "is_retweet", "location",
        word_count_of(F.col("text")).alias("_words"),
        F.coalesce(F.size(lowered_hashtags(F.col("hashtags"))), F.lit(0)).alias("_tags"))
    agg = timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("id").alias("posts"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("reposts"),
        F.count("location").alias("located"),
        F.countDistinct("user_id").alias("users"),
        F.sum("_words").cast("long").alias("words"),
        F.sum("_tags").cast("long").alias("hashtags"))
    return agg.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                      "lines", "posts", "reposts", "located", "users", "words", "hashtags")


def sliding_hashtag_counts(posts: DataFrame, length_seconds: int = 600,
                           slide_seconds: int = 300) -> DataFrame:
    """Hashtag counts over overlapping windows [start, start + length).

    Tags are first counted per bucket of gcd(length, slide) seconds; each
    bucket then adds its count to the windows that contain it.  The
    expansion happens after the pre-aggregation, so its cost follows the
    number of (bucket, tag) rows, not the number of posts.
    """
    from math import gcd
    g = gcd(int(length_seconds), int(slide_seconds))
    per_bucket = hashtag_occurrences(
        posts.select(window_start(F.col("created_at"), g).alias("bucket"), "hashtags"),
        keep=["bucket"]).groupBy("bucket", "hashtag").count()
    b = F.unix_seconds("bucket")
    # Window starts s, multiples of slide, with s <= bucket and bucket + g <= s + length.
    first = F.ceil((b + g - length_seconds) / F.lit(slide_seconds)).cast("long")
    last = F.floor(b / F.lit(slide_seconds)).cast("long")
    expanded = per_bucket.select(
        F.explode(F.sequence(first, last)).alias("_k"), "hashtag", "count")
    summed = expanded.groupBy("_k", "hashtag").agg(F.sum("count").alias("count"))
    start = F.timestamp_seconds(F.col("_k") * slide_seconds)
    return summed.select(start.alias("window_start"),
                         F.timestamp_seconds(F.col("_k") * slide_seconds + length_seconds).alias("window_end"),
                         "hashtag", F.col("count").cast("long").alias("count"))


def word_count_rollup(posts: DataFrame) -> DataFrame:
    """Word counts per hour, per day and overall in one long result.

    Days are summed from the hourly result and the overall level from the
    days, so the raw words are exploded and shuffled once.
    """
    hourly = word_counts(posts, 3600).select(
        F.col("window_start").alias("period_start"), "word", "count")
    daily = hourly.groupBy(window_start(F.col("period_start"), 86_400).alias("period_start"), "word") \
        .agg(F.sum("count").alias("count"))
    overall = daily.groupBy("word").agg(F.sum("count").alias("count"))
    return (hourly.select(F.lit("hour").alias("level"), "period_start", "word", "count")
            .unionByName(daily.select(F.lit("day").alias("level"), "period_start", "word", "count"))
            .unionByName(overall.select(F.lit("all").alias("level"),
                                        F.lit(None).cast("timestamp").alias("period_start"),
                                        "word", "count")))
