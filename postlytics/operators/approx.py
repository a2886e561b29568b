"""Sketches for live dashboards: distinct users, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.windows import window_end, window_start
from postlytics.operators.counts import hashtag_occurrences


def approx_distinct_users(posts: DataFrame, seconds: int = 3600, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window (relative SD ``rsd``)."""
    timed = posts.select(window_start(F.col("created_at"), seconds).alias("window_start"), "user_id")
    agg = timed.groupBy("window_start").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))
    return agg.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"), "users")


def approx_top_hashtags(posts: DataFrame, support: float = 0.01, counters: int = 20_000) -> DataFrame:
    """Heavy-hitter hashtags over all time with bounded memory.

    ``approx_top_k`` tracks at most ``counters`` tags in each task and
    merges those summaries, so only they are shuffled.  With 20,000 tags
    tracked every tag that makes up ``support`` of all occurrences is
    reported within 1% of its count.  Tags are reported when their
    estimate reaches 0.75 * support of all occurrences.
    """
    least = 0.75 * support
    k = min(int(1 / least) + 1, counters)
    top = hashtag_occurrences(posts.select("hashtags")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(hashtag, {k}, {counters})").alias("top"))
    found = top.select("total", F.explode("top").alias("tag"))
    return found.filter(F.col("tag.count") >= F.lit(least) * F.col("total")) \
        .select(F.col("tag.item").alias("hashtag"), F.col("tag.count").cast("double").alias("count"))


def approx_like_quantiles(posts: DataFrame, probabilities=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Percentiles of the largest like count of each original post.

    ``percentile_approx`` keeps a bounded quantile summary per task; its
    rank error is 1/accuracy of the number of values.
    """
    originals = posts.filter(~F.col("is_retweet")).groupBy("id").agg(
        F.max("favorite_count").alias("likes"))
    probs = [float(p) for p in probabilities]
    q = originals.agg(F.percentile_approx("likes", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))
