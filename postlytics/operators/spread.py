"""How posts spread and change: repost velocity, language mix, deletion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import lower_text

# Horizons after an original's first repost, in minutes.
VELOCITY_MINUTES = (10, 60, 360)


def repost_velocity(posts: DataFrame, minutes=VELOCITY_MINUTES) -> DataFrame:
    """Per reposted original: distinct reposts within each horizon after its first repost.

    Each repost id counts once, at its earliest creation time.  The first
    repost time is one grouping per original joined back to the reposts;
    a viral original is one row on the grouped side, so the join stays
    balanced (AQE splits a skewed partition of the repost side).
    """
    reposts = posts.filter(F.col("retweeted_id").isNotNull()) \
        .groupBy("retweeted_id", "id").agg(F.min("created_at").alias("t"))
    first = reposts.groupBy("retweeted_id").agg(F.min("t").alias("first_repost_at"))
    timed = reposts.join(first, "retweeted_id")
    lag = F.unix_micros("t") - F.unix_micros("first_repost_at")
    aggs = [F.count(F.when(lag < F.lit(m * 60_000_000), 1)).alias(f"reposts_{m}m") for m in minutes]
    return timed.groupBy("retweeted_id", "first_repost_at").agg(
        *aggs, F.count(F.lit(1)).alias("reposts_total"))


def user_language_mix(posts: DataFrame) -> DataFrame:
    """Per user: distinct posts, languages used, the top language and its share of lines.

    Languages are trimmed and lowercased; lines without a language count
    in ``lines`` but not in the mix.  Ties for the top language go to the
    smallest code.
    """
    norm = posts.select("user_id", "id", lower_text(F.trim(F.col("lang"))).alias("lang"))
    per_lang = norm.groupBy("user_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    langs = per_lang.filter(F.col("lang").isNotNull())
    mix = langs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("languages"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("lang").alias("lang"))).alias("_top"),
        F.sum("n").alias("_with_lang"))
    totals = norm.groupBy("user_id").agg(F.countDistinct("id").alias("posts"), F.count(F.lit(1)).alias("lines"))
    out = totals.join(mix, "user_id", "left")
    return out.select(
        "user_id", "posts", "lines", F.coalesce("languages", F.lit(0)).cast("long").alias("languages"),
        F.col("_top.lang").alias("top_lang"),
        (-F.col("_top.neg") / F.col("_with_lang")).alias("top_share"))


def deletion_latency(parsed: DataFrame, posts: DataFrame) -> DataFrame:
    """Per deleted id that the feed carried: creation, earliest notice, seconds between."""
    from postlytics.operators.feed import deletion_notices
    notices = deletion_notices(parsed).filter(F.col("deleted_at").isNotNull())
    created = posts.groupBy("id").agg(F.min("created_at").alias("created_at"))
    joined = notices.join(created, "id")
    secs = F.floor((F.unix_micros("deleted_at") - F.unix_micros("created_at")) / 1_000_000).cast("long")
    return joined.select("id", "created_at", "deleted_at", secs.alias("latency_seconds"))
