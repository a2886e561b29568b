"""Hashtag co-occurrence and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import hashtag_set


def tag_pairs(tags) -> F.Column:
    """Unordered pairs (a < b in code-point order) of a post's own tag set."""
    ordered = F.array_sort(tags)
    pairs = F.transform(ordered, lambda a, i: F.transform(
        F.slice(ordered, i + 2, F.greatest(F.size(ordered) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    return F.flatten(pairs)


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Pairs of different tags used on the same post, counted by distinct post ids.

    Pairs come only from one post's own tag set (bounded by its tags);
    the distinct-id count aggregates partially before the shuffle.
    """
    tagged = posts.select("id", hashtag_set(F.col("hashtags")).alias("tags")).filter(F.size("tags") >= 2)
    pairs = tagged.select("id", F.explode(tag_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.countDistinct("id").alias("posts"))


def hashtag_user_reach(posts: DataFrame) -> DataFrame:
    """Per tag: lines, distinct posts and distinct users carrying it."""
    tagged = posts.select("id", "user_id", F.explode(hashtag_set(F.col("hashtags"))).alias("hashtag"))
    return tagged.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("id").alias("posts"),
        F.countDistinct("user_id").alias("users"))
