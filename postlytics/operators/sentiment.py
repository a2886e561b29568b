"""Lexicon sentiment of posts, per window and per hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import hashtag_set, tokens_of
from postlytics.functions.windows import window_end, window_start


def label_of(score) -> F.Column:
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def post_sentiment(posts: DataFrame, lexicon: DataFrame, keep=("line_id", "id")) -> DataFrame:
    """Sum of lexicon scores over all token occurrences, and its sign label.

    Tokens are exploded and looked up by a join that broadcasts
    a small lexicon; the per-line sum is aggregated partially inside each task, so
    the shuffle carries about one row per post.  Lines without any token
    keep a row through ``explode_outer``.
    """
    keep = list(keep)
    toks = posts.select(*keep, F.explode_outer(tokens_of(F.col("text"))).alias("token"))
    lex = lexicon.select(F.col("word").alias("token"), "score")
    scored = toks.join(lex, "token", "left")
    total = scored.groupBy(*keep).agg(F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("score"))
    return total.withColumn("sentiment", label_of(F.col("score")))


def sentiment_counts(posts: DataFrame, lexicon: DataFrame, seconds: int = 60) -> DataFrame:
    scored = post_sentiment(posts, lexicon, keep=("line_id", "created_at"))
    timed = scored.select(window_start(F.col("created_at"), seconds).alias("window_start"), "sentiment")
    counted = timed.groupBy("window_start", "sentiment").count()
    return counted.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                          "sentiment", "count")


def hashtag_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per hashtag: lines of each sentiment carrying it (tag once per line)."""
    scored = post_sentiment(posts, lexicon, keep=("line_id", "hashtags"))
    tags = scored.select(F.explode(hashtag_set(F.col("hashtags"))).alias("hashtag"), "sentiment")
    return tags.groupBy("hashtag").agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("neutral"))


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: judgements, pairs with judgements of the same post by others, and how many of those agree.

    Pairs are counted from group sizes and never made: a judgement meets
    all judgements of its post except those by its own annotator.  Labels
    other than positive, negative and neutral are left out.
    """
    label = F.lower(F.trim("label"))
    sizes = labels.select("post_id", "annotator_id", label.alias("label")).filter(label.isin("positive", "negative", "neutral")) \
        .groupBy("post_id", "annotator_id", "label").agg(F.count(F.lit(1)).alias("own"))

    def total(*keys: str) -> F.Column:
        return F.sum("own").over(Window.partitionBy("post_id", *keys))

    met = sizes.select("annotator_id", "own", (F.col("own") * (total() - total("annotator_id"))).alias("pairs"),
                       (F.col("own") * (total("label") - F.col("own"))).alias("agreed"))
    return met.groupBy("annotator_id").agg(F.sum("own").alias("judgements"), F.sum("pairs").alias("pairs"), F.sum("agreed").alias("agreed")) \
        .withColumn("agreement", F.when(F.col("pairs") > 0, F.col("agreed") / F.col("pairs")))
