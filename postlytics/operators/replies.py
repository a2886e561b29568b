"""Conversations rebuilt from replies, however deep they go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import materialize


def thread_positions(parents: DataFrame) -> DataFrame:
    """(id, root_id, depth) for every reply of ``parents`` (id, parent_id; ids unique) that leads to a root.

    Pointer jumping: each round replaces a reply's pointer by the pointer
    of the post it points to, so the distance covered doubles and a chain
    of n replies takes about log2(n) rounds.  In every round some reply
    reaches its root, unless only those are left that run in circles;
    they belong to no thread.
    """
    replies = parents.select(F.col("id").alias("up"), F.lit(True).alias("open"))
    # "up" is the farthest post known above a reply, "open" tells that it is a reply itself.
    state = materialize(parents.select("id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"))
                        .join(replies, "up", "left").select("id", "up", "depth", F.coalesce("open", F.lit(False)).alias("open")))
    left = state.filter("open").count()
    while left:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("open").alias("further"))
        moved = state.filter("open").join(above, "up") \
            .select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("further").alias("open"))
        state = materialize(state.filter("not open").unionByName(moved))
        before, left = left, state.filter("open").count()
        if left == before:
            break
    return state.filter("not open").select("id", F.col("up").alias("root_id"), "depth")


def reply_threads(posts: DataFrame) -> DataFrame:
    """Per root post: whether it was seen, distinct replies and repliers at any depth, and the greatest depth.

    ``posts`` has id, user_id and reply_to_id, null for posts that answer
    nothing.  If lines of one post name several parents, the smallest counts.
    """
    posts = materialize(posts.select("id", "user_id", "reply_to_id"))
    parents = posts.groupBy("id").agg(F.min("reply_to_id").alias("parent_id")).filter("parent_id is not null")
    placed = thread_positions(materialize(parents))
    threads = posts.select("id", "user_id").distinct().join(placed, "id").groupBy("root_id").agg(
        F.count_distinct("id").alias("replies"), F.count_distinct("user_id").alias("repliers"), F.max("depth").alias("depth"))
    seen = posts.select(F.col("id").alias("root_id"), F.lit(True).alias("seen")).distinct()
    return threads.join(seen, "root_id", "left") \
        .select("root_id", F.coalesce("seen", F.lit(False)).alias("root_seen"), "replies", "repliers", "depth")
