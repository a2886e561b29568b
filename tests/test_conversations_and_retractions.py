"""Reply threads against a walk up every chain; deleted posts against counts made without them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postlytics.operators import replies, retractions
from postlytics.operators.parse import parse_lines, posts_of
from postlytics.plans import batch
from postlytics.sources.tables import read_feed_lines


def threads_by_walking(rows):
    """(root, seen, replies, repliers, depth) from (id, user, parent) lines."""
    parents, users = {}, defaultdict(set)
    for post, user, parent in rows:
        users[post].add(user)
        if parent is not None:
            parents[post] = min(parent, parents.get(post, parent))
    found = defaultdict(lambda: [0, set(), 0])
    for post in parents:
        at, depth, passed = post, 0, set()
        while at in parents and at not in passed:
            passed.add(at)
            at, depth = parents[at], depth + 1
        if at not in parents:
            found[at][0] += 1
            found[at][1] |= users[post]
            found[at][2] = max(found[at][2], depth)
    return {(root, root in users, n, len(who), depth) for root, (n, who, depth) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_threads_of_both_feeds(spark, data_root, folder):
    rows = []
    for name in ("feed_lines", "reply_lines"):
        lines = parse_lines(read_feed_lines(spark, f"{data_root}/{folder}", name), extras=True)
        rows += posts_of(lines, "reply_to_id").select("id", "user_id", "reply_to_id").collect()
    found = batch.reply_threads(spark, f"{data_root}/{folder}").collect()
    assert len(found) > 5 and set(map(tuple, found)) == threads_by_walking(rows) and len(found) == len(set(found))


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(replies, "materialize", lambda df: rounds.append(1) or df.checkpoint())
    # A chain of 10,000 replies, posts that name themselves or each other, and a reply to such a post.
    chain = spark.range(1, 10_001).select("id", (F.col("id") - 1).alias("parent_id"))
    circles = spark.createDataFrame([(-1, -1), (-2, -3), (-3, -2), (-4, -3)], "id long, parent_id long")
    found = replies.thread_positions(chain.union(circles))
    assert found.agg(F.count("id"), F.max("depth"), F.min("root_id"), F.max("root_id")).first() == (10_000, 10_000, 0, 0)
    assert found.filter("id != depth").count() == 0 and len(rounds) <= 17


def test_retracted_tables_equal_counts_without_deleted_posts(spark, small_dir, tmp_path):
    lines = parse_lines(read_feed_lines(spark, small_dir), extras=True)
    deleted = lines.filter("delete_id is not null").select(F.col("delete_id").alias("id")).distinct()
    tables = str(tmp_path / "tables")
    retractions.publish_counts(posts_of(lines), tables)
    changed = batch.retract_deleted_posts(spark, small_dir, tables).collect()
    assert changed and all(0 <= r.remaining < r.published for r in changed)
    for kind, (count, _) in retractions.COUNTED.items():
        expected = count(posts_of(lines).join(deleted, "id", "left_anti"))
        found = retractions.read_published(spark, tables, kind).select(*expected.columns)
        assert sorted(found.collect()) == sorted(expected.collect())
    removed = [r for r in changed if not r.remaining]
    assert spark.read.text(f"{tables}/retracted_bulk/*/delete").filter("value like '{\"delete\":%'").count() == len(removed)
    assert spark.read.text(f"{tables}/retracted_bulk/*/update").count() == 2 * (len(changed) - len(removed))
    assert batch.retract_deleted_posts(spark, small_dir, tables).count() == 0


def test_a_date_that_loses_all_counts_is_emptied(spark, tmp_path):
    posts = batch.posts_of(parse_lines(spark.createDataFrame(
        [(1, '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":"only one","user":{"id":1}}'),
         (2, '{"created_at":"Tue Jan 02 00:00:00 +0000 2024","id":2,"text":"another day","user":{"id":1}}')], "line_id long, line string")
        .withColumn("arrived_at", F.lit(None).cast("timestamp"))))
    retractions.publish_counts(posts, str(tmp_path))
    retractions.retract_posts(spark, posts, spark.createDataFrame([(1,)], "id long"), str(tmp_path), str(tmp_path / "bulk"))
    assert {r.word for r in retractions.read_published(spark, str(tmp_path), "word").collect()} == {"another", "day"}
