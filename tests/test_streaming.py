"""Streams over a landing folder equal the batch jobs, across a stop and restart."""

import datetime as dt
import glob
import os
import re
import shutil
import threading
import time
from collections import Counter

from pyspark.sql import functions as F

from postlytics.functions.geo import shortest_float_text
from postlytics.operators import counts
from postlytics.plans import batch
from postlytics.sources.tables import read_feed_lines, read_tracked_terms
from postlytics.streaming import counts as live
from postlytics.streaming import jobs
from postlytics.streaming.alerts import AlertRule
from postlytics.streaming.dedup import first_deliveries
from postlytics.streaming.feed import posts_stream
from postlytics.streaming.incremental import read_table, update_word_counts


def _landing(spark, data_dir, tmp_path, files=6):
    """An empty landing folder, and a function that lets the next ``n`` files of the feed land."""
    staged = str(tmp_path / "staged")
    read_feed_lines(spark, data_dir).repartitionByRange(files, "line_id").sortWithinPartitions("line_id") \
        .write.parquet(staged)
    parts = list(enumerate(sorted(glob.glob(os.path.join(staged, "part-*.parquet")))))
    landing = tmp_path / "landing"
    landing.mkdir()
    start = time.time() - 1000

    def release(n=files):
        for i, part in parts[:n]:
            hidden, landed = str(landing / f".feed-{i:05d}"), str(landing / f"feed-{i:05d}.parquet")
            shutil.copyfile(part, hidden)
            os.utime(hidden, (start + i, start + i))
            os.rename(hidden, landed)
        del parts[:n]
    return str(landing), release


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _long(posts, time_col="arrived_at", seconds=60):
    """The batch counts in the form the stream jobs return."""
    geo = counts.geo_counts(posts, seconds, time_col=time_col)
    parts = [("word", "word", counts.word_counts(posts, seconds, time_col=time_col)),
             ("hashtag", "hashtag", counts.hashtag_counts(posts, seconds, time_col=time_col)),
             ("type", "tweet_type", counts.type_counts(posts, seconds, time_col=time_col)),
             ("geo", "key", geo.withColumn("key", F.concat_ws(",", shortest_float_text(F.col("lat")), shortest_float_text(F.col("lon")))))]
    out = [table.select(F.lit(name).alias("result"), "window_start", "window_end", F.col(key).alias("key"), "count")
           for name, key, table in parts]
    return out[0].unionByName(out[1]).unionByName(out[2]).unionByName(out[3])


def test_live_counts_and_ingest_survive_restart(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    work, posts = str(tmp_path / "work"), _long(batch.posts(spark, small_dir)).collect()
    release(3)
    first = jobs.post_analytics_stream(spark, landing, work).collect()
    assert first and set(first) < set(posts)  # closed windows only, and final
    release()
    result = jobs.post_analytics_stream(spark, landing, work, finish=True, export_prefix=str(tmp_path / "text-"))
    assert sorted(result.collect()) == sorted(posts)
    assert _same(jobs.stream_ingest_posts(spark, landing, work), batch.posts(spark, small_dir))
    # Each window was written once, by one batch, with its documents.
    stored = spark.read.parquet(jobs.count_table(work, "word"))
    assert stored.groupBy("window_start", "word").count().filter("count > 1").count() == 0
    assert spark.read.text(f"{work}/live_bulk/*/*").count() == 2 * len(posts)
    later = [r for r in posts if r.result == "type" and r not in first]
    assert {r.value for r in spark.read.text(str(tmp_path / "text-tweetTypeCount.txt")).collect()} == {
        f"({r.key},{int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)},{r['count']})" for r in later}


def test_state_has_partitions_by_cores(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release()
    chosen, work = spark.conf.get("spark.sql.shuffle.partitions"), str(tmp_path / "work")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        jobs.stream_counts(spark, landing, work, "type")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", chosen)
    assert len(glob.glob(f"{work}/_checkpoints/live_type/state/0/[0-9]*")) == 2 * spark.sparkContext.defaultParallelism


def test_last_windows_close_right_after_the_last_posts(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release()
    work, expected = str(tmp_path / "work"), counts.type_counts(batch.posts(spark, small_dir), 60, time_col="arrived_at")
    assert _same(jobs.stream_counts(spark, landing, work, "type", finish=True), expected)
    assert len(glob.glob(f"{work}/_checkpoints/live_type/commits/[0-9]*")) == 2


def test_job_counts_files_that_land_while_it_runs(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    work, expected = str(tmp_path / "work"), counts.type_counts(batch.posts(spark, small_dir), 60, time_col="arrived_at").collect()
    queries = jobs.start_post_analytics(spark, landing, work, kinds=("type",))
    runner = threading.Thread(target=jobs.run_until_stopped, args=(queries,))
    runner.start()

    def wait_for(n):
        deadline = time.time() + 150
        while time.time() < deadline and (table := live.read_counts(spark, jobs.count_table(work, "type"), "type")).count() < n:
            time.sleep(1)
        return table.collect()

    release(2)
    early = wait_for(1)
    release()
    assert early and set(early) <= set(wait_for(len(expected) - 4)) <= set(expected)
    queries[1].stop()  # stops the others too
    runner.join(60)
    assert not runner.is_alive() and not any(query.isActive for query in queries)
    assert sorted(jobs.stream_counts(spark, landing, work, "type", finish=True).collect()) == sorted(expected)


def test_stream_dedup_equals_batch(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release(3)
    work = str(tmp_path / "work")
    jobs.stream_dedup_posts(spark, landing, work, files_per_trigger=1)
    release()
    got = jobs.stream_dedup_posts(spark, landing, work, files_per_trigger=1)
    assert _same(got, batch.dedup_posts(spark, small_dir).drop("deliveries"))


def test_first_deliveries_need_no_python_per_id(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release()
    jobs.run_ingest(spark, landing, str(tmp_path / "work"))
    firsts = first_deliveries(posts_stream(spark, jobs.ingest_table(str(tmp_path / "work"))))
    assert "Python" not in (plan := firsts._jdf.queryExecution().toString()) and "Pandas" not in plan


def test_incremental_runs_equal_full_count(spark, small_dir, tmp_path):
    lines = read_feed_lines(spark, small_dir)
    table = str(tmp_path / "wc")
    hi = lines.agg(F.max("line_id")).first()[0]
    for upto in (hi // 4, hi // 2, hi // 2, hi, hi):
        update_word_counts(spark, lines.filter(F.col("line_id") <= upto), table)
    assert _same(read_table(spark, table), batch.word_counts(spark, small_dir))


def test_filtered_stream_counts_equal_filtered_batch(spark, small_dir, tmp_path):
    from postlytics.operators import filters
    from postlytics.operators.parse import parse_lines, posts_of
    landing, release = _landing(spark, small_dir, tmp_path)
    release()
    work = str(tmp_path / "work")
    terms = read_tracked_terms(spark, small_dir)
    got = jobs.post_analytics_stream(spark, landing, work, files_per_trigger=2, terms=terms,
                                     languages=["en"], region=False, finish=True)
    geo = ("point_lat", "point_lon", "ring_vertices", "ring_min_lat", "ring_max_lat", "ring_min_lon",
           "ring_max_lon")
    p = posts_of(parse_lines(read_feed_lines(spark, small_dir), extras=True), *geo)
    kept = filters.filter_combined(p, terms, ["en"], False)
    expected = counts.type_counts(kept, 60, time_col="arrived_at").select(
        "window_start", "window_end", F.col("tweet_type").alias("key"), "count")
    assert _same(got.filter(F.col("result") == "type").select("window_start", "window_end", "key", "count"),
                 expected)


def test_stream_top_hashtags_equal_batch_boards(spark, small_dir, tmp_path):
    from postlytics.operators import rankings
    landing, release = _landing(spark, small_dir, tmp_path)
    release(3)
    work = str(tmp_path / "work")
    jobs.stream_top_hashtags(spark, landing, work, files_per_trigger=1)
    release()
    got = jobs.stream_top_hashtags(spark, landing, work, files_per_trigger=1)
    posts = batch.posts(spark, small_dir)
    expected = rankings.top_k_per_window(counts.hashtag_counts(posts, 3600, time_col="arrived_at"), "hashtag", 10)
    assert _same(got, expected)


def test_event_time_stream_with_long_delay_equals_batch(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    work = str(tmp_path / "work")
    release(3)
    jobs.stream_event_time_counts(spark, landing, work, delay="48 hours")
    release()
    got = jobs.stream_event_time_counts(spark, landing, work, delay="48 hours", finish=True)
    assert sorted(got.collect()) == sorted(_long(batch.posts(spark, small_dir), "created_at").collect())
    assert {r.dropped for r in jobs.event_time_dropped(spark, work).collect()} == {0}


def test_event_time_stream_reports_late_rows(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    work = str(tmp_path / "work")
    for n in (2, 2, 1):
        release(n)
        jobs.stream_event_time_counts(spark, landing, work, delay="0 seconds")
    release()
    got = jobs.stream_event_time_counts(spark, landing, work, delay="0 seconds", finish=True)
    dropped = {r.result: r.dropped for r in jobs.event_time_dropped(spark, work).collect()}
    counted = {r.result: r.n for r in got.groupBy("result").agg(F.sum("count").alias("n")).collect()}
    everything = _long(batch.posts(spark, small_dir), "created_at").groupBy("result").agg(F.sum("count").alias("n")).collect()
    assert {r.result: r.n for r in everything} == {kind: counted[kind] + dropped[kind] for kind in counted}
    assert dropped["type"] > 0 and dropped["word"] > dropped["type"]


def test_stream_quarantine_equals_batch(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release(3)
    work = str(tmp_path / "work")
    jobs.run_ingest(spark, landing, work, 1)
    release()
    jobs.run_ingest(spark, landing, work, 1)
    assert _same(jobs.stream_quarantine(spark, work), batch.quarantine_bad_lines(spark, small_dir))


def test_term_alerts_are_raised_once(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    work, terms, rule = str(tmp_path / "work"), read_tracked_terms(spark, small_dir), AlertRule(1800, 3, 2, 1.5)
    release(4)
    early = jobs.term_alerts(spark, landing, work, terms, rule=rule).collect()
    release()
    found = jobs.term_alerts(spark, landing, work, terms, rule=rule, finish=True).collect()

    def window(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 1800

    texts, needed = batch.posts(spark, small_dir).select("arrived_at", "text").collect(), {}
    for r in terms.collect():
        needed[r.term_id] = set(re.findall(r"\w+", r.term.lower()))
    counted = Counter((i, window(r.arrived_at)) for r in texts for i, term in needed.items()
                      if term and term <= set(re.findall(r"\w+", r.text.lower())))
    first = window(read_feed_lines(spark, small_dir).agg(F.min("arrived_at")).first()[0])
    expected = {(i, w, n, base) for (i, w), n in counted.items()
                for base in [sum(counted[i, w - k] for k in (1, 2, 3)) / 3] if n >= 2 and n >= 1.5 * base and w >= first + 3}
    assert expected and {(r.term_id, window(r.window_start), r["count"], r.baseline) for r in found} == expected
    assert len(found) == len(expected) and set(early) <= set(found)


def test_last_alerts_come_right_after_the_last_posts(spark, small_dir, tmp_path):
    landing, release = _landing(spark, small_dir, tmp_path)
    release()
    work, rule = str(tmp_path / "work"), AlertRule(1800, 3, 2, 1.5)
    assert jobs.term_alerts(spark, landing, work, read_tracked_terms(spark, small_dir), rule=rule, finish=True).count() > 0
    assert len(glob.glob(f"{work}/term_alerts/_checkpoint/commits/[0-9]*")) == 2
