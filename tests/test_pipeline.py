"""The batch pipeline writes tables that read back equal to the jobs."""

import json

from pyspark.sql import functions as F

from postlytics.plans import batch
from postlytics.plans.pipeline import run_batch_pipeline
from postlytics.streaming.feed import read_ingested_posts, read_quarantine
from postlytics.sources.tables import read_feed_lines


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pipeline_tables_read_back_equal(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    paths = run_batch_pipeline(spark, small_dir, out, export_prefix=str(tmp_path / "export-"))
    posts = read_ingested_posts(spark, paths["ingested"])
    rejects = read_quarantine(spark, paths["ingested"])
    assert posts.count() + rejects.count() == read_feed_lines(spark, small_dir).count()
    assert _same(posts, batch.ingest_posts(spark, small_dir))
    assert _same(rejects, batch.quarantine_bad_lines(spark, small_dir))
    assert _same(spark.read.parquet(paths["word_counts"]), batch.word_counts(spark, small_dir))
    assert _same(spark.read.parquet(paths["geo_counts"]), batch.geo_counts(spark, small_dir))
    assert _same(spark.read.parquet(paths["sentiment_counts"]), batch.sentiment_counts(spark, small_dir))
    for name in ("word_documents", "hashtag_documents", "type_documents", "geo_documents"):
        written = spark.read.text(paths[name]).withColumnRenamed("value", "document")
        assert _same(written, getattr(batch, name)(spark, small_dir).select("document")), name
    bulk = [json.loads(r.value) for r in spark.read.text(paths["bulk"]).collect()]
    n_docs = batch.index_write(spark, small_dir).count()
    actions = [b for b in bulk if set(b) == {"index"} and "_id" in b["index"]]
    assert len(bulk) == 2 * n_docs and len(actions) == n_docs
    dates = {p.name for p in (tmp_path / "out" / "ingested" / "status=post").iterdir() if p.is_dir()}
    assert dates and all(d.startswith("created_date=") for d in dates)


def test_pipeline_purges_deleted_ids_and_writes_edges(spark, data_root, tmp_path):
    import os
    d = os.path.join(data_root, "sf0.01")
    paths = run_batch_pipeline(spark, d, str(tmp_path / "out"))
    deleted = spark.read.parquet(paths["deletions"])
    assert _same(deleted, batch.apply_deletions(spark, d))
    purged = spark.read.parquet(paths["posts_purged"])
    history = spark.read.parquet(paths["history_purged"])
    assert purged.join(deleted, "id").count() == 0 and history.join(deleted, "id").count() == 0
    in_feed = deleted.filter("in_feed").select("id")
    all_posts = batch.ingest_posts(spark, d)
    assert purged.count() == all_posts.count() - all_posts.join(in_feed, "id").count()
    assert _same(spark.read.parquet(paths["retweet_edges"]), batch.retweet_graph(spark, d))


def test_jobs_read_the_ingest_table_when_configured(spark, small_dir, tmp_path):
    from postlytics.plans.batch import POSTS_SOURCE_CONF, POSTS_TABLE_CONF
    from postlytics.plans.pipeline import write_ingest_table
    table = str(tmp_path / "ingested")
    write_ingest_table(spark, small_dir, table)
    names = ["hashtag_counts", "filter_region", "filter_combined", "feed_health", "quarantine_bad_lines",
             "ingest_posts", "index_write"]
    parsed_results = {n: getattr(batch, n)(spark, small_dir) for n in names}
    spark.conf.set(POSTS_TABLE_CONF, table)
    spark.conf.set(POSTS_SOURCE_CONF, small_dir)
    try:
        for n in names:
            from_table = getattr(batch, n)(spark, small_dir)
            plan = from_table._jdf.queryExecution().executedPlan().toString()
            assert "parseJson" not in plan, n
            assert _same(from_table, parsed_results[n]), n
        other = batch.ingest_posts(spark, small_dir + "/")  # another folder is parsed, not answered from this table
        assert "parseJson" in other._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(POSTS_SOURCE_CONF)
        spark.conf.unset(POSTS_TABLE_CONF)


def test_jobs_parse_the_feed_once(spark, small_dir):
    for name in ("top_liked", "user_language_mix", "filter_combined", "apply_deletions", "deletion_latency",
                 "late_arrivals", "index_write", "text_export"):
        plan = getattr(batch, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") <= 1, name
