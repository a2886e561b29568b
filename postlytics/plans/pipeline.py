"""The batch pipeline: parse the feed once, write every table the jobs produce.

1. The feed is parsed once and written as one ingest table partitioned
   by status (post / rejected) and creation date: the posts table and
   the quarantine are partition-pruned views of it, and valid plus
   rejected rows equal the input.
2. The four counts are computed from the written posts table (a
   columnar read of only the columns each count needs) and written
   with their declared schemas.
3. The sentiment counts, index-ready documents and bulk files and,
   optionally, the plain-text export follow.
4. The repost-graph edge table is written for the graph jobs, and
   deletion notices are honoured by writing the posts table and the
   stored history again without the deleted ids.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postlytics.functions.windows import utc_date
from postlytics.operators import counts, feed, sentiment, users
from postlytics.operators.parse import parse_lines
from postlytics.sinks import documents as docs
from postlytics.sinks.tables import write_result
from postlytics.sources.tables import read_feed_lines, read_lexicon, read_stored_posts
from postlytics.streaming.feed import ingested, read_ingested_posts


def write_ingest_table(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Parse the feed once; write posts and rejects partitioned by status and date."""
    (ingested(read_feed_lines(spark, data_dir)).write.mode("overwrite")
     .partitionBy("status", "created_date").parquet(table_dir))


def run_batch_pipeline(spark: SparkSession, data_dir: str, out_dir: str, seconds: int = 60,
                       export_prefix: str | None = None) -> dict[str, str]:
    """Write the ingest table, the count tables, their documents and the bulk files.

    Returns the paths written, by name.
    """
    paths = {"ingested": os.path.join(out_dir, "ingested")}
    write_ingest_table(spark, data_dir, paths["ingested"])
    posts = read_ingested_posts(spark, paths["ingested"])
    results = {
        "word_counts": counts.word_counts(posts, seconds),
        "hashtag_counts": counts.hashtag_counts(posts, seconds),
        "type_counts": counts.type_counts(posts, seconds),
        "geo_counts": counts.geo_counts(posts, seconds),
    }
    for name, df in results.items():
        write_result(df, out_dir, name)
        paths[name] = os.path.join(out_dir, name)
    tables = {name: spark.read.parquet(path) for name, path in paths.items() if name != "ingested"}
    four = (tables["word_counts"], tables["hashtag_counts"], tables["type_counts"], tables["geo_counts"])
    for name, to_documents, table in zip(
            ("word", "hashtag", "type", "geo"),
            (docs.word_documents, docs.hashtag_documents, docs.type_documents, docs.geo_documents), four):
        paths[f"{name}_documents"] = os.path.join(out_dir, f"{name}_documents")
        docs.write_documents(to_documents(table), paths[f"{name}_documents"])
    paths["sentiment_counts"] = os.path.join(out_dir, "sentiment_counts")
    sentiment.sentiment_counts(posts, read_lexicon(spark, data_dir), seconds).write.mode("overwrite") \
        .parquet(paths["sentiment_counts"])
    paths["bulk"] = os.path.join(out_dir, "bulk")
    docs.write_bulk(docs.index_documents(*four), paths["bulk"])
    if export_prefix:
        docs.write_text_export(docs.export_lines(*four), export_prefix)
    paths["retweet_edges"] = os.path.join(out_dir, "retweet_edges")
    users.retweet_graph(posts).write.mode("overwrite").parquet(paths["retweet_edges"])
    paths.update(purge_deleted(spark, data_dir, paths["ingested"], out_dir))
    return paths


def purge_deleted(spark: SparkSession, data_dir: str, ingest_dir: str, out_dir: str) -> dict[str, str]:
    """Write the posts table and the stored history without ids named by deletion notices.

    The deletion report is written beside them.  Inputs are left as they
    are; the purged tables are new outputs.
    """
    parsed = parse_lines(read_feed_lines(spark, data_dir), extras=True)
    posts = read_ingested_posts(spark, ingest_dir)
    stored = read_stored_posts(spark, data_dir)
    report = feed.apply_deletions(parsed, posts, stored)
    paths = {name: os.path.join(out_dir, name) for name in ("deletions", "posts_purged", "history_purged")}
    report.write.mode("overwrite").parquet(paths["deletions"])
    deleted = spark.read.parquet(paths["deletions"]).select("id")
    dated = posts.withColumn("created_date", utc_date(F.col("created_at")))
    feed.remove_deleted(dated, deleted).write.mode("overwrite").partitionBy("created_date") \
        .parquet(paths["posts_purged"])
    feed.remove_deleted(stored, deleted).write.mode("overwrite").parquet(paths["history_purged"])
    return paths
