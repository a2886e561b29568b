"""Deleted posts taken out of published count tables and search indexes.

Corrected counts are counted anew from the posts that are left, only for
the windows and keys that a deleted post had touched.  Nothing is
subtracted, so a run that is repeated, or resumed after a crash, changes
nothing that is right already.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from postlytics.functions.geo import shortest_float_text
from postlytics.functions.windows import utc_date
from postlytics.operators import counts
from postlytics.session import stored
from postlytics.sinks import documents as docs
from postlytics.sinks.tables import RESULT_TABLES

#: Result -> its counting function and key columns.
COUNTED = {
    "word": (counts.word_counts, ["word"]),
    "hashtag": (counts.hashtag_counts, ["hashtag"]),
    "type": (counts.type_counts, ["tweet_type", "start_millis"]),
    "geo": (counts.geo_counts, ["lat", "lon"]),
}


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("window_date", utc_date(F.col("window_start")))


def publish_counts(posts: DataFrame, tables_dir: str, seconds: int = 60) -> None:
    """Write the four count tables, partitioned by the date of their windows."""
    for kind, (count, _) in COUNTED.items():
        _dated(count(posts, seconds)).write.mode("overwrite").partitionBy("window_date") \
            .parquet(os.path.join(tables_dir, f"{kind}_counts"))


def read_published(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """A published count table.  A date that lost all its counts is left with rows of 0, which are skipped here."""
    schema = StructType([*RESULT_TABLES[f"{kind}_counts"].fields, StructField("window_date", DateType())])
    return spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{kind}_counts")).filter("count > 0")


def _key_text(kind: str) -> F.Column:
    if kind == "geo":
        return F.concat(shortest_float_text(F.col("lat")), F.lit(","), shortest_float_text(F.col("lon")))
    return F.col(COUNTED[kind][1][0])


def changed_counts(posts: DataFrame, deleted: DataFrame, published: DataFrame, kind: str, seconds: int = 60) -> DataFrame:
    """Published rows that deleted posts still count in, with ``remaining``, the count without them.

    ``deleted`` holds the ids; only they are counted to find the rows, and
    only those rows are counted again.
    """
    count, keys = COUNTED[kind]
    keys = ["window_start", "window_end", *keys]
    touched = count(posts.join(deleted, "id", "left_semi"), seconds).select(*keys)
    left = count(posts.join(deleted, "id", "left_anti"), seconds).join(touched, keys, "left_semi").withColumnRenamed("count", "remaining")
    return published.join(touched, keys, "left_semi").join(left, keys, "left") \
        .withColumn("remaining", F.coalesce("remaining", F.lit(0)).cast("long")).filter("count != remaining")


def retract_posts(spark: SparkSession, posts: DataFrame, deleted: DataFrame, tables_dir: str, bulk_dir: str,
                  seconds: int = 60) -> DataFrame:
    """Correct the published tables and write index actions; returns what changed.

    Only dates with a changed row are rewritten.  The actions in
    ``bulk_dir`` update the documents of corrected rows and delete those
    of rows that reach 0.  The result has one row per changed row:
    (result, window_start, window_end, key, published, remaining).
    """
    report = None
    for kind, (_, keys) in COUNTED.items():
        published = read_published(spark, tables_dir, kind)
        changed = stored(changed_counts(posts, deleted, published, kind, seconds), f"changed-{kind}")
        rows = changed.select(F.lit(kind).alias("result"), "window_start", "window_end", _key_text(kind).alias("key"),
                              F.col("count").alias("published"), "remaining")
        report = rows if report is None else report.unionByName(rows)
        if changed.isEmpty():
            continue
        corrected = changed.drop("count").withColumnRenamed("remaining", "count")
        gone = corrected.filter("count = 0")
        docs.write_bulk(docs.INDEXED[kind](corrected.filter("count > 0").drop("window_date")), os.path.join(bulk_dir, kind, "update"))
        docs.write_removals(docs.INDEXED[kind](gone.drop("window_date")), os.path.join(bulk_dir, kind, "delete"))
        # Rows of 0 are only kept where a date would have no row left to replace the old ones.
        dates = corrected.select("window_date").distinct()
        kept = published.join(F.broadcast(dates), "window_date", "left_semi") \
            .join(changed, ["window_start", "window_end", *keys], "left_anti").unionByName(corrected.filter("count > 0"))
        kept = stored(kept, f"corrected-{kind}")
        emptied = gone.join(kept, "window_date", "left_anti")
        kept.unionByName(emptied).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("window_date").parquet(os.path.join(tables_dir, f"{kind}_counts"))
    return report
