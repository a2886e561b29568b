"""Incremental word counts: each run merges only the lines that landed since the last.

The counts table is partitioned by the hour of its windows.  A run
reads lines with line_id above the remembered one, counts their words,
and rewrites only the hour partitions those windows fall in (dynamic
partition overwrite), adding the new counts to the stored ones.  Each
partition records the line_id its counts run through, so a run that is
repeated after a crash -- before or after the data commit -- adds
nothing twice.  The remembered line_id is written last.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.counts import word_counts
from postlytics.operators.parse import ingest
from postlytics.functions.windows import window_start
from postlytics.schema import WORD_COUNTS
from postlytics.session import checkpoint_root

STATE_FILE = "_last_line_id.json"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_state(spark: SparkSession, table_dir: str) -> int:
    fs, p = _hadoop_fs(spark, os.path.join(table_dir, STATE_FILE))
    if not fs.exists(p):
        return 0
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(json.loads(data)["last_line_id"])


def write_state(spark: SparkSession, table_dir: str, last_line_id: int) -> None:
    fs, p = _hadoop_fs(spark, os.path.join(table_dir, STATE_FILE))
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps({"last_line_id": int(last_line_id)}).encode("utf-8")))
    finally:
        out.close()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    fs, p = _hadoop_fs(spark, table_dir)
    if not fs.exists(p) or not any(s.getPath().getName().startswith("hour=") for s in fs.listStatus(p)):
        return spark.createDataFrame([], WORD_COUNTS)
    return spark.read.parquet(table_dir).select("window_start", "window_end", "word", "count")


def update_word_counts(spark: SparkSession, lines: DataFrame, table_dir: str, seconds: int = 60) -> int:
    """One incremental run over ``lines``; returns the line_id it is now current to.

    A line is added to an hour partition only when its line_id is above
    both the remembered line_id and the partition's own through-line_id,
    so partitions committed by an interrupted earlier run are not counted
    again even if the feed has grown since.
    """
    checkpoint_root(spark)
    last = read_state(spark, table_dir)
    new_lines = lines.filter(F.col("line_id") > F.lit(last))
    upto = new_lines.agg(F.max("line_id")).first()[0]
    if upto is None:
        return last
    posts = ingest(new_lines.filter(F.col("line_id") <= F.lit(upto)))
    posts = posts.withColumn("hour", window_start(window_start(F.col("created_at"), seconds), 3600))
    fs, p = _hadoop_fs(spark, table_dir)
    has_data = fs.exists(p) and any(s.getPath().getName().startswith("hour=") for s in fs.listStatus(p))
    cols = ["hour", "window_start", "window_end", "word", "count"]
    if has_data:
        stored = spark.read.parquet(table_dir)
        # Only the hour partitions the new lines fall in are read (partition pruning).
        touched_hours = posts.select("hour").distinct()
        through = stored.join(touched_hours, "hour", "left_semi").groupBy("hour").agg(
            F.max("through_line_id").alias("_thr"))
        posts = posts.join(through, "hour", "left").filter(
            F.col("line_id") > F.coalesce(F.col("_thr"), F.lit(last))).drop("_thr")
    delta = word_counts(posts, seconds).withColumn("hour", window_start(F.col("window_start"), 3600))
    if has_data:
        old = stored.join(delta.select("hour").distinct(), "hour", "left_semi")
        merged = (old.select(*cols).unionByName(delta.select(*cols))
                  .groupBy("hour", "window_start", "window_end", "word").agg(F.sum("count").alias("count")))
    else:
        merged = delta.select(*cols)
    merged = merged.withColumn("through_line_id", F.lit(int(upto))).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(table_dir))
    write_state(spark, table_dir, upto)
    return int(upto)
