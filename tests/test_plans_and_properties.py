"""Plan shape and partition-independent properties of the core counts."""

from pyspark.sql import functions as F

from postlytics.plans import batch


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_plan_is_one_partial_aggregate_and_one_exchange(spark, small_dir):
    plan = _plan(batch.word_counts(spark, small_dir))
    assert plan.count("hashpartitioning") == 1
    assert "partial_count" in plan
    assert "parseJson" in plan and plan.count("parseJson") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_the_line_column(spark, small_dir):
    plan = _plan(batch.type_counts(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<line:string>" in scan


def test_count_laws(spark, data_root):
    import os
    d = os.path.join(data_root, "odd")
    posts = batch.posts(spark, d)
    lines = posts.count()
    assert batch.type_counts(spark, d).agg(F.sum("count")).first()[0] == lines
    located = posts.filter(F.col("location").isNotNull()).count()
    assert batch.geo_counts(spark, d).agg(F.sum("count")).first()[0] == located
    total_lines = spark.read.parquet(os.path.join(d, "feed_lines.parquet")).count()
    assert lines + batch.quarantine_bad_lines(spark, d).count() == total_lines
    summary = batch.window_summary(spark, d)
    words = batch.word_counts(spark, d).groupBy("window_start").agg(F.sum("count").alias("w"))
    joined = summary.join(words, "window_start", "left")
    assert joined.filter(F.coalesce(F.col("w"), F.lit(0)) != F.col("words")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, batch.word_counts(spark, small_dir).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
