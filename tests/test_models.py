"""Near duplicates, location hot spots and the sentiment model."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from postlytics.operators import clusters, model, similar
from postlytics.plans import batch
from postlytics.sources.tables import read_sentiment_labels, read_stored_posts


def test_near_duplicates_group_copies_not_strangers(spark):
    # Made-up texts: two template-spam variants, one exact copy, one unrelated post.
    docs = spark.createDataFrame([
        (1, "Deal alert: great coffee beans today only at the corner shop near the station"),
        (2, "Deal alert: great coffee beans today only at the corner shop near the station!"),
        (3, "Deal alert: great coffee beans today only at the corner shop near the station"),
        (4, "rain again in the city, trains late and everyone grumpy this morning"),
    ], "id long, text string")
    got = {r.id: (r.group_id, r.group_size) for r in similar.near_duplicate_groups(docs).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert 4 not in got


def test_near_duplicates_broadcast_no_signatures(spark, monkeypatch):
    plans, materialize = [], similar.materialize

    def watched(df):
        done = materialize(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(similar, "materialize", watched)
    docs = spark.createDataFrame([(i, f"one two three four five six seven {i % 3}") for i in range(9)], "id long, text string")
    similar.near_duplicate_groups(docs)
    assert len(plans) == 2 and not [plan for plan in plans if "Broadcast" in plan]


def test_location_clusters_cover_dense_cells(spark, data_root):
    posts = batch.posts(spark, os.path.join(data_root, "sf0.01"))
    out = clusters.location_clusters(posts, cell=0.5, min_posts=3).collect()
    cells = defaultdict(int)
    for r in posts.filter(F.col("location").isNotNull()).select("location").collect():
        cells[(int(r.location.lat // 0.5), int(r.location.lon // 0.5))] += 1
    dense = {c: n for c, n in cells.items() if n >= 3}
    assert sum(r.posts for r in out) == sum(dense.values())
    assert sum(r.cells for r in out) == len(dense)


def test_sentiment_model_beats_chance_on_held_out(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    texts = model.post_texts(batch.posts(spark, d), read_stored_posts(spark, d)).cache()
    labels = model.clean_labels(read_sentiment_labels(spark, d))
    fitted, accuracy, n = model.train(texts, labels)
    assert n >= 30 and accuracy >= 0.55
    preds = model.predict(fitted, texts)
    assert preds.count() == texts.count()
    assert {r.predicted for r in preds.select("predicted").distinct().collect()} <= set(model.LABELS)


def test_labeled_posts_have_few_partitions(spark):
    # Made-up posts, of which every second one is labeled.
    texts = spark.range(200).selectExpr("id", "concat('Post no ', id) AS text").repartition(40)
    labels = spark.range(0, 200, 2).selectExpr("id", "'neutral' AS label").repartition(40)
    data = model.labeled_posts(texts, labels)
    assert data.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert {(r.id, r.label, *r.tokens) for r in data.collect()} == {(i, "neutral", "post", "no", str(i)) for i in range(0, 200, 2)}
    assert data.count() == 100
