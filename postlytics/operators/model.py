"""Post sentiment learned from human labels with Spark ML.

Labels are cleaned (trimmed, lowercased, unknown values dropped) and
reduced to one per post by majority, ties dropped.  Posts whose id is a
multiple of five are held out and never trained on; the held-out
accuracy is reported.  Features come from the text alone: hashed term
frequencies of the same tokens the lexicon jobs use, IDF weighted, fed
to a multinomial logistic regression.  Everything is distributed: the
featurizer is a map, the optimizer aggregates gradients across tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import tokens_of
from postlytics.session import stored

LABELS = ("positive", "negative", "neutral")


def clean_labels(labels: DataFrame) -> DataFrame:
    """(id, label): the majority label of each judged post, ties dropped."""
    lab = labels.select(F.col("post_id").alias("id"), F.lower(F.trim(F.col("label"))).alias("label")) \
        .filter(F.col("label").isin(*LABELS))
    votes = lab.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("id")
    top = votes.withColumn("best", F.max("n").over(w)).filter(F.col("n") == F.col("best"))
    return top.withColumn("k", F.count(F.lit(1)).over(w)).filter(F.col("k") == 1).select("id", "label")


def post_texts(feed_posts: DataFrame, stored: DataFrame) -> DataFrame:
    """One text per post id: the first feed delivery, else a stored copy."""
    feed = feed_posts.groupBy("id").agg(F.min_by("text", "line_id").alias("text")).withColumn("src", F.lit(0))
    hist = stored.groupBy("id").agg(F.min("text").alias("text")).withColumn("src", F.lit(1))
    both = feed.unionByName(hist)
    return both.groupBy("id").agg(F.min_by("text", "src").alias("text"))


def held_out(col) -> F.Column:
    return F.pmod(col, F.lit(5)) == 0


def labeled_posts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, label, tokens) of every labeled post, stored once, in a partition for each core.

    In every step of the optimizer each partition sends a gradient as wide
    as the model, however few posts it holds.
    """
    data = texts.join(labels, "id").select("id", "label", tokens_of(F.col("text")).alias("tokens"))
    return stored(data, "labeled_posts").coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def train(texts: DataFrame, labels: DataFrame, num_features: int = 1 << 18, reg: float = 0.1):
    """Fit the pipeline on non-held-out labeled posts; returns (model, accuracy, n_held_out)."""
    data = labeled_posts(texts, labels)
    training = data.filter(~held_out(F.col("id")))
    testing = data.filter(held_out(F.col("id")))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, maxIter=50,
                            family="multinomial")
    fitted = Pipeline(stages=[indexer, tf, idf, lr]).fit(training)
    # The label indexer is only needed for training; prediction takes text alone.
    model = PipelineModel(stages=fitted.stages[1:] + [IndexToString(
        inputCol="prediction", outputCol="predicted", labels=fitted.stages[0].labels)])
    scored = model.transform(testing)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.sum((F.col("predicted") == F.col("label")).cast("int")).alias("hits")).first()
    n = int(stats["n"] or 0)
    accuracy = (stats["hits"] or 0) / n if n else None
    return model, accuracy, n


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    scored = model.transform(texts.withColumn("tokens", tokens_of(F.col("text"))))
    return scored.select("id", "predicted")
