"""URL verdicts: a list of rules first, then logistic regression on character n-grams.

The model sees hashed character n-grams of host and path and learns from
a small table of labelled URLs.  Everything is a DataFrame expression or
a Spark ML transformer, so URLs never leave the JVM.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.session import materialize

BUCKETS = 1 << 14
GRAM = 4
#: Labelled URLs the model is fitted on, at most.
TRAINING_URLS = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls.

    A rule is (``host/path prefix``, verdict).  It fits its host and all
    subdomains if the URL's path starts with the rule's path.  Of rules of
    equal length the one with the longer host wins.
    """
    def order(rule):
        return -len(rule[0]), -rule[0].index("/"), rule

    rule = verdict = F.lit(None).cast("string")
    for text, says in reversed(sorted(rules, key=order)):
        own_host, own_path = text[:text.index("/")], text[text.index("/"):]
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _with_terms(urls: DataFrame) -> DataFrame:
    """Adds ``terms``: the hashed n-grams of host and path, each marked with where it stands.

    All digits of a path count as 0, since page numbers say nothing about a page.
    """
    def grams(column: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), column, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(GRAM))))

    found = urls.withColumn("grams", F.concat(
        grams(F.col("host"), "h"), grams(F.translate("path", "123456789", "000000000"), "p")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="terms").transform(found).drop("grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, verdict) of ``url_labels.csv``: labelled by hand, known sites and typical names of good and unwanted ones."""
    with files(__package__).joinpath("url_labels.csv").open(encoding="utf-8", newline="") as lines:
        rows = [(row["url"], row["verdict"]) for row in csv.DictReader(lines)]
    return spark.createDataFrame(rows, "url string, verdict string")


def learn_urls(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on ``labelled`` (host, path, verdict: allow or block).

    At most ``TRAINING_URLS`` are used, chosen by a hash, so that neither
    order nor a frequent host decides.  Repeated URLs count once.  None if
    not both verdicts occur.
    """
    sample = labelled.select("host", "path", "verdict").dropna().distinct() \
        .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_URLS)
    rows = _with_terms(sample).select("terms", (F.col("verdict") == "block").cast("double").alias("label"))
    rows = materialize(rows)
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="terms", labelCol="label", regParam=0.01, maxIter=50).fit(rows)


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id column, host, path, rule, verdict, block_probability) for every row of ``urls``.

    The rule's verdict holds where one fits; elsewhere the model blocks at
    a probability of one half.  ``labelled`` (url, verdict) trains the
    model.  If it doesn't hold both verdicts, there is nothing to learn:
    the verdict is allow and the probability null.  Null and malformed URLs
    have an empty host and path and are judged as such.
    """
    parts = urls.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict})
    known = labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict")
    model = learn_urls(known)
    if model is None:
        scored = ruled.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        model.setProbabilityCol("probabilities").setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(_with_terms(ruled)) \
            .withColumn("block_probability", vector_to_array("probabilities")[1])
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select(id_column, "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                         "block_probability")
