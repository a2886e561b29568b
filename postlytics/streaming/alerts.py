"""Alerts for tracked terms that suddenly take off, each raised once.

A streaming aggregation counts every term per window and hands on a
window when it has closed.  By then all windows before it have closed
too, so the mean of the last few is final, and an alert never changes.
State holds open windows only; past counts are read from their table,
which Parquet statistics cut to the last few windows.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.windows import MICROS
from postlytics.operators.filters import term_matches
from postlytics.streaming import counts as live
from postlytics.streaming.feed import posts_stream, read_ingested_lines

SCHEMA = "term_id long, window_start timestamp, window_end timestamp, count long"


class AlertRule(NamedTuple):
    """When a term's count in a window is worth an alert."""

    seconds: int = 300
    #: Windows before it that make up the baseline; the feed's first ones raise no alert.
    history: int = 6
    #: Smallest count.
    least: int = 5
    #: Times the baseline that the count must reach.
    factor: float = 2.0


def rising_terms(closed: DataFrame, counted: DataFrame, first_micros: int, rule: AlertRule) -> DataFrame:
    """Rows of ``closed`` that are alerts, with their baseline.

    ``counted`` holds the counts of all windows closed so far.  A window
    without a match counts 0.  ``first_micros`` is when the feed's first
    line arrived.
    """
    length = rule.seconds * MICROS
    start, quiet_until = F.unix_micros("window_start"), (first_micros // length + rule.history) * length
    candidates = closed.filter((F.col("count") >= rule.least) & (start >= quiet_until))
    before = counted.select(F.col("term_id").alias("term"), F.unix_micros("window_start").alias("at"), F.col("count").alias("earlier"))
    baseline = F.coalesce(F.sum("earlier"), F.lit(0)) / rule.history
    return candidates.join(before, (F.col("term") == F.col("term_id")) & (F.col("at") < start)
                           & (F.col("at") >= start - rule.history * length), "left") \
        .groupBy("term_id", "window_start", "window_end", "count").agg(baseline.alias("baseline")) \
        .filter(F.col("count") >= rule.factor * F.col("baseline"))


def start_alerts(spark: SparkSession, terms: DataFrame, ingest_dir: str, alerts_dir: str, rule: AlertRule = AlertRule(),
                 delay: str = "1 minute", available_now: bool = True):
    """Start the alert query over the ingested posts; ``terms`` has term_id and term.

    Tables, clock and checkpoint lie in ``alerts_dir``.  A batch that is
    replayed after a crash replaces its own counts and alerts.
    """
    counts_dir = os.path.join(alerts_dir, "counts")
    matched = term_matches(posts_stream(spark, ingest_dir), terms, keep=["arrived_at"]).withColumnRenamed("arrived_at", "t")
    counted = live.windowed_counts(matched, ["term_id"], live.clock_stream(spark, os.path.join(alerts_dir, "clock")), rule.seconds, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        live.write_batch(batch, batch_id, counts_dir)
        oldest = batch.agg(F.unix_micros(F.min("window_start"))).first()[0] - rule.history * rule.seconds * MICROS
        recent = spark.read.schema(SCHEMA).parquet(counts_dir).filter(F.col("window_start") >= F.timestamp_micros(F.lit(oldest)))
        first = read_ingested_lines(spark, ingest_dir).agg(F.unix_micros(F.min("arrived_at"))).first()[0]
        live.write_batch(rising_terms(batch, recent, first, rule), batch_id, os.path.join(alerts_dir, "alerts"))

    return live.start_query(counted, os.path.join(alerts_dir, "_checkpoint"), write, available_now)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts raised so far: term_id, window, count and baseline."""
    path = live.ensure_folder(spark, os.path.join(alerts_dir, "alerts"))
    return spark.read.schema(f"{SCHEMA}, baseline double").parquet(path) \
        .select("term_id", "window_start", "window_end", "count", "baseline")
