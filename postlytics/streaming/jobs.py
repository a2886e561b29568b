"""Streaming jobs over a landing area of feed files.

Each job takes the landing folder and a work folder (on shared storage
in production), runs its queries to the end of the available input
(``availableNow``), and returns the resulting table.  Called again with
more files in the landing folder, a job resumes from its checkpoints:
nothing is lost and nothing is counted twice.  ``start_post_analytics``
runs without end instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.counts import hashtag_counts
from postlytics.operators.filters import stream_filter
from postlytics.operators.rankings import top_k_per_window
from postlytics.session import ensure_folder
from postlytics.sinks import documents as docs
from postlytics.streaming import counts as live
from postlytics.streaming.alerts import AlertRule, read_alerts, start_alerts
from postlytics.streaming.dedup import read_dedup, start_dedup
from postlytics.streaming.feed import (feed_stream, posts_stream, read_ingested_posts, read_quarantine,
                                       start_ingest)


def _run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_table(work_dir: str) -> str:
    return os.path.join(work_dir, "ingested")


def run_ingest(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 1) -> None:
    """Parse and append the new landing files to the posts-and-rejects table."""
    lines = feed_stream(spark, landing_dir, files_per_trigger)
    _run(start_ingest(lines, ingest_table(work_dir), os.path.join(work_dir, "_checkpoints", "ingest")))


def stream_ingest_posts(spark: SparkSession, landing_dir: str, work_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """The posts table after ingesting every available landing file."""
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    return read_ingested_posts(spark, ingest_table(work_dir))


def stream_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_quarantine(spark, ingest_table(work_dir))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Word and id state grows with the vocabulary and the number of posts;
    RocksDB keeps it on local disk instead of the executor heap.  A
    restarted query keeps the provider recorded in its checkpoint.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB)


def clock_folder(work_dir: str, tag: str) -> str:
    return os.path.join(work_dir, f"{tag}_clock")


def start_live_counts(spark: SparkSession, work_dir: str, kinds=live.KINDS, seconds: int = 60,
                      time_col: str = "arrived_at", delay: str = "1 minute", tag: str = "live",
                      terms: DataFrame | None = None, languages=None, region: bool = False,
                      export_prefix: str | None = None, available_now: bool = True) -> list:
    """Start one query per count over the ingested posts; each appends its closed windows to its table.

    ``terms``, ``languages`` and ``region`` switch on the term, language
    and North America filters before counting.  Index actions for the
    closed windows go to the ``bulk`` folder, text lines to
    ``export_prefix`` + file name, both by result and batch.
    """
    prefer_rocksdb(spark)
    filtered = terms is not None or languages is not None or region
    queries = []
    for kind in kinds:
        posts = posts_stream(spark, ingest_table(work_dir), with_geometry=filtered)
        if filtered:
            posts = stream_filter(posts, terms, languages, region)
        counted = live.windowed_counts(live.keyed_rows(posts, kind, time_col), live.key_columns(kind),
                                       live.clock_stream(spark, clock_folder(work_dir, tag)), seconds, delay)

        def write(batch: DataFrame, batch_id: int, kind=kind) -> None:
            rows = live.with_start_millis(batch, kind)
            docs.write_bulk(docs.INDEXED[kind](rows), os.path.join(work_dir, f"{tag}_bulk", kind, f"batch_id={batch_id}"))
            if export_prefix:
                name, lines = docs.EXPORTED[kind]
                lines(rows).write.mode("overwrite").text(f"{export_prefix}{name}/batch_id={batch_id}")
            live.write_batch(batch, batch_id, count_table(work_dir, kind, tag))

        queries.append(live.start_query(counted, os.path.join(work_dir, "_checkpoints", f"{tag}_{kind}"), write, available_now))
    return queries


def count_table(work_dir: str, kind: str, tag: str = "live") -> str:
    return os.path.join(work_dir, f"{tag}_{kind}_counts")


def run_live_counts(spark: SparkSession, work_dir: str, kinds=live.KINDS, seconds: int = 60, time_col: str = "arrived_at",
                    tag: str = "live", finish: bool = False, **options) -> dict[str, str]:
    """Advance live counts over the posts ingested so far; returns their tables.

    With ``finish`` the last windows are closed too.  Do that when the feed
    has ended: posts that still come for them are late and not counted.
    """
    if finish:  # A tick read together with the last posts closes their windows right after them.
        newest = read_ingested_posts(spark, ingest_table(work_dir)).agg(F.unix_micros(F.max(time_col))).first()[0]
        if newest is not None:
            live.tick(spark, clock_folder(work_dir, tag), newest + 1_000_000 * seconds)
    for query in start_live_counts(spark, work_dir, kinds, seconds, time_col, tag=tag, **options):
        _run(query)
    return {kind: count_table(work_dir, kind, tag) for kind in kinds}


def stream_counts(spark: SparkSession, landing_dir: str, work_dir: str, kind: str,
                  files_per_trigger: int = 1, seconds: int = 60, finish: bool = False) -> DataFrame:
    """Ingest, then advance one live count on the arrival clock; its closed windows."""
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    dirs = run_live_counts(spark, work_dir, kinds=(kind,), seconds=seconds, finish=finish)
    return live.read_counts(spark, dirs[kind], kind)


def post_analytics_stream(spark: SparkSession, landing_dir: str, work_dir: str,
                          files_per_trigger: int = 1, finish: bool = False, **options) -> DataFrame:
    """The whole job up to the end of the available input: ingest, four live counts, their documents and exports.

    Options are those of :func:`start_live_counts`: window length, filters
    and the text-export prefix.  Returns the closed windows of all counts
    in long form: (result, window_start, window_end, key, count).
    """
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    return live.long_form(spark, run_live_counts(spark, work_dir, finish=finish, **options))


def term_alerts(spark: SparkSession, landing_dir: str, work_dir: str, terms: DataFrame, files_per_trigger: int = 1,
                rule: AlertRule = AlertRule(), finish: bool = False) -> DataFrame:
    """Ingest, then raise alerts for the terms that took off in windows closed since; returns all alerts.

    To watch the feed without end, start :func:`start_post_analytics` and
    :func:`postlytics.streaming.alerts.start_alerts` with
    ``available_now=False``, and hand all queries to :func:`run_until_stopped`.
    """
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    prefer_rocksdb(spark)
    alerts_dir = os.path.join(work_dir, "term_alerts")
    newest = read_ingested_posts(spark, ingest_table(work_dir)).agg(F.unix_micros(F.max("arrived_at"))).first()[0] if finish else None
    if newest is not None:
        live.tick(spark, os.path.join(alerts_dir, "clock"), newest + 1_000_000 * rule.seconds)
    _run(start_alerts(spark, terms, ingest_table(work_dir), alerts_dir, rule))
    return read_alerts(spark, alerts_dir)


def start_post_analytics(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_trigger: int = 100, **options) -> list:
    """Start the whole job and leave it running: lines are counted as their files land.

    No table needs to exist yet.  Hand the returned queries to
    :func:`run_until_stopped`; a restart goes on from the checkpoints.
    """
    lines = feed_stream(spark, ensure_folder(spark, landing_dir), files_per_trigger)
    ingest = start_ingest(lines, ingest_table(work_dir), os.path.join(work_dir, "_checkpoints", "ingest"), available_now=False)
    return [ingest, *start_live_counts(spark, work_dir, available_now=False, **options)]


def run_until_stopped(queries: list) -> None:
    """Wait until one of the queries stops, then stop the others; an error of any is raised."""
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def stream_event_time_counts(spark: SparkSession, landing_dir: str, work_dir: str,
                             files_per_trigger: int = 1, seconds: int = 60,
                             delay: str = "10 minutes", finish: bool = False) -> DataFrame:
    """The four counts on creation time; lines later than the watermark are dropped.

    :func:`event_time_dropped` tells how many.
    """
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    return live.long_form(spark, run_live_counts(spark, work_dir, seconds=seconds, time_col="created_at",
                                                 delay=delay, tag="event", finish=finish))


def event_time_dropped(spark: SparkSession, work_dir: str) -> DataFrame:
    """(result, dropped): rows that came too late for their window, exact over all runs."""
    posts = read_ingested_posts(spark, ingest_table(work_dir))
    dropped = [(kind, live.late_rows(posts, live.read_counts(spark, count_table(work_dir, kind, "event"), kind), kind, "created_at"))
               for kind in live.KINDS]
    return spark.createDataFrame(dropped, "result string, dropped long")


def stream_dedup_posts(spark: SparkSession, landing_dir: str, work_dir: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """First delivery of every post id, emitted once across batches and restarts."""
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    prefer_rocksdb(spark)
    out_dir = os.path.join(work_dir, "first_deliveries")
    # Whole committed ingest batches per trigger keep deliveries in line order.
    posts = posts_stream(spark, ingest_table(work_dir))
    _run(start_dedup(posts, out_dir, os.path.join(work_dir, "_checkpoints", "dedup")))
    return read_dedup(spark, out_dir)


def stream_top_hashtags(spark: SparkSession, landing_dir: str, work_dir: str,
                        files_per_trigger: int = 1, k: int = 10) -> DataFrame:
    """Hourly top-k hashtag boards on the arrival clock, the current hour's included.

    Closed hours come from their final counts, open ones from the posts
    that have arrived since.
    """
    run_ingest(spark, landing_dir, work_dir, files_per_trigger)
    dirs = run_live_counts(spark, work_dir, kinds=("hashtag",), seconds=3600, tag="hourly")
    final = live.read_counts(spark, dirs["hashtag"], "hashtag")
    closed = final.agg(F.unix_micros(F.max("window_end"))).first()[0]
    posts = read_ingested_posts(spark, ingest_table(work_dir))
    recent = posts if closed is None else posts.filter(F.col("arrived_at") >= F.timestamp_micros(F.lit(closed)))
    current = final.unionByName(hashtag_counts(recent, 3600, time_col="arrived_at"))
    board_dir = os.path.join(work_dir, "hashtag_board")
    top_k_per_window(current, "hashtag", k).write.mode("overwrite").parquet(board_dir)
    return spark.read.parquet(board_dir)
