"""Batch jobs: each reads the tables in ``data_dir`` and returns a DataFrame.

Every job starts from the raw feed (or from tables Spark derives from
it), so its work grows with the data.  Jobs that the original streaming
application runs per window are here as batch equivalents over the same
operators; the streaming versions live in :mod:`postlytics.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import (approx, counts, feed, filters, graph, history, profile, rankings,
                                  replies, retractions, sentiment, users)
from postlytics.operators.parse import parse_lines, posts_of, rejects_of
from postlytics.schema import POST_COLUMNS, STORED_POSTS
from postlytics.session import scratch_path, stored
from postlytics.sinks import documents as docs
from postlytics.sinks.tables import latest_version, write_version
from postlytics.sources.tables import (read_feed_lines, read_lexicon, read_sentiment_labels,
                                       read_stored_posts, read_tracked_terms)


# Session settings naming an ingest table (written by ``plans.pipeline``) that
# post-based jobs read instead of parsing the raw feed again, and the folder
# whose feed it holds; jobs over any other folder parse that folder's feed.
POSTS_TABLE_CONF = "postlytics.postsTable"
POSTS_SOURCE_CONF = "postlytics.postsSource"


def _posts_table(spark: SparkSession, data_dir: str) -> str | None:
    """The ingest table that holds the feed of ``data_dir``, if the session names one."""
    if spark.conf.get(POSTS_SOURCE_CONF, None) != data_dir:
        return None
    return spark.conf.get(POSTS_TABLE_CONF, None)


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized valid posts of the feed in ``data_dir``.

    When the session sets ``postlytics.postsTable`` to an ingest table and
    ``postlytics.postsSource`` to ``data_dir``, the posts are read from the
    table (columnar, pruned, with filters pushed to the scan) instead of
    parsing every JSON line again.
    """
    table = _posts_table(spark, data_dir)
    if table:
        from postlytics.streaming.feed import read_ingested_posts
        return read_ingested_posts(spark, table)
    return posts_of(parse_lines(read_feed_lines(spark, data_dir)))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line parsed, with reason, post columns and raw geometry/notice fields."""
    return parse_lines(read_feed_lines(spark, data_dir), extras=True)


# Ingest -------------------------------------------------------------------

def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines as normalized posts (redeliveries included)."""
    return posts(spark, data_dir)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that is not a valid post, with a reason code."""
    table = _posts_table(spark, data_dir)
    if table:
        from postlytics.streaming.feed import read_quarantine
        return read_quarantine(spark, table)
    return rejects_of(parse_lines(read_feed_lines(spark, data_dir)))


# Counts -------------------------------------------------------------------

def word_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Occurrences of each word per tumbling window of creation time (default 60 s)."""
    return counts.word_counts(posts(spark, data_dir), seconds)


def hashtag_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Occurrences of each lowercased hashtag per tumbling window of creation time."""
    return counts.hashtag_counts(posts(spark, data_dir), seconds)


def type_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Originals ('Tweet') versus reposts ('Retweet') per window, with the start in epoch ms."""
    return counts.type_counts(posts(spark, data_dir), seconds)


def geo_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Posts at each exact float (lat, lon) per window; posts without location give no row."""
    return counts.geo_counts(posts(spark, data_dir), seconds)


def language_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Posts per trimmed, lowercased language per window; a missing language is its own group."""
    return counts.language_counts(posts(spark, data_dir), seconds)


def window_summary(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """One dashboard row per window: lines, posts, reposts, located, users, words, hashtags."""
    return counts.window_summary(posts(spark, data_dir), seconds)


def sliding_hashtag_counts(spark: SparkSession, data_dir: str, length_seconds: int = 600,
                           slide_seconds: int = 300) -> DataFrame:
    """Hashtag counts over overlapping windows (10 min every 5 min by default)."""
    return counts.sliding_hashtag_counts(posts(spark, data_dir), length_seconds, slide_seconds)


def word_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per hour, per day and overall in one long result."""
    return counts.word_count_rollup(posts(spark, data_dir))


# Filters ------------------------------------------------------------------

def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose text matches at least one tracked term, with how many terms they match."""
    return filters.filter_track(posts(spark, data_dir), read_tracked_terms(spark, data_dir))


def filter_language(spark: SparkSession, data_dir: str, languages=("en",)) -> DataFrame:
    """Lines whose trimmed, lowercased language is one of ``languages`` (default English)."""
    return filters.filter_language(posts(spark, data_dir), languages).select("line_id", "id", "lang")


def _posts_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts plus the raw point and place-ring columns the region filter needs."""
    table = _posts_table(spark, data_dir)
    if table:
        from postlytics.streaming.feed import read_ingested_posts
        return read_ingested_posts(spark, table, with_geometry=True)
    return posts_of(parsed(spark, data_dir), "point_lat", "point_lon", "ring_vertices", "ring_min_lat",
                    "ring_max_lat", "ring_min_lon", "ring_max_lon")


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines located in North America, by point or by the place's bounding rectangle."""
    return filters.filter_region(_posts_with_geometry(spark, data_dir)).select("line_id", "id")


def filter_combined(spark: SparkSession, data_dir: str, track: bool = True,
                    languages=("en",), region: bool = True) -> DataFrame:
    """Lines passing every switched-on filter (terms, languages, region)."""
    out = filters.filter_combined(_posts_with_geometry(spark, data_dir), None, languages, region)
    if track:
        out = filters.filter_combined(stored(out.select("line_id", "id", "text"), "filtered"),
                                      read_tracked_terms(spark, data_dir))
    return out.select("line_id", "id")


def tracked_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable tracked term: distinct matching posts, first and last creation time."""
    return filters.tracked_term_counts(posts(spark, data_dir), read_tracked_terms(spark, data_dir))


# Feed hygiene ---------------------------------------------------------------

def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its first delivery and how many valid deliveries it had."""
    return feed.dedup_posts(posts(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered more than once, with the spread of line ids and arrival times."""
    return feed.duplicate_deliveries(posts(spark, data_dir))


def _notices_and_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All lines and the valid posts, with just what deletion jobs read, from one parse."""
    lines = stored(parsed(spark, data_dir).select("reason", "id", "created_at", "delete_id", "delete_ts_ms"), "notices")
    return lines, lines.filter(F.col("reason").isNull())


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named by deletion notices: earliest notice time, notice count, feed and history presence."""
    return feed.apply_deletions(*_notices_and_posts(spark, data_dir), read_stored_posts(spark, data_dir))


def retract_deleted_posts(spark: SparkSession, data_dir: str, tables_dir: str | None = None, seconds: int = 60) -> DataFrame:
    """Count rows that deleted posts still counted in, before and after their correction.

    ``tables_dir`` holds published count tables; without it they are
    published first, in a folder of this run.  Index actions go beside them.
    """
    lines = stored(parsed(spark, data_dir).select("reason", "delete_id", *POST_COLUMNS), "lines-with-notices")
    deleted = lines.filter("delete_id is not null").select(F.col("delete_id").alias("id")).distinct()
    if tables_dir is None:
        tables_dir = scratch_path(spark, "published-counts")
        retractions.publish_counts(posts_of(lines), tables_dir, seconds)
    return retractions.retract_posts(spark, posts_of(lines), deleted, tables_dir, f"{tables_dir}/retracted_bulk", seconds)


def load_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """The stored history with the feed folded in: one clean row per post that is not deleted.

    ``history_dir`` holds the versions of the history table.  The newest
    one is merged, or ``stored_posts`` if there is none yet, and the result
    becomes the next version.  Without it the result goes to a folder of
    this run.
    """
    lines = stored(parsed(spark, data_dir).select("reason", "delete_id", *POST_COLUMNS), "lines-with-notices")
    deleted = lines.filter("delete_id is not null").select(F.col("delete_id").alias("id")).distinct()
    history_dir = history_dir or scratch_path(spark, "history")
    current = latest_version(spark, history_dir)
    older = spark.read.schema(STORED_POSTS).parquet(current) if current else read_stored_posts(spark, data_dir)
    path = write_version(history.merged_history(older, posts_of(lines), deleted), history_dir)
    return spark.read.schema(STORED_POSTS).parquet(path)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the raw JSON with its types, how often it occurs, and when it was first and last seen."""
    return profile.field_profile(read_feed_lines(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root post: distinct replies and repliers at any depth, and how deep the thread goes."""
    both = [posts_of(parse_lines(read_feed_lines(spark, data_dir, name), extras=True), "reply_to_id") for name in ("feed_lines", "reply_lines")]
    return replies.reply_threads(both[0].unionByName(both[1]))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator of sentiment labels: how often others who judged the same post agree."""
    return sentiment.annotator_agreement(read_sentiment_labels(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, seconds: int = 60, delay_seconds: int = 0) -> DataFrame:
    """Lines whose event-time window had closed under the watermark when they arrived."""
    narrow = stored(posts(spark, data_dir).select("line_id", "id", "created_at", "arrived_at"), "arrivals")
    return feed.late_arrivals(narrow, seconds, delay_seconds)


def feed_health(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Per arrival minute: lines, posts, delete and limit notices, rejects and the largest lag."""
    table = _posts_table(spark, data_dir)
    if table:
        from postlytics.streaming.feed import read_ingested_lines
        return feed.feed_health_from_ingest(read_ingested_lines(spark, table), seconds)
    return feed.feed_health(parsed(spark, data_dir), seconds)


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place id: names from its first line, lines, distinct posts and located lines."""
    return feed.place_counts(parsed(spark, data_dir))


def history_backfill(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Stored history plus feed posts created in the look-back period, each id once."""
    return history.history_backfill(posts(spark, data_dir), read_stored_posts(spark, data_dir), **kw)


def backfill_word_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Word counts over the backfilled posts, each post id counted once."""
    return history.backfill_word_counts(posts(spark, data_dir), read_stored_posts(spark, data_dir), **kw)


# Sentiment ----------------------------------------------------------------

def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and positive/negative/neutral label of every valid post line."""
    return sentiment.post_sentiment(posts(spark, data_dir), read_lexicon(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Positive, negative and neutral post lines per window."""
    return sentiment.sentiment_counts(posts(spark, data_dir), read_lexicon(spark, data_dir), seconds)


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: lines of each sentiment carrying it."""
    return sentiment.hashtag_sentiment(posts(spark, data_dir), read_lexicon(spark, data_dir))


# Hashtags -----------------------------------------------------------------

def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different hashtags on the same post, counted by distinct post ids."""
    from postlytics.operators.tags import hashtag_cooccurrence as run
    return run(posts(spark, data_dir))


def hashtag_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: lines, distinct posts and distinct users carrying it."""
    from postlytics.operators.tags import hashtag_user_reach as run
    return run(posts(spark, data_dir))


# Rankings -----------------------------------------------------------------

def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words over all input, ties by code-point order."""
    return rankings.top_words(posts(spark, data_dir), k)


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 10, seconds: int = 60) -> DataFrame:
    """The k most frequent words in each window."""
    return rankings.top_k_per_window(counts.word_counts(posts(spark, data_dir), seconds), "word", k)


def top_hashtags_per_window(spark: SparkSession, data_dir: str, k: int = 10, seconds: int = 3600) -> DataFrame:
    """The k most used hashtags in each hour."""
    return rankings.top_k_per_window(counts.hashtag_counts(posts(spark, data_dir), seconds), "hashtag", k)


def top_liked(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k posts with the most likes seen, on the post or embedded in a repost."""
    return rankings.top_liked(posts(spark, data_dir), k)


def top_retweeted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k originals reposted most often (distinct repost ids)."""
    return rankings.top_retweeted(posts(spark, data_dir), k)


def trending_hashtags(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Hourly hashtag counts with the previous hour's count and the change."""
    return rankings.trending_hashtags(posts(spark, data_dir), seconds)


def geo_heatmap(spark: SparkSession, data_dir: str, cell: float = 1.0) -> DataFrame:
    """Located posts in the North America box per grid cell."""
    return rankings.geo_heatmap(posts(spark, data_dir), cell)


def geo_heatmap_hourly(spark: SparkSession, data_dir: str, cell: float = 1.0) -> DataFrame:
    """The North America heat map per hour."""
    return rankings.geo_heatmap_hourly(posts(spark, data_dir), cell)


# Sketches -----------------------------------------------------------------

def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per hour."""
    return approx.approx_distinct_users(posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter hashtags (at least 1% of all tag uses) with approximate counts."""
    return approx.approx_top_hashtags(posts(spark, data_dir))


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes on original posts."""
    return approx.approx_like_quantiles(posts(spark, data_dir))


# Documents and exports ----------------------------------------------------

def _four_counts(spark: SparkSession, data_dir: str, seconds: int = 60):
    """Word, hashtag, type and geo counts from one shared parse of the feed."""
    p = stored(posts(spark, data_dir).select("created_at", "text", "hashtags", "is_retweet", "location"), "posts")
    return (counts.word_counts(p, seconds), counts.hashtag_counts(p, seconds),
            counts.type_counts(p, seconds), counts.geo_counts(p, seconds))


def word_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-ready {word, count} JSON documents of the word counts."""
    return docs.word_documents(word_counts(spark, data_dir))


def hashtag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-ready {hashtag, count} JSON documents of the hashtag counts."""
    return docs.hashtag_documents(hashtag_counts(spark, data_dir))


def type_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-ready {tweet_type, timestamp, count} JSON documents of the type counts."""
    return docs.type_documents(type_counts(spark, data_dir))


def geo_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-ready {location: {lat, lon}, count} documents, coordinates with two decimals."""
    return docs.geo_documents(geo_counts(spark, data_dir))


def index_write(spark: SparkSession, data_dir: str, bulk_path: str | None = None) -> DataFrame:
    """All count documents with stable ids; optionally written as bulk files."""
    out = docs.index_documents(*_four_counts(spark, data_dir))
    if bulk_path:
        docs.write_bulk(out, bulk_path)
    return out


def text_export(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """(file, line) rows of the text export; written when ``prefix`` is given."""
    lines = docs.export_lines(*_four_counts(spark, data_dir))
    if prefix:
        docs.write_text_export(lines, prefix)
    return lines


# Users and the repost graph -------------------------------------------------

def retweet_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted reposter -> author edges, weighted by distinct repost ids."""
    return users.retweet_graph(posts(spark, data_dir))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree and weight of every user in the repost graph."""
    return users.user_degrees(retweet_graph(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reposted original: reposts, reposters, first/last repost time, largest like count."""
    return users.retweet_cascades(posts(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct posts and reposts, first and last post, active minutes."""
    return users.user_activity(posts(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Bursts of activity per user, split where the user is silent for ``gap_seconds``."""
    return users.user_sessions(posts(spark, data_dir), gap_seconds)


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users over the weighted repost graph."""
    return graph.pagerank(stored(retweet_graph(spark, data_dir), "edges"))


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of users in the repost graph (smallest id, size)."""
    return graph.retweet_components(stored(retweet_graph(spark, data_dir), "edges"))


def retweet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-propagation communities of users in the repost graph."""
    return graph.retweet_communities(stored(retweet_graph(spark, data_dir), "edges"))


# Spread and change ----------------------------------------------------------

def repost_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reposted original: distinct reposts within 10, 60 and 360 minutes of the first."""
    from postlytics.operators.spread import repost_velocity as run
    return run(posts(spark, data_dir))


def user_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: posts, lines, languages used, the top language and its share."""
    from postlytics.operators.spread import user_language_mix as run
    return run(stored(posts(spark, data_dir).select("user_id", "id", "lang"), "languages"))


def deletion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deleted id the feed carried: creation, earliest notice and seconds between."""
    from postlytics.operators.spread import deletion_latency as run
    return run(*_notices_and_posts(spark, data_dir))
