import datetime as dt

from conftest import lines_df
from golden import GOLDEN
from postlytics.operators import counts
from postlytics.operators.parse import ingest

W0 = dt.datetime(2024, 1, 1, 0, 0)
W1 = dt.datetime(2024, 1, 1, 0, 1)


def _by_window(df, key):
    out = {}
    for r in df.collect():
        out.setdefault(r.window_start, {})[key(r)] = r["count"]
    return out


def test_word_counts(spark):
    got = _by_window(counts.word_counts(ingest(lines_df(spark, GOLDEN))), lambda r: r.word)
    assert got[W0] == {"hello": 3, "hello,": 1, "rt": 1, "(@x)": 1, "a@b": 1}
    assert got[W1] == {"hello": 1, "été": 1}


def test_hashtag_counts(spark):
    got = _by_window(counts.hashtag_counts(ingest(lines_df(spark, GOLDEN))), lambda r: r.hashtag)
    assert got == {W0: {"ai": 2}, W1: {"spark": 1}}


def test_type_counts(spark):
    rows = counts.type_counts(ingest(lines_df(spark, GOLDEN))).collect()
    got = {(r.window_start, r.tweet_type): (r.start_millis, r["count"]) for r in rows}
    assert got == {(W0, "Tweet"): (1704067200000, 1), (W0, "Retweet"): (1704067200000, 2),
                   (W1, "Tweet"): (1704067260000, 3)}


def test_geo_counts(spark):
    got = _by_window(counts.geo_counts(ingest(lines_df(spark, GOLDEN))), lambda r: (r.lat, r.lon))
    assert got == {W0: {(43.5, -80.125): 2, (48.75, 2.25): 1}, W1: {(26.0, 13.5): 1, (0.0, 0.0): 1}}


def test_word_lowercasing_is_full_unicode(spark):
    # Made-up text: a dotted capital I, a vertical tab inside a word and a no-break space.
    text = "\u0130stanbul a\\u000bb c\u00a0d"
    line = '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":"%s","user":{"id":2}}' % text
    words = {r.word for r in counts.word_counts(ingest(lines_df(spark, [line]))).collect()}
    assert words == {"i\u0307stanbul", "ab", "c\u00a0d"}


def test_sliding_windows_hold_each_line_twice(spark):
    df = counts.sliding_hashtag_counts(ingest(lines_df(spark, GOLDEN)), 600, 300)
    assert sum(r["count"] for r in df.collect()) == 2 * 3


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    from postlytics.plans import batch

    def canon(df):
        cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    names = ["word_count_rollup", "history_backfill", "ingest_posts", "trending_hashtags"]
    before = {n: canon(getattr(batch, n)(spark, small_dir)) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert canon(getattr(batch, n)(spark, small_dir)) == before[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
