"""Declared schemas of the inputs and results.  Nothing is ever inferred."""

from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("landing_file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

LOCATION = T.StructType([
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
])

# The normalized post, one row per valid feed line.
POSTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("location", LOCATION),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted_id", T.LongType()),
    T.StructField("retweeted_user_id", T.LongType()),
    T.StructField("retweeted_favorite_count", T.IntegerType()),
])

POST_COLUMNS = [f.name for f in POSTS.fields]

QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

STORED_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("location", LOCATION),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweeted_id", T.LongType()),
    T.StructField("retweeted_user_id", T.LongType()),
    T.StructField("retweeted_favorite_count", T.IntegerType()),
])

WINDOW_COLUMNS = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
]

WORD_COUNTS = T.StructType(WINDOW_COLUMNS + [
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
HASHTAG_COUNTS = T.StructType(WINDOW_COLUMNS + [
    T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())])
TYPE_COUNTS = T.StructType(WINDOW_COLUMNS + [
    T.StructField("tweet_type", T.StringType()),
    T.StructField("start_millis", T.LongType()),
    T.StructField("count", T.LongType())])
GEO_COUNTS = T.StructType(WINDOW_COLUMNS + [
    T.StructField("lat", T.FloatType()), T.StructField("lon", T.FloatType()),
    T.StructField("count", T.LongType())])
