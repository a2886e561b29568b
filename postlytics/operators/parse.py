"""Parse raw feed lines into normalized posts and quarantined rejects.

Every delivered line is parsed exactly once.  A line becomes a post when
it is a JSON object whose ``created_at`` parses as the feed's English
date format, whose ``text`` is a string and whose ``id`` and ``user.id``
are integers or digit strings that fit in 64 bits.  Every other line is
kept in the quarantine with a short reason code, so valid plus rejected
lines always equal the input.

The same functions run unchanged on batch DataFrames and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import json as J
from postlytics.schema import POST_COLUMNS

# English weekday abbreviations that open a feed timestamp.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# The feed's timestamp after the weekday, e.g. 'May 04 06:28:16 +0000 2026'.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Reason codes of the quarantine table.
REASON_BLANK = "blank_line"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_DELETE = "delete_notice"
REASON_LIMIT = "limit_notice"
REASON_NOTICE = "other_notice"
REASON_NO_CREATED_AT = "missing_created_at"
REASON_BAD_CREATED_AT = "bad_created_at"
REASON_NO_ID = "missing_id"
REASON_BAD_ID = "bad_id"
REASON_NO_TEXT = "missing_text"
REASON_BAD_TEXT = "bad_text"
REASON_NO_USER = "missing_user_id"
REASON_BAD_USER = "bad_user_id"

NOTICE_REASONS = (REASON_DELETE, REASON_LIMIT, REASON_NOTICE)

_POST_KEYS = ("$.created_at", "$.id", "$.text", "$.user")

#: What posts are made of, read from a line in one go.  Each lookup in the whole line would copy what it finds,
#: and an embedded original is as large as the post around it.
_FIELDS = """struct<
    created_at: variant, id: variant, text: variant, user: struct<id: variant>, lang: variant, favorite_count: variant,
    in_reply_to_status_id: variant,
    retweeted_status: struct<id: variant, user: struct<id: variant>, favorite_count: variant>,
    entities: struct<hashtags: array<struct<text: string>>>,
    coordinates: struct<coordinates: array<variant>>,
    place: struct<id: string, full_name: string, country_code: string,
                  bounding_box: struct<coordinates: array<array<array<double>>>>>>"""


def parse_created_at(text: Column) -> Column:
    """'Mon May 04 06:28:16 +0000 2026' as a timestamp; NULL otherwise."""
    weekday_ok = F.substring(text, 1, 3).isin(*WEEKDAYS) & (F.substring(text, 4, 1) == " ")
    return F.when(weekday_ok, F.try_to_timestamp(F.substring(text, 5, 64), F.lit(CREATED_AT_FORMAT)))


def _zero_signed(x: Column) -> Column:
    """Turn -0.0 into 0.0 so that equal locations group together."""
    return F.when(x == 0, F.lit(0.0).cast("float")).otherwise(x)


def _location(fields: Column) -> dict[str, Column]:
    """Point and place-ring columns of a line's fields.

    A point whose first two elements are numbers wins; a point with two
    or more elements that are not both numbers gives no location; with no
    point, the first ring of the place gives the float sums of its
    longitudes and latitudes, each divided by 4 whatever the vertex count.
    """
    point = fields["coordinates"]["coordinates"]
    has_pair = F.coalesce(F.size(point) >= 2, F.lit(False))
    lon, lat = F.get(point, 0), F.get(point, 1)
    pair_numeric = J.is_number(lon, "$") & J.is_number(lat, "$")
    lon_d = J.as_double(lon, "$")
    lat_d = J.as_double(lat, "$")

    ring = F.get(fields["place"]["bounding_box"]["coordinates"], 0)
    zero = F.lit(0.0).cast("float")
    lon_sum = F.aggregate(ring, zero, lambda acc, p: acc + F.get(p, 0).cast("float"))
    lat_sum = F.aggregate(ring, zero, lambda acc, p: acc + F.get(p, 1).cast("float"))
    centroid = F.struct(
        _zero_signed((lat_sum / 4).cast("float")).alias("lat"),
        _zero_signed((lon_sum / 4).cast("float")).alias("lon"))
    point_loc = F.struct(
        _zero_signed(lat_d.cast("float")).alias("lat"),
        _zero_signed(lon_d.cast("float")).alias("lon"))
    location = (F.when(has_pair & pair_numeric, point_loc)
                .when(has_pair, F.lit(None))
                .when(ring.isNotNull(), centroid))
    return {
        "location": location,
        "point_lat": F.when(has_pair & pair_numeric, lat_d),
        "point_lon": F.when(has_pair & pair_numeric, lon_d),
        "ring_vertices": F.size(ring),
        "ring_min_lon": F.array_min(F.transform(ring, lambda p: F.get(p, 0))),
        "ring_max_lon": F.array_max(F.transform(ring, lambda p: F.get(p, 0))),
        "ring_min_lat": F.array_min(F.transform(ring, lambda p: F.get(p, 1))),
        "ring_max_lat": F.array_max(F.transform(ring, lambda p: F.get(p, 1))),
    }


def _hashtags(fields: Column) -> Column:
    """Tag texts in order, elements without text skipped, exact repeats removed."""
    tags = fields["entities"]["hashtags"]
    texts = F.filter(F.transform(tags, lambda t: t["text"]), lambda s: s.isNotNull())
    distinct = F.array_distinct(texts)
    return F.when(F.size(distinct) > 0, distinct)


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread coarse batch input over all cores before the CPU-heavy parse.

    A large feed is read as thousands of file splits and is left alone.
    A small one stored as a single row group would otherwise be parsed
    by one task, so it is redistributed round-robin first (a cheap
    shuffle at that size).  Streams are left alone too.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def parse_lines(lines: DataFrame, extras: bool = False) -> DataFrame:
    """Parse feed lines into one wide row per line.

    Output: the line's own columns, ``reason`` (NULL for a valid post),
    the post columns, and with ``extras`` the raw geometry, place, notice
    and reply fields that the filter, place, deletion and thread jobs need.

    The JSON is parsed, checked and read inside one-element ``explode``s so that
    filters on the derived columns cannot be pushed below it and re-parse the
    line.
    """
    # A key that occurs twice doesn't make a line invalid; the last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = spread_for_parsing(lines).select("*", F.explode(F.array(J.parse_framed(F.col("line")))).alias("_framed"))
    checked = framed.select("*", F.explode(F.array(J.unframed(F.col("_framed")))).alias("_v")).drop("_framed")
    parsed = checked.select("*", F.explode(F.array(F.try_variant_get(F.col("_v"), "$", _FIELDS))).alias("_fields"))
    v, fields = F.col("_v"), F.col("_fields")

    created_raw = J.has_value(fields["created_at"], "$")
    created_at = parse_created_at(J.string_value(fields["created_at"], "$"))
    id_raw = J.has_value(fields["id"], "$")
    post_id = J.integer_value(fields["id"], "$")
    text_raw = J.has_value(fields["text"], "$")
    text = J.string_value(fields["text"], "$")
    user_raw = J.has_value(fields["user"]["id"], "$")
    user_id = J.integer_value(fields["user"]["id"], "$")
    is_object = F.col("line").rlike(r"^\s*\{")
    any_post_key = F.lit(False)
    for key in _POST_KEYS:
        any_post_key = any_post_key | J.present(v, key)

    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit(REASON_BLANK))
        .when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(~is_object, F.lit(REASON_NOT_OBJECT))
        .when(created_at.isNotNull() & post_id.isNotNull() & text.isNotNull()
              & user_id.isNotNull(), F.lit(None).cast("string"))
        .when(J.present(v, "$.delete"), F.lit(REASON_DELETE))
        .when(J.present(v, "$.limit"), F.lit(REASON_LIMIT))
        .when(~any_post_key, F.lit(REASON_NOTICE))
        .when(~created_raw, F.lit(REASON_NO_CREATED_AT))
        .when(created_at.isNull(), F.lit(REASON_BAD_CREATED_AT))
        .when(~id_raw, F.lit(REASON_NO_ID))
        .when(post_id.isNull(), F.lit(REASON_BAD_ID))
        .when(~text_raw, F.lit(REASON_NO_TEXT))
        .when(text.isNull(), F.lit(REASON_BAD_TEXT))
        .when(~user_raw, F.lit(REASON_NO_USER))
        .otherwise(F.lit(REASON_BAD_USER))
    )
    favorite = J.integer_value(fields["favorite_count"], "$", "int")
    original = fields["retweeted_status"]
    geo = _location(fields)
    cols = {
        "reason": reason,
        "created_at": created_at,
        "id": post_id,
        "text": text,
        "is_retweet": original.isNotNull() | J.present(v, "$.retweeted_status"),
        "user_id": user_id,
        "hashtags": _hashtags(fields),
        "location": geo["location"],
        "favorite_count": F.coalesce(favorite, F.lit(0)),
        "lang": J.string_value(fields["lang"], "$"),
        "retweeted_id": J.integer_value(original["id"], "$"),
        "retweeted_user_id": J.integer_value(original["user"]["id"], "$"),
        "retweeted_favorite_count": J.integer_value(original["favorite_count"], "$", "int"),
    }
    if extras:
        cols.update({k: c for k, c in geo.items() if k != "location"})
        cols.update({
            "has_place": fields["place"].isNotNull() | J.has_value(v, "$.place"),
            "place_id": fields["place"]["id"],
            "place_full_name": fields["place"]["full_name"],
            "place_country_code": fields["place"]["country_code"],
            "is_delete": J.present(v, "$.delete"),
            "is_limit": J.present(v, "$.limit"),
            "delete_id": J.integer_value(v, "$.delete.status.id"),
            "delete_ts_ms": J.as_string(v, "$.delete.timestamp_ms"),
            "reply_to_id": J.integer_value(fields["in_reply_to_status_id"], "$"),
        })
    keep = [c for c in lines.columns]
    return parsed.select(*keep, *[c.alias(n) for n, c in cols.items()])


def posts_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """The valid posts of :func:`parse_lines`, with the normalized columns."""
    return parsed.filter(F.col("reason").isNull()).select(*POST_COLUMNS, *extra)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Every line that is not a valid post, unchanged, with its reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "arrived_at", "line", "reason")


def ingest(lines: DataFrame) -> DataFrame:
    """Feed lines to normalized posts: the core of every post job."""
    return posts_of(parse_lines(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    return rejects_of(parse_lines(lines))
