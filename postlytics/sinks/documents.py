"""Index-ready JSON documents, bulk files with stable ids, and text exports.

The counts are turned into the documents a search index expects and
written as newline-delimited files by Spark's own writers, one file per
partition.  Ids are hashes of the index, the window bounds and the
unrounded key, so a rerun overwrites the same documents instead of
adding new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.geo import shortest_float_text, two_decimals

WORD_INDEX = "word-count-index"
HASHTAG_INDEX = "hashtag-count-index"
TYPE_INDEX = "type-count-index"
GEO_INDEX = "geomap-count-index"
DOC_TYPE = "_doc"

# Text export file names, joined to a caller's prefix without a separator.
WORD_FILE = "wordCount.txt"
HASHTAG_FILE = "hashtagCount.txt"
TYPE_FILE = "tweetTypeCount.txt"
GEO_FILE = "geomapCount.txt"


def word_documents(counts: DataFrame) -> DataFrame:
    doc = F.to_json(F.struct("word", "count"))
    return counts.select("window_start", "window_end", doc.alias("document"))


def hashtag_documents(counts: DataFrame) -> DataFrame:
    doc = F.to_json(F.struct("hashtag", "count"))
    return counts.select("window_start", "window_end", doc.alias("document"))


def type_documents(counts: DataFrame) -> DataFrame:
    doc = F.to_json(F.struct("tweet_type", F.col("start_millis").alias("timestamp"), "count"))
    return counts.select("window_start", "window_end", doc.alias("document"))


def geo_document(lat, lon, count) -> F.Column:
    """{"location": {"lat": "43.50", "lon": "-80.13"}, "count": n}; rounded after counting."""
    loc = F.struct(two_decimals(lat).alias("lat"), two_decimals(lon).alias("lon"))
    return F.to_json(F.struct(loc.alias("location"), count.alias("count")))


def geo_documents(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", "window_end",
                         geo_document(F.col("lat"), F.col("lon"), F.col("count")).alias("document"))


def _doc_id(index: str, *key) -> F.Column:
    parts = [F.lit(index), F.unix_micros("window_start").cast("string"),
             F.unix_micros("window_end").cast("string"), *key]
    # The separator cannot occur in the fixed parts; keys are length-prefixed.
    framed = [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.sha2(F.concat_ws("|", *framed), 256)


def _with_action(df: DataFrame, index: str, key_cols) -> DataFrame:
    doc_id = _doc_id(index, *key_cols)
    out = df.select(F.lit(index).alias("index"), "window_start", "window_end", "document",
                    doc_id.alias("doc_id"))
    action = F.to_json(F.struct(F.struct(
        F.col("index").alias("_index"), F.lit(DOC_TYPE).alias("_type"), F.col("doc_id").alias("_id")
    ).alias("index")))
    return out.withColumn("action", action)


def indexed_words(words: DataFrame) -> DataFrame:
    return _with_action(words.select("*", F.to_json(F.struct("word", "count")).alias("document")),
                        WORD_INDEX, [F.col("word")])


def indexed_hashtags(hashtags: DataFrame) -> DataFrame:
    return _with_action(hashtags.select("*", F.to_json(F.struct("hashtag", "count")).alias("document")),
                        HASHTAG_INDEX, [F.col("hashtag")])


def indexed_types(types: DataFrame) -> DataFrame:
    return _with_action(types.select("*", F.to_json(F.struct(
        "tweet_type", F.col("start_millis").alias("timestamp"), "count")).alias("document")),
        TYPE_INDEX, [F.col("tweet_type")])


def indexed_locations(geos: DataFrame) -> DataFrame:
    return _with_action(geos.select("*", geo_document(F.col("lat"), F.col("lon"), F.col("count")).alias("document")),
                        GEO_INDEX, [F.col("lat").cast("string"), F.col("lon").cast("string")])


#: Result -> its documents with index, stable id and bulk action line.
INDEXED = {"word": indexed_words, "hashtag": indexed_hashtags, "type": indexed_types, "geo": indexed_locations}


def index_documents(words: DataFrame, hashtags: DataFrame, types: DataFrame,
                    geos: DataFrame) -> DataFrame:
    """All count documents with their index, stable id and bulk action line."""
    return indexed_words(words).unionByName(indexed_hashtags(hashtags)) \
        .unionByName(indexed_types(types)).unionByName(indexed_locations(geos))


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Action and document lines, each action directly followed by its document."""
    return docs.select(F.explode(F.array("action", "document")).alias("value"))


def write_bulk(docs: DataFrame, path: str) -> None:
    """Write bulk files (a directory of part files), replacing earlier output."""
    bulk_lines(docs).write.mode("overwrite").text(path)


def write_removals(docs: DataFrame, path: str) -> None:
    """Write bulk files that delete the documents from their index, replacing earlier output."""
    target = F.struct(F.col("index").alias("_index"), F.lit(DOC_TYPE).alias("_type"), F.col("doc_id").alias("_id"))
    docs.select(F.to_json(F.struct(target.alias("delete"))).alias("value")).write.mode("overwrite").text(path)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write newline-delimited JSON documents, replacing earlier output."""
    docs.select("document").write.mode("overwrite").text(path)


def _export_line(*parts) -> F.Column:
    return F.concat(F.lit("("), *parts, F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line")


#: Result -> its export file and the function that writes its rows as lines.
EXPORTED = {
    "word": (WORD_FILE, lambda rows: rows.select(_export_line(F.col("word")))),
    "hashtag": (HASHTAG_FILE, lambda rows: rows.select(_export_line(F.col("hashtag")))),
    "type": (TYPE_FILE, lambda rows: rows.select(
        _export_line(F.col("tweet_type"), F.lit(","), F.col("start_millis").cast("string")))),
    "geo": (GEO_FILE, lambda rows: rows.select(_export_line(
        F.lit("("), shortest_float_text(F.col("lat")), F.lit(","), shortest_float_text(F.col("lon")), F.lit(")")))),
}


def export_lines(words: DataFrame, hashtags: DataFrame, types: DataFrame, geos: DataFrame) -> DataFrame:
    """(file, line) rows of the plain-text export of the four counts."""
    w, h, t, g = (lines(rows).select(F.lit(name).alias("file"), "line")
                  for rows, (name, lines) in zip((words, hashtags, types, geos), EXPORTED.values()))
    return w.unionByName(h).unionByName(t).unionByName(g)


def write_text_export(lines: DataFrame, prefix: str) -> None:
    """Overwrite prefix + file for each of the four exports (directories of parts)."""
    for name in (WORD_FILE, HASHTAG_FILE, TYPE_FILE, GEO_FILE):
        lines.filter(F.col("file") == name).select("line").write.mode("overwrite").text(prefix + name)
