"""Removal of lines that many documents repeat, such as menus, footers and notices.

Texts are split into lines, and each normalised line is reduced to a
digest.  Only digests are counted and joined; a text itself is shuffled
once, when the lines that stay are put together again by position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.session import stored

WHITE_SPACE = " \t\n\x0b\f\r"
#: A line that makes up more than this part of all repeated ones is broadcast, so at most as many lines as its inverse.
HOT_SHARE = 1 / 10_000


def _lowered(line: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)) \
        .otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def line_digests(text: Column, min_length: int) -> Column:
    """One digest for every line of a text, null for lines of fewer than ``min_length`` characters.

    White space at both ends and the case of A-Z make no difference.
    """
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(F.transform(trimmed, _lowered),
                       lambda line: F.when(F.char_length(line) >= min_length, F.unhex(F.md5(line))))


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines at the positions ``dropped``."""
    lines = F.split(text, "\n")
    parts = F.struct(lines.alias("lines"),
                     F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped).alias("kept"))
    return F.transform(F.array(parts), lambda part: F.array_join(
        F.transform(part["kept"], lambda at: F.get(part["lines"], at)), "\n"))[0]


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 10,
                        min_documents: int = 2, into: str = "lines") -> DataFrame:
    """``docs`` with a struct: n_lines (before dropping), n_dropped and the text that is left.

    A line found in ``min_documents`` rows or more stays only in the row
    with the smallest id that holds it, there as often as it occurs.
    Shorter lines always stay.  A null text counts as empty, which is one
    empty line.  Rows that share an id keep the same lines; rows without
    an id come after all others.  All rows and columns are returned;
    ``into`` must not be among them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    digests = line_digests(F.col("text"), min_length)

    # Each row names a line once, so counting rows counts documents; Spark adds up inside each task first.
    counted = rows.select("id", F.explode(F.array_distinct(digests)).alias("digest")).filter("digest is not null") \
        .groupBy("digest").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("keeper"))
    repeated = stored(counted.filter(F.col("documents") >= min_documents), "repeated-lines")
    limit = (repeated.agg(F.sum("documents")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(repeated.filter(F.col("documents") > limit))

    # No line left for the shuffled join makes up more than HOT_SHARE of it.
    row = F.struct("id", F.md5("text").alias("text"))
    found = rows.select("id", row.alias("row"), F.posexplode(digests).alias("at", "digest")).filter("digest is not null")
    rare = found.join(hot, "digest", "left_anti").join(repeated.filter(F.col("documents") <= limit), "digest")
    dropped = found.join(hot, "digest").unionByName(rare).filter(~F.col("id").eqNullSafe(F.col("keeper"))) \
        .groupBy("row").agg(F.collect_set("at").alias("dropped"))

    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(F.col(id_column).alias("id"), F.md5(text).alias("text")).alias("row"))
    lost = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_text = F.coalesce(F.col(f"doc.{text_column}"), F.lit(""))
    return whole.join(dropped, "row", "left").select("doc.*", F.struct(
        F.size(F.split(kept_text, "\n")).cast("long").alias("n_lines"), F.size(lost).cast("long").alias("n_dropped"),
        _without(kept_text, lost).alias("text")).alias(into))
