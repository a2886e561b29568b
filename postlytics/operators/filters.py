"""Term, language and region filters, alone or combined.

The feed service that the original job talked to decided these matches
remotely; here they are explicit, documented rules:

* terms: a post matches a term when every token of the term is among the
  tokens of its text (lowercased, split at non-word characters);
* languages: trimmed, lowercased equality, NULL never matches;
* region: the North America box, by point or by the place's bounding
  rectangle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.geo import point_in_box, rect_overlaps_box
from postlytics.functions.text import lower_text, tokens_of


def term_tokens(terms: DataFrame) -> DataFrame:
    """(term_id, token, n_tokens) for every term with at least one token."""
    tok = terms.select("term_id", F.array_distinct(tokens_of(F.col("term"))).alias("toks"))
    tok = tok.filter(F.size("toks") > 0)
    return tok.select("term_id", F.explode("toks").alias("token"), F.size("toks").alias("n_tokens"))


def term_matches(posts: DataFrame, terms: DataFrame, keep=("line_id", "id")) -> DataFrame:
    """(keep..., term_id) for every post line and tracked term it matches, in batch jobs and streams.

    A term is looked up by its longest token, in an equi-join that Spark
    broadcasts if the terms are few; its other tokens are then sought in
    the same row.  So a line meets a term at most once, and nothing needs
    to be counted.
    """
    needed = terms.select("term_id", F.array_distinct(tokens_of(F.col("term"))).alias("_needed")).filter(F.size("_needed") > 0)
    longest = F.array_max(F.transform("_needed", lambda token: F.struct(F.length(token).alias("n"), token.alias("token"))))
    found = posts.select(*keep, F.array_distinct(tokens_of(F.col("text"))).alias("_tokens")) \
        .select("*", F.explode("_tokens").alias("_token")).join(needed.withColumn("_token", longest["token"]), "_token")
    return found.filter(F.forall("_needed", lambda token: F.array_contains("_tokens", token))).select(*keep, "term_id")


def filter_track(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Post lines matching at least one usable term, with how many they match.

    With no usable term every line is kept with ``matched`` 0.
    """
    usable = term_tokens(terms).select("term_id").distinct()
    if usable.limit(1).count() == 0:
        return posts.select("line_id", "id", F.lit(0).cast("long").alias("matched"))
    matches = term_matches(posts, terms)
    return matches.groupBy("line_id", "id").agg(F.count(F.lit(1)).alias("matched"))


def language_predicate(languages) -> F.Column:
    codes = sorted({c.strip().lower() for c in languages})
    if not codes:
        return F.lit(True)
    return lower_text(F.trim(F.col("lang"))).isin(*codes)


def filter_language(posts: DataFrame, languages=("en",)) -> DataFrame:
    return posts.filter(language_predicate(languages))


def region_predicate() -> F.Column:
    """Point in the box, else the place ring's rectangle overlapping it.

    Needs the geometry columns of ``parse_lines(..., extras=True)``.
    """
    has_point = F.col("point_lat").isNotNull()
    ring_ok = F.coalesce(F.col("ring_vertices") > 0, F.lit(False))
    by_point = point_in_box(F.col("point_lat"), F.col("point_lon"))
    by_ring = rect_overlaps_box(F.col("ring_min_lat"), F.col("ring_max_lat"),
                                F.col("ring_min_lon"), F.col("ring_max_lon"))
    return F.when(has_point, by_point).when(ring_ok, by_ring).otherwise(F.lit(False))


def filter_region(posts: DataFrame) -> DataFrame:
    return posts.filter(F.coalesce(region_predicate(), F.lit(False)))


def filter_combined(posts: DataFrame, terms: DataFrame | None = None, languages=None,
                    region: bool = False) -> DataFrame:
    """Lines passing every filter that is switched on (None/False = off).

    Language and region are row predicates; the term filter is a semi
    join with the lines that match a term.
    """
    out = posts
    if languages is not None:
        out = out.filter(language_predicate(languages))
    if region:
        out = out.filter(F.coalesce(region_predicate(), F.lit(False)))
    if terms is not None:
        kept = filter_track(out, terms).select("line_id")
        out = out.join(kept, "line_id", "left_semi")
    return out


def tracked_term_counts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per usable term: distinct matching posts, first and last creation time."""
    matches = term_matches(posts, terms, keep=("line_id", "id", "created_at"))
    stats = matches.groupBy("term_id").agg(
        F.countDistinct("id").alias("posts"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))
    usable = term_tokens(terms).select("term_id").distinct()
    named = terms.join(usable, "term_id", "left_semi").select("term_id", "term")
    out = named.join(stats, "term_id", "left")
    return out.select("term_id", "term", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                      "first_seen", "last_seen")


# Largest tracked-term list turned into a per-row predicate for streams.
STREAM_TERM_LIMIT = 10_000


def term_predicate(terms: DataFrame, limit: int = STREAM_TERM_LIMIT) -> F.Column:
    """Row predicate 'the text matches at least one usable term', for streams.

    A stream cannot aggregate matches before its windowed count, so the
    (size-checked) term tokens become a literal and each post is tested
    on its own row.  With no usable term every post passes.
    """
    tok = term_tokens(terms).groupBy("term_id").agg(F.collect_set("token").alias("toks"))
    if tok.count() > limit:
        raise ValueError(f"more than {limit} tracked terms; filter in batch with filter_track")
    term_lists = [sorted(r.toks) for r in tok.collect()]
    if not term_lists:
        return F.lit(True)
    literal = F.array(*[F.array(*[F.lit(w) for w in t]) for t in term_lists])
    post_tokens = F.array_distinct(tokens_of(F.col("text")))
    return F.exists(literal, lambda t: F.forall(t, lambda w: F.array_contains(post_tokens, w)))


def stream_filter(posts: DataFrame, terms: DataFrame | None = None, languages=None,
                  region: bool = False) -> DataFrame:
    """Term, language and region filters as row predicates (batch or stream)."""
    out = posts
    if languages is not None:
        out = out.filter(language_predicate(languages))
    if region:
        out = out.filter(F.coalesce(region_predicate(), F.lit(False)))
    if terms is not None:
        out = out.filter(term_predicate(terms))
    return out
