"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts become sets of word shingles; a MinHash signature estimates the
Jaccard similarity of two sets.  Signatures are cut into bands; posts
that share a band bucket are candidates.  Instead of pairing all
members of a bucket (quadratic for template spam, where one bucket may
hold a third of all posts), every member is linked to the bucket's
smallest id, the link is kept when the two signatures agree enough, and
connected components over these star edges form the groups.  Signatures
are joined by shuffle: Spark takes their arrays for far smaller than they
are and would broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import tokens_of
from postlytics.operators.graph import connected_components, shuffled
from postlytics.session import materialize


def shingles(text, size: int = 3):
    """Distinct word n-grams of a text (the whole token list when shorter)."""
    toks = tokens_of(text)
    n = F.size(toks)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(toks, i, size), " "))
    return F.when(n > 0, F.array_distinct(grams))


def minhash_signatures(docs: DataFrame, num_hashes: int, shingle_size: int = 3) -> DataFrame:
    """(id, sig): per seeded hash, the smallest hash over the text's shingles.

    Shingles are exploded to rows and hashed by generated code, one
    column per seed; the per-id minimum is a plain aggregation that
    Spark combines inside each task before the shuffle.
    """
    rows = docs.select("id", F.explode(shingles(F.col("text"), shingle_size)).alias("sh"))
    hashed = rows.select("id", *[F.xxhash64("sh", F.lit(i)).alias(f"h{i}") for i in range(num_hashes)])
    mins = hashed.groupBy("id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)])
    return mins.select("id", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def _text_groups(texts: DataFrame, bands: int, rows: int, threshold: float, shingle_size: int) -> DataFrame:
    """(tid, component, similarity) for distinct texts linked by LSH; tid is a text's smallest id."""
    n = bands * rows
    # Reused by the banding and the verification joins: computed once.
    sig = materialize(minhash_signatures(texts.select(F.col("tid").alias("id"), "text"), n, shingle_size))
    band_keys = F.array(*[F.xxhash64(F.lit(b), F.slice(F.col("sig"), b * rows + 1, rows)) for b in range(bands)])
    banded = sig.select("id", F.posexplode(band_keys).alias("band", "bucket"))
    reps = banded.groupBy("band", "bucket").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= 2)
    links = banded.join(shuffled(reps), ["band", "bucket"]).filter(F.col("id") != F.col("rep")) \
        .select("id", "rep").distinct()
    sig_a = sig.select(F.col("id"), F.col("sig").alias("sa"))
    sig_b = sig.select(F.col("id").alias("rep"), F.col("sig").alias("sb"))
    agree = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda z: z["sa"] == z["sb"])) / F.lit(float(n))
    scored = links.join(shuffled(sig_a), "id").join(shuffled(sig_b), "rep").select("id", "rep", agree.alias("similarity"))
    edges = materialize(scored.filter(F.col("similarity") >= threshold))
    comp = connected_components(edges.select(F.col("id").alias("src"), F.col("rep").alias("dst")))
    best = edges.groupBy("id").agg(F.max("similarity").alias("similarity"))
    return comp.join(shuffled(best), comp["node"] == best["id"], "left").select(
        F.col("node").alias("tid"), "component", F.coalesce("similarity", F.lit(1.0)).alias("similarity"))


def near_duplicate_groups(docs: DataFrame, bands: int = 16, rows: int = 4, threshold: float = 0.6,
                          shingle_size: int = 3) -> DataFrame:
    """Group ids of ``docs`` (id, text) whose texts are near copies.

    Exact copies are collapsed first: one row per distinct text (keyed by
    its SHA-256), aggregated partially inside each task, so a viral text
    copied millions of times is hashed and banded once.  LSH then links
    distinct texts, and every id joins its text's group.

    Returns (id, group_id, group_size, similarity): group_id is the
    smallest id of the group, group_size its number of distinct ids, and
    similarity the estimated Jaccard similarity of the id's text to the
    text it was linked by (1.0 for exact copies of a group's own text).
    Only groups of two or more ids are returned.
    """
    keyed = docs.select("id", "text", F.sha2(F.col("text"), 256).alias("tkey")).filter(F.col("text").isNotNull())
    texts = keyed.groupBy("tkey").agg(F.min("id").alias("tid"), F.first("text").alias("text"))
    linked = _text_groups(texts, bands, rows, threshold, shingle_size)
    text_comp = texts.select("tkey", "tid").join(shuffled(linked), "tid", "left").select(
        "tkey", F.coalesce("component", "tid").alias("component"),
        F.coalesce("similarity", F.lit(1.0)).alias("similarity"))
    members = keyed.select("id", "tkey").join(shuffled(text_comp), "tkey")
    stats = members.groupBy("component").agg(F.min("id").alias("group_id"),
                                              F.countDistinct("id").alias("group_size"))
    out = members.join(shuffled(stats.filter(F.col("group_size") >= 2)), "component")
    return out.groupBy("id", "group_id", "group_size").agg(F.max("similarity").alias("similarity"))
