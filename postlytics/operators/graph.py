"""Iterative graph jobs over the repost graph: PageRank, components, communities.

Each algorithm is a loop of DataFrame joins and aggregations.  Per
iteration only scalars (a convergence measure, the dangling mass) reach
the driver; the state of every node stays distributed and is cut from
its lineage with a reliable ``checkpoint()`` into the shared checkpoint
folder, so a lost executor recomputes at most one iteration.  Hubs (a
viral author with millions of reposters) are handled by partial
aggregation before every shuffle and AQE's skew-join splitting.  Every
join is a shuffle: a broadcast passes through Spark's driver, and one or
two in every iteration add up to gigabytes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import checkpoint_root

DAMPING = 0.85


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` to be joined by a sort-merge join, however small Spark thinks it is."""
    return df.hint("merge")


def graph_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-7,
             max_iter: int = 500) -> DataFrame:
    """PageRank over weighted edges (reposter -> author, weight).

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + D/N),
    where D is the rank held by nodes without out-edges.  Iterates until
    the largest relative change is below ``tol``; ranks that have not
    settled after ``max_iter`` rounds are an error, never a result.
    """
    e = edges.select(F.col("reposter").alias("src"), F.col("author").alias("dst"),
                     F.col("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = _cut(e.join(shuffled(out_w), "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    nodes = _cut(graph_nodes(e).join(shuffled(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))),
                                     "node", "left")
                 .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id").cast("long"), F.lit(0.0).alias("rank"))
    ranks = _cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_iter):
        dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = norm.join(shuffled(ranks.select(F.col("node").alias("src"), "rank")), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node", "has_out", F.col("rank").alias("old")).join(shuffled(contrib), "node", "left") \
            .select("node", "has_out", "old",
                    (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"))
        new = _cut(new)
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = new.select("node", "has_out", "rank")
        if change is None or change < tol:
            return ranks.select(F.col("node").alias("user_id"), "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (u, v) with u > v; keeps what is connected.

    Every node u hooks neighbours onto the smallest node m it sees: the
    larger neighbours when ``larger`` (they may lie in another branch, so
    whole branches move at once), else itself and the smaller ones.
    """
    seen = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = shuffled(seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    if larger:
        moved = seen.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = seen.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least.select("u", F.col("m").alias("v")))
    return moved.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    Alternates two star steps: each node moves its larger neighbours, then
    itself and its smaller neighbours, onto the smallest node it sees.
    Components shrink to stars around their smallest node in a number of
    rounds that grows with the logarithm of their size, long chains
    included.  The loop ends only when a round changes nothing.  Nodes of
    ``nodes`` without an edge are their own component; null ends are
    ignored.  Returns (node, component).
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    stars = _cut(both.filter(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        stars = _cut(_hooked(_hooked(stars, larger=True), larger=False))
    every = nodes if nodes is not None else both.select(F.col("a").alias("node")).union(both.select("b")).distinct()
    return every.select("node").join(shuffled(stars.select(F.col("u").alias("node"), F.col("v").alias("component"))),
                                     "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))


def retweet_components(edges: DataFrame) -> DataFrame:
    """Per user on an edge: the component's smallest user id and its size."""
    comp = connected_components(edges, "reposter", "author")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(shuffled(sizes), "component").select(F.col("node").alias("user_id"), "component", "size")


def label_propagation(edges: DataFrame) -> DataFrame:
    """Weighted label propagation communities over the undirected graph.

    A node prefers the label with the largest total edge weight among its
    neighbours and itself (its own label weighs 1), the smallest label
    winning ties.  If all nodes changed at once, neighbours could swap
    labels for ever, so a hash of node and round lets about half of them
    change in each round, another half every time.  The loop ends when
    every node has the label it prefers.  Returns (node, community).
    """
    und = edges.select(F.col("reposter").alias("u"), F.col("author").alias("v"),
                       F.col("weight").cast("double").alias("w")).filter(F.col("u") != F.col("v"))
    und = _cut(und.union(und.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
               .groupBy("u", "v").agg(F.sum("w").alias("w")))
    labels = _cut(graph_nodes(edges, "reposter", "author").select("node", F.col("node").alias("label")))
    for turn in count():
        votes = und.join(shuffled(labels.select(F.col("node").alias("v"), "label")), "v") \
            .select(F.col("u").alias("node"), "label", "w")
        own = labels.select("node", "label", F.lit(1.0).alias("w"))
        tally = votes.unionByName(own).groupBy("node", "label").agg(F.sum("w").alias("w"))
        best = tally.groupBy("node").agg(F.max_by("label", F.struct("w", -F.col("label"))).alias("best"))
        wanted = _cut(best.join(shuffled(labels), "node"))
        if wanted.filter("best != label").isEmpty():
            return labels.select("node", F.col("label").alias("community"))
        may_change = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        labels = wanted.select("node", F.when(may_change, F.col("best")).otherwise(F.col("label")).alias("label"))


def retweet_communities(edges: DataFrame) -> DataFrame:
    comm = label_propagation(edges)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return comm.join(shuffled(sizes), "community").select(F.col("node").alias("user_id"), "community", "community_size")
