"""Analyses without reference SQL, checked against brute-force Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from postlytics.operators import approx, graph, users
from postlytics.plans import batch


def _edges(spark, rows):
    return spark.createDataFrame(rows, "reposter long, author long, weight long")


def test_pagerank_matches_power_iteration(spark):
    rows = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (4, 2, 2), (4, 4, 1), (5, 3, 1)]
    got = {r.user_id: r.rank for r in graph.pagerank(_edges(spark, rows)).collect()}
    nodes = sorted({u for r in rows for u in r[:2]})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in rows:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = rank[out == 0].sum()
        share = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ rank
        rank = 0.15 / n + 0.85 * (share + dangling / n)
    for u in nodes:
        assert abs(got[u] - rank[idx[u]]) / rank[idx[u]] < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_pagerank_broadcasts_nothing(spark, monkeypatch):
    plans, cut = [], graph._cut

    def watched(df):
        done = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(graph, "_cut", watched)
    graph.pagerank(_edges(spark, [(1, 2, 1), (2, 3, 2), (3, 1, 1), (4, 1, 1)]), tol=0.2)
    assert len(plans) > 3 and not [plan for plan in plans if "Broadcast" in plan]


def test_components_match_union_find(spark):
    rows = [(1, 2, 1), (3, 2, 1), (10, 11, 1), (12, 12, 1), (20, 21, 1), (21, 22, 1), (22, 23, 1)]
    got = {r.user_id: (r.component, r.size) for r in graph.retweet_components(_edges(spark, rows)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in rows:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for u in {u for r in rows for u in r[:2]}:
        groups[find(u)].append(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expected


def test_communities_cover_every_user(spark):
    rows = [(1, 2, 5), (3, 2, 5), (10, 11, 1)]
    got = {r.user_id: r.community for r in graph.retweet_communities(_edges(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 10, 11}
    assert got[1] == got[2] == got[3]


def test_communities_settle(spark):
    """Every user ends with the label that its neighbours favour, on a long chain with a hub and pairs."""
    rows = [(i, i + 1, 1 + i % 3) for i in range(1, 80)] + [(i, 40, 2) for i in range(100, 140)] + [(200, 201, 9), (201, 200, 1)]
    got = {r.node: r.community for r in graph.label_propagation(_edges(spark, rows)).collect()}
    favour = defaultdict(lambda: defaultdict(float))
    for a, b, weight in rows:
        favour[a][got[b]] += weight
        favour[b][got[a]] += weight
    for user, votes in favour.items():
        votes[got[user]] += 1
        assert got[user] == min(votes, key=lambda label: (-votes[label], label))


def test_sessions_match_brute_force(spark):
    t0 = dt.datetime(2026, 5, 4, 6, 0)
    mins = [0, 10, 39, 70, 70, 100, 200, 229, 259]
    rows = [(i + 1, 7, t0 + dt.timedelta(minutes=m)) for i, m in enumerate(mins)]
    rows.append((1, 7, t0 + dt.timedelta(minutes=300)))
    posts = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp")
    got = sorted((r.session_start, r.session_end, r.posts) for r in users.user_sessions(posts, 1800, 3600).collect())
    first = {}
    for i, u, t in rows:
        first[i] = min(first.get(i, t), t)
    times = sorted(first.values())
    sessions, cur = [], [times[0]]
    for t in times[1:]:
        if t - cur[-1] >= dt.timedelta(minutes=30):
            sessions.append(cur)
            cur = []
        cur.append(t)
    sessions.append(cur)
    expected = sorted((s[0], s[-1] + dt.timedelta(minutes=30), len(s)) for s in sessions)
    assert got == expected


def test_heavy_hitters_and_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    p = batch.posts(spark, d).cache()
    tags = [t.lower() for r in p.select("hashtags").collect() for t in (r.hashtags or []) if t]
    exact = Counter(tags)
    total = sum(exact.values())
    small = {r.hashtag: r["count"] for r in approx.approx_top_hashtags(p, 0.01, counters=50).collect()}
    for tag, est in small.items():
        assert exact[tag] <= est <= exact[tag] + 3.5 * total / 50  # the sketch may only overcount
    got = {r.hashtag: r["count"] for r in approx.approx_top_hashtags(p, 0.01).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * total:
            assert tag in got and abs(got[tag] - c) <= 0.05 * c
    for tag in got:
        assert exact[tag] >= 0.005 * total
    likes = sorted(r.likes for r in p.filter(~F.col("is_retweet")).groupBy("id").agg(
        F.max("favorite_count").alias("likes")).collect())
    n = len(likes)
    for r in approx.approx_like_quantiles(p).collect():
        ranks = [i for i, v in enumerate(likes) if v == r.value]
        assert ranks and min(abs(i - r.p * n) for i in ranks) <= 0.01 * n + 1
    exact_users = {r.window_start: r.n for r in p.groupBy(
        F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600).alias("window_start")).agg(
        F.countDistinct("user_id").alias("n")).collect()}
    est = {r.window_start: r.users for r in approx.approx_distinct_users(p).collect()}
    assert set(est) == set(exact_users)
    for k, v in exact_users.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_components_of_a_chain_whose_ids_run_backwards(spark):
    """1, n, n-1, ..., 2: a label that moved one node a round would need n rounds."""
    from postlytics.operators.graph import connected_components
    n = 300
    chain = [1, *range(n, 1, -1)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (1000, 1001), (1002, 1002), (None, 5)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {got[i] for i in chain} == {1}
    assert got[1001] == 1000 and got[1002] == 1002
