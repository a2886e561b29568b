"""Operators that compare, group or lay out documents, against brute force over small tables."""

import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm import exact_dedup, near_dedup, packing, queries, token_shards, url_filter
from postlytics.llm.encoding import read_tokenizer
from postlytics.session import scratch_path


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Packing

def filled(counts, capacity):
    """Sequences as lists of (offset, length); every piece must be placed once and no gap left."""
    placements, n = packing.plan_packing(counts, capacity)
    sequences, ranks = defaultdict(list), defaultdict(list)
    for length, first, ranks_here, sequence, offset in placements:
        for i in range(ranks_here):
            sequences[sequence + i].append((offset, length))
            ranks[length].append(first + i)
    assert len(sequences) == n and {k: sorted(v) for k, v in ranks.items()} == {k: [*range(c)] for k, c in counts.items() if c}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return n


def fewest(items, capacity):
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= items[i]:
                go(i + 1, rooms[:k] + [rooms[k] - items[i]] + rooms[k + 1:])
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best


def test_packing_is_close_to_the_fewest_sequences():
    rng = random.Random(1)
    extra = 0
    for _ in range(400):
        capacity = rng.choice([5, 10, 20, 37])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        extra += filled(Counter(items), capacity) - fewest(items, capacity)
    assert 0 <= extra <= 4
    with pytest.raises(ValueError):
        packing.plan_packing({6: 1}, 5)


def test_dominating_sets_are_fixed_for_good():
    plan = packing._Plan({9: 1, 7: 2, 6: 1, 4: 1, 3: 1}, 10)
    plan.reduce()
    assert plan.sequences == 4 and plan.left[7] == 0  # 9 alone; 7 + 3 and 6 + 4 exactly; 7 with nothing left beside it


def test_pack_documents(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["one", "two", "tree"]) for _ in range(rng.randint(0, 90))) for _ in range(300)] + [None, "", "one"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(5)
    pieces = packing.token_pieces(docs, read_tokenizer(tokenizer_path), 40)
    rows = packing.pack(pieces, 40).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(tokens[r.doc_id]) and len(r.token_ids) == 4 * r.length
        tokens[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert tokens == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(own[-1]) <= 40
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 40 + 1
    assert packing.pack(pieces.limit(0), 40).count() == 0


# Token shards

def test_wavelet_matrix():
    rng = np.random.default_rng(1)
    for size, width in [(0, 1), (1, 3), (8, 2), (513, 5), (5000, 9)]:
        ids = rng.integers(0, 1 << width, size).astype(np.uint32)
        matrix = token_shards.WaveletMatrix.build(ids, width)
        assert (matrix.tokens() == ids).all() and all(matrix[i] == ids[i] for i in range(0, size, 97))
        for token in range(min(1 << width, 12)):
            places = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(places)
            assert matrix.count(token, size // 3, size // 2) == ((places >= size // 3) & (places < size // 2)).sum()
            assert all(matrix.find(token, k) == places[k] for k in range(0, len(places), 13))
        assert matrix.count(1 << width) == 0
        with pytest.raises(IndexError):
            matrix.find(0, size)


def test_shards_hold_every_document_in_order(spark, tokenizer_path, monkeypatch):
    library = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["one", "two", "tree"]) for _ in range(rng.randint(0, 50)))) for i in rng.sample(range(10**6), 300)]
    rows += [(5, None), (5, "one"), (5, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path = scratch_path(spark, "shards")
    token_shards.write_shards(docs, path, read_tokenizer(tokenizer_path), 49408)
    found = token_shards.read_documents(spark, path).join(token_shards.shard_starts(spark, path), ["partition", "shard"]).collect()
    found.sort(key=lambda r: r.start + r.before)
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in sorted(rows, key=lambda r: (r[0], r[1] or ""))]
    assert [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found] == expected
    assert [r.start + r.before for r in found] == [sum(len(ids) for _, ids in expected[:i]) for i in range(len(expected))]
    assert token_shards.count_token(spark, path, 1).agg(F.sum("n")).first()[0] == len(rows)
    empty = scratch_path(spark, "shards")
    token_shards.write_shards(docs.limit(0), empty, read_tokenizer(tokenizer_path), 49408)
    assert token_shards.read_documents(spark, empty).count() == 0


# Exact copies

def test_exact_copies(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "A", "a\n", "long " * 3000] + ["hot"] * 12
    rows = [(i, rng.choice(texts), "x") for i in range(500)] + [(1000, "twice", "x"), (1000, "twice", "x"), (None, "twice", "x"), (None, "only", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(6)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    marked = exact_dedup.mark_copies(docs).collect()
    assert len(marked) == len(rows)
    for r in marked:
        own = groups[r.text or ""]
        assert r.copies.keep_id == max((i for i in own if i is not None), default=None) and r.copies.group_size == len(own)
        assert not r.copies.kept or r.doc_id == r.copies.keep_id
    assert Counter(r.text or "" for r in marked if r.copies.kept) == {text: 1 for text in groups}
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_copies_are_marked_beside_columns_of_any_name(spark):
    rows = [(1, "same", "mine", 5, "a"), (2, "same", "yours", 6, "b"), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies_digest string, copies_keep long, Copies__salt string")
    marked = exact_dedup.mark_copies(docs).collect()
    assert sorted(tuple(r)[:5] for r in marked) == rows
    assert {r.doc_id: (r.copies.keep_id, r.copies.kept) for r in marked} == {1: (2, False), 2: (2, True), 3: (3, True)}
    assert sorted(map(tuple, queries.keep_distinct(docs).collect())) == rows[1:]


def test_exact_copies_stay_in_the_jvm(spark):
    plan = exact_dedup.mark_copies(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert not re.search("Python|Arrow|Pandas", plan._jdf.queryExecution().executedPlan().toString())


# Near copies

def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [(i, plain_shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def test_near_copies_equal_all_pairs(spark):
    """Chains of edits: neighbours are alike, the ends are not; and many copies of few texts."""
    rng = random.Random(8)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(6, 160))]
        for _ in range(14):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 10**6)}"
    rows += [None, "", " \n", "one", "ONE", "one two", "x " * 3000, "X " * 2000] + ["same old words here again"] * 30
    rng.shuffle(rows)
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").withColumn("kept", F.lit("x")).repartition(5)
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components([*enumerate(rows)])
    assert all(r.n_shingles == len(plain_shingles(rows[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_texts_that_quote_one_passage_meet_only_if_alike(spark):
    """Rare shingles find every pair above the threshold, and few others, among texts with a common part."""
    rng = random.Random(4)
    passage = [*range(1, 61)]
    sets = []
    for _ in range(60):
        own = rng.sample(range(100, 10**6), rng.randint(5, 50))
        sets += [passage + own, passage[rng.randint(0, 3):] + own[rng.randint(0, 12):]]
    rows = [(i, i, s) for i, s in enumerate(sets)]
    pairs = near_dedup._sharing_rare(spark.createDataFrame(rows, "id long, component long, shingles array<long>")).collect()
    found = {tuple(sorted(pair)) for pair in pairs}
    alike = {(i, j) for j in range(len(sets)) for i in range(j)
             if 100 * len({*sets[i]} & {*sets[j]}) >= 75 * len({*sets[i]} | {*sets[j]})}
    assert alike <= found and len(found) == len(pairs) <= 1.5 * len(alike)


@pytest.mark.parametrize("chunk", [3, 200_000])
def test_links_become_groups(spark, monkeypatch, chunk):
    """A long chain, a star, a circle and repeated links over several tasks, also where tasks start afresh."""
    monkeypatch.setattr(near_dedup, "CHUNK", chunk)
    links = [(i + 1, i) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (202, 201), (200, 202)] * 2
    table = spark.createDataFrame(links, "a long, b long").repartition(5)
    expected = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}
    assert {r.node: r.component for r in near_dedup.linked_groups(table).collect()} == expected
    words = table.selectExpr("concat('t', a + 1000) a", "concat('t', b + 1000) b")
    assert {r.node: r.component for r in near_dedup.linked_groups(words).collect()} == {
        f"t{a + 1000}": f"t{b + 1000}" for a, b in expected.items()}
    assert near_dedup.linked_groups(table.limit(0)).count() == 0


def test_near_copies_of_odd_tables(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "z"), (None, None)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == {
        (1, 1, True): 2, (2, 1, False): 1, (None, 1, False): 1, (None, None, True): 2}
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(9)
    errors = []
    for share in (0.2, 0.5, 0.8):
        for _ in range(30):
            pool = rng.integers(0, 2**63, 400).astype(np.uint64)
            both = int(400 * share)
            rest = (400 - both) // 2
            a, b = pool[:both + rest], np.concatenate([pool[:both], pool[both + rest:]])
            one, two = near_dedup.signatures([a, b])
            errors.append((one == two).mean() - both / len(np.union1d(a, b)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04
    single = near_dedup.signatures([pool[:1]])[0]
    assert sorted(single >> 24) == [*range(near_dedup.SLOTS)]  # one shingle ranks all slots


# URLs

def test_url_parts_and_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    cases = [("http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/"), ("x://b.org", "b.org", "", None),
             ("x://b.org/#/es/", "b.org", "/", "org/"), ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
             ("http://h.com/de/ä?q=://z.org/", "h.com", "/de/ä", "com/de/"), ("no scheme.org/", "", "", None),
             (None, "", "", None), ("", "", "", None), ("a://b\nc.net/d\ne", "b\nc.net", "/d\ne", None)]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    labelled = url_filter.labelled_urls(spark)
    rows = sorted(url_filter.judge_urls(pages, rules, labelled).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == [c[1:] for c in cases]
    assert all(r.verdict == dict(rules).get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in rows)
    assert url_filter.judge_urls(pages.limit(0), rules, labelled).count() == 0
    unlearnt = url_filter.judge_urls(pages, rules, labelled.filter("verdict = 'block'"))
    assert {(r.verdict, r.block_probability) for r in unlearnt.collect() if r.rule is None} == {("allow", None)}


def test_url_model_needs_no_checkpoint_folder(tmp_path):
    """In a process of its own and without default settings, since the tests' session has such a folder."""
    script = """
from postlytics.llm import url_filter
from postlytics.session import build_session
spark = build_session("local[2]", 2)
assert spark.sparkContext.getCheckpointDir() is None
pages = spark.createDataFrame([(1, "http://a.net/b")], "page_id long, url string")
print("judged", url_filter.judge_urls(pages, [], url_filter.labelled_urls(spark)).count())
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", script], cwd=root, capture_output=True, text=True,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
    assert "judged 1" in done.stdout, done.stderr[-2000:]


def test_url_model_learns_from_labels(spark):
    labelled = spark.createDataFrame([(f"http://{h}{i}.net/{p}/{i}", v) for i in range(60) for h, p, v in
                                      [("news", "story", "allow"), ("casino", "bonus", "block")]], "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://newsroom.net/story/a"), (2, "http://bigcasino.net/bonus/a")], "page_id long, url string")
    found = url_filter.judge_urls(pages, [], labelled)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "allow", 2: "block"}
    assert not re.search("Python|ArrowEval|Pandas", found._jdf.queryExecution().executedPlan().toString())


def test_labelled_urls_carry_over_to_other_hosts(spark):
    labelled = url_filter.labelled_urls(spark).withColumn("part", F.crc32(F.col("url").cast("binary")) % 5)
    seen, unseen = labelled.filter("part > 0"), labelled.filter("part = 0").withColumnRenamed("verdict", "truth")
    found = url_filter.judge_urls(unseen, [], seen, "url").join(unseen, "url")
    share = {r.truth: r.share for r in found.groupBy("truth").agg(F.avg((F.col("truth") == F.col("verdict")).cast("int")).alias("share")).collect()}
    assert share["allow"] > 0.7 and share["block"] > 0.7


def test_url_verdicts_block_unwanted_hosts_without_a_rule(spark, tmp_path):
    # Made-up hosts; none is in the labelled table.
    hosts = {"www.city-casino.net": "block", "adult-pics.net": "block", "www.botanical-garden.net": "allow", "m.townlibrary.net": "allow"}
    rows = [(i, f"https://{host}/en/{i}") for i, host in enumerate(hosts)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert {r.host: r.verdict for r in found} == hosts and all(r.rule is None for r in found)


