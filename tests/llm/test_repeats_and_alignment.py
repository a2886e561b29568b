"""Repeated lines, periodic runs and aligned tokens, against brute force over small tables with odd rows."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlytics.llm import alignment, line_dedup, periodic_runs, queries
from postlytics.llm.encoding import blocks


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """Made-up texts: repeated lines and phrases, odd white space, strings of special tokens, nulls and one long text."""
    rng = random.Random(5)
    lines = ["Read our terms", "  READ our Terms\t", "ünder the bridge", "ÜNDER the bridge", "short", "", " \x0b ", "one two one two",
             "go go go go go go go", "<|endoftext|> and <s>", "a▁b c", "x  y\x1cz\xa0!", "\U0001f642 don't", "exactly 10", "exactly 9"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 7))) for _ in range(150)]
    texts += [None, "", "\n", " ", "Read our terms", "a " * 5, "a " * 6, " ".join(f"w{i % 900}" for i in range(20_000))]
    rows = [(3 * i + 1, text, "x", 7) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(rows, "doc_id long, text string, digest string, dropped int").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def documents(spark, path):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}


# Repeated lines

def test_lines_of_other_documents_are_dropped(spark, odd_documents):
    docs = documents(spark, odd_documents)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = {i: [line.strip(" \t\n\x0b\f\r").translate(lower) for line in (text or "").split("\n")] for i, text in docs.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    expected = {}
    for i, text in docs.items():
        drop = [len(key) >= 10 and len(holders[key]) > 1 and i != min(holders[key]) for key in keys[i]]
        kept = "\n".join(line for line, gone in zip((text or "").split("\n"), drop) if not gone)
        expected[i] = (len(drop), sum(drop), digest(kept))
    found = queries.lines_without_repeats(spark, odd_documents).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(docs)
    assert sum(n for _, n, _ in expected.values()) > 50


def test_repeated_lines_keep_rows_and_columns(spark):
    schema = "doc_id long, text string, row string, digest int, id int"
    rows = [(2, "a common line\nown", "r", 1, 1), (2, "a common line\nown", "r", 1, 1), (None, "a common line", "s", 2, 2),
            (None, None, None, None, None), (5, "A Common Line\nleft over", "t", 3, 3), (None, "only without id", "u", 4, 4),
            (None, "only without id", "v", 5, 5)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r)[:5] for r in found if r.doc_id) == [rows[0], rows[1], rows[4]]
    assert {(r.doc_id, r.row, r.lines.text, r.lines.n_dropped) for r in found} == {
        (2, "r", "a common line\nown", 0), (None, "s", "", 1), (None, None, "", 0), (5, "t", "left over", 1),
        (None, "u", "only without id", 0), (None, "v", "only without id", 0)}
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    thrice = line_dedup.drop_repeated_lines(spark.createDataFrame(rows[2:5], schema), min_documents=3)
    assert {r.lines.n_dropped for r in thrice.collect()} == {0}


def test_lines_are_dropped_alike_when_frequent_ones_are_broadcast(spark, odd_documents, monkeypatch):
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet")
    usual = sorted(line_dedup.drop_repeated_lines(docs).select("doc_id", "lines.text").collect())
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 0.2)
    assert sorted(line_dedup.drop_repeated_lines(docs).select("doc_id", "lines.text").collect()) == usual


# Periodic runs

def runs_by_definition(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition():
    rng = random.Random(6)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 4)):
            phrase = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 6))]
            words += (phrase * rng.randint(1, 7))[:rng.randint(1, 40)]
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())) == runs_by_definition(words)


def test_phrases_of_documents(spark, odd_documents):
    docs = documents(spark, odd_documents)
    found = queries.repeated_phrases(spark.read.parquet(f"{odd_documents}/documents.parquet")).collect()
    assert len(found) == len(docs)
    with_runs = 0
    for r in found:
        words = (docs[r.doc_id] or "").encode().split()
        runs = [(0, 20_000, 900)] if len(words) > 10_000 else runs_by_definition(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        assert r.n_runs == len(runs)
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert r.runs_sha256 == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert r.collapsed_sha256 == digest(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
        with_runs += bool(runs)
    assert with_runs > 20
    assert queries.repeated_phrases(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_searched_in_blocks():
    assert list(blocks([3, 3, 9, 1, 0, 4], 6)) == [(0, 2), (2, 3), (3, 6)] and list(blocks([], 6)) == []
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


# Aligned tokens

def tokens_of(text, byte_level, pieces):
    """(a ids, a ends, b ids, b ends) by the tokenizers themselves."""
    letters = alignment._byte_letters()
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    a_bytes = [bytes(map(letters.__getitem__, token)) for token in a.tokens]
    b = pieces.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(pieces.id_to_piece, b))]
    if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    return a.ids, list(accumulate(map(len, a_bytes))), b, list(accumulate(map(len, b_bytes)))


def test_tokens_are_aligned_and_counted(spark, odd_documents):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/{queries.BYTE_LEVEL_TOKENIZER}")
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/{queries.PIECE_TOKENIZER}")
    expected, links, counts = {}, {}, Counter()
    for i, text in documents(spark, odd_documents).items():
        a, a_ends, b, b_ends = tokens_of(text or "", byte_level, pieces)
        at_a, at_b, groups, last, own = dict(zip(a_ends, range(1, len(a) + 1))), dict(zip(b_ends, range(1, len(b) + 1))), [], (0, 0), []
        for end in sorted(at_a.keys() & at_b.keys()):
            members = a[last[0]:at_a[end]], b[last[1]:at_b[end]]
            groups.append("|".join(",".join(map(str, side)) for side in members))
            own.append((members[0][-1], members[1][-1]))
            last = at_a[end], at_b[end]
        links[i] = own
        counts.update(own)
        expected[i] = [len(a), len(b), len(groups), len(own), digest(";".join(groups)) if groups else ""]
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = queries.aligned_tokens(spark, odd_documents).collect()
    assert len(found) == len(expected)
    for r in found:
        own = links[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256] == expected[r.doc_id]
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in own) and r.count_sum == sum(counts[link] for link in own)


def test_encoders_follow_the_tokenizers_on_odd_texts():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{queries.BYTE_LEVEL_TOKENIZER}") as a, open(f"{folder}/{queries.PIECE_TOKENIZER}", "rb") as b:
        encoder = alignment.PairEncoder(a.read(), b.read())
    exact, pieces = encoder.encoders[0].exact, encoder.encoders[1].model
    rng = random.Random(zlib.crc32(b"odd texts"))
    parts = ["a", "the", "n't", "'s", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "▁", "\xe9", "é", "中文",
             "\U0001f642", "<|endoftext|>", "<0x0A>", "23", "!", "...", "\x00", "​", "﻿"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(5000)] + [" " * 3000 + "a b" + "\n" * 4000, "x" * 50_000]
    for side, own in zip(encoder(texts), (0, 2)):
        start = 0
        for text, end in zip(texts, side.ends.tolist()):
            assert side.ids[start:end].tolist() == tokens_of(text, exact, pieces)[own]
            start = end


def test_alignment_keeps_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{queries.BYTE_LEVEL_TOKENIZER}") as a, open(f"{folder}/{queries.PIECE_TOKENIZER}", "rb") as b:
        models = a.read(), b.read()
    docs = spark.createDataFrame([(1, "one two", 1), (1, "one two", 1), (None, None, 2), (None, "", 3)], "doc_id long, text string, groups int")
    found = alignment.align_tokens(docs, *models).collect()
    assert [r.doc_id for r in found] == [1, 1, None, None] and [len(r.groups.split(";")) for r in found if r.n_a] == [2, 2]
    assert alignment.align_tokens(docs.limit(0), *models).count() == 0
