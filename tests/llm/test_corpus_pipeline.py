"""The corpus pipeline and its stages over a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, score string, rules int, copies int, kept string, id long, stratum string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    words = ["the", "river", "light", "stone", "morning", "quiet", "window", "garden", "letter", "road", "cloud", "glass"]
    rows, labels = [], []
    for i in range(160):
        own = [rng.choice(words) for _ in range(80)]
        junk = i % 5 == 0
        rows.append((i, " | ".join(own) if junk else " ".join(own)))
        labels.append((i, int(not junk), 0))
    rows += [(200, rows[1][1]), (201, rows[2][1] + " end"), (202, None), (203, ""), (204, "short"), (None, rows[3][1] + "."),
             rows[4], rows[4], (206, " ".join(words[k % 12] + str(k) for k in range(6000)))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "x", 1, 2, "y", 3, "z") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_whole(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus)
        assert after.schema == docs.schema, name
        assert after.exceptAll(docs).count() == 0, name
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))
    clean = {i for i in range(160) if i % 5}
    assert clean <= set(kept["quality classifier"]) and not {i for i in range(160) if i % 5 == 0} & set(kept["quality classifier"])
    assert set(kept["quality rules"]) == clean | {200, 201, 206, None}  # too few words: 202, 203, 204
    assert set(kept["exact dedup"]) == clean - {1} | {200, 201, 206, None} and len(kept["exact dedup"]) == len(set(kept["exact dedup"]))
    assert set(kept["near dedup"]) == clean - {1} | {200, 206, None}  # 201 is a near copy; a row without an id can't be dropped by it
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["near dedup"])


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert [stage(spark, docs, corpus).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_run_packs_what_all_stages_keep(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).select("doc_id").distinct().count() == 130
