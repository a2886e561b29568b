import json

from pyspark.sql import functions as F

from conftest import lines_df
from golden import GOLDEN
from postlytics.operators import counts, filters
from postlytics.operators.parse import parse_lines, posts_of
from postlytics.sinks import documents as docs

GEO_COLS = ("point_lat", "point_lon", "ring_vertices", "ring_min_lat", "ring_max_lat",
            "ring_min_lon", "ring_max_lon")


def _posts(spark):
    return posts_of(parse_lines(lines_df(spark, GOLDEN), extras=True), *GEO_COLS)


def _terms(spark, *terms):
    return spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "term_id long, term string")


def test_track_language_region(spark):
    p = _posts(spark)
    assert {r.line_id for r in filters.filter_track(p, _terms(spark, "hello")).collect()} == {1, 2, 4}
    assert {r.line_id for r in filters.filter_track(p, _terms(spark, "rt hello")).collect()} == {2}
    assert {r.line_id for r in filters.filter_language(p, ["fr"]).collect()} == {3, 6}
    assert {r.line_id for r in filters.filter_region(p).collect()} == {1, 2}


def test_track_counts_matches_and_ignores_empty_terms(spark):
    p = _posts(spark)
    got = {r.line_id: r.matched for r in filters.filter_track(p, _terms(spark, "hello", "HELLO ", "", "ann")).collect()}
    assert got == {1: 2, 2: 3, 4: 2}
    everything = filters.filter_track(p, _terms(spark, "", "  "))
    assert everything.count() == 6


def test_combined_is_intersection(spark):
    p = _posts(spark)
    terms = _terms(spark, "hello")
    both = {r.line_id for r in filters.filter_combined(p, terms, ["en"], True).collect()}
    assert both == {1, 2}


def test_documents_and_ids(spark):
    p = posts_of(parse_lines(lines_df(spark, GOLDEN)))
    geo = counts.geo_counts(p)
    parsed = [json.loads(r.document) for r in docs.geo_documents(geo).collect()]
    assert {"location": {"lat": "43.50", "lon": "-80.13"}, "count": 2} in parsed
    all_docs = docs.index_documents(counts.word_counts(p), counts.hashtag_counts(p),
                                    counts.type_counts(p), geo)
    ids = [r.doc_id for r in all_docs.collect()]
    assert len(ids) == len(set(ids))
    again = [r.doc_id for r in docs.index_documents(counts.word_counts(p), counts.hashtag_counts(p),
                                                    counts.type_counts(p), geo).collect()]
    assert sorted(ids) == sorted(again)
    action = json.loads(all_docs.first().action)
    assert action["index"]["_type"] == "_doc"


def test_text_export_round_trip(spark, tmp_path):
    p = posts_of(parse_lines(lines_df(spark, GOLDEN)))
    lines = docs.export_lines(counts.word_counts(p), counts.hashtag_counts(p), counts.type_counts(p),
                              counts.geo_counts(p))
    prefix = str(tmp_path / "out-")
    docs.write_text_export(lines, prefix)
    geo = {r.value for r in spark.read.text(prefix + docs.GEO_FILE).collect()}
    assert "((43.5,-80.125),2)" in geo
    types = {r.value for r in spark.read.text(prefix + docs.TYPE_FILE).collect()}
    assert "(Tweet,1704067260000,3)" in types
    written = spark.read.text(prefix + docs.WORD_FILE).count()
    assert written == lines.filter(F.col("file") == docs.WORD_FILE).count()


def test_reset_tables_leaves_empty_typed_tables(spark, tmp_path):
    from postlytics.sinks.tables import RESULT_TABLES, reset_tables, write_result
    p = posts_of(parse_lines(lines_df(spark, GOLDEN)))
    out = str(tmp_path / "results")
    write_result(counts.word_counts(p), out, "word_counts")
    assert spark.read.parquet(out + "/word_counts").count() > 0
    reset_tables(spark, out)
    for name, schema in RESULT_TABLES.items():
        df = spark.read.parquet(f"{out}/{name}")
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_documents_round_trip_to_counts(spark):
    p = posts_of(parse_lines(lines_df(spark, GOLDEN)))
    words = counts.word_counts(p)
    got = sorted((r.window_start, json.loads(r.document)["word"], json.loads(r.document)["count"])
                 for r in docs.word_documents(words).collect())
    assert got == sorted((r.window_start, r.word, r["count"]) for r in words.collect())
    types = counts.type_counts(p)
    got = sorted(tuple(json.loads(r.document).values()) for r in docs.type_documents(types).collect())
    assert got == sorted((r.tweet_type, r.start_millis, r["count"]) for r in types.collect())
    tags = counts.hashtag_counts(p)
    got = sorted(tuple(json.loads(r.document).items()) for r in docs.hashtag_documents(tags).collect())
    assert got == sorted((("hashtag", r.hashtag), ("count", r["count"])) for r in tags.collect())
