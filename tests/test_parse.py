import re

from pyspark.sql import functions as F

from conftest import lines_df
from golden import GOLDEN
from postlytics.operators.parse import ingest, parse_lines, quarantine


def test_valid_and_rejected_lines_partition_the_input(spark):
    lines = lines_df(spark, GOLDEN)
    posts, bad = ingest(lines), quarantine(lines)
    assert posts.count() + bad.count() == len(GOLDEN)
    assert sorted(r.line_id for r in posts.collect()) == [1, 2, 3, 4, 5, 6]
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {7: "other_notice", 8: "not_json"}


def test_post_fields(spark):
    rows = {r.id: r for r in ingest(lines_df(spark, GOLDEN)).collect()}
    assert rows[1].hashtags == ["AI", "ai", ""]
    assert rows[1].favorite_count == 7 and rows[1].is_retweet is False
    assert (rows[1].location.lat, rows[1].location.lon) == (43.5, -80.125)
    assert rows[2].hashtags is None and rows[2].is_retweet is True
    assert (rows[2].location.lat, rows[2].location.lon) == (43.5, -80.125)
    assert rows[2].retweeted_id == 1 and rows[2].retweeted_user_id == 10
    assert rows[2].retweeted_favorite_count == 9
    assert rows[3].is_retweet is True and rows[3].retweeted_id is None
    assert (rows[3].location.lat, rows[3].location.lon) == (48.75, 2.25)
    assert (rows[4].location.lat, rows[4].location.lon) == (26.0, 13.5)
    assert (rows[5].location.lat, rows[5].location.lon) == (0.0, 0.0)
    assert rows[5].favorite_count == 0
    assert 9007199254740993 in rows and rows[9007199254740993].location is None


def test_reject_reasons(spark):
    # Made-up broken lines, one per failure cause.
    cases = {
        "": "blank_line",
        "  \r": "blank_line",
        "<html>503</html>": "not_json",
        "[1, 2]": "not_object",
        '{"delete":{"status":{"id":5}}}': "delete_notice",
        '{"limit":{"track":3}}': "limit_notice",
        '{"id":1,"text":"a","user":{"id":2}}': "missing_created_at",
        '{"created_at":"2024-01-01T00:00:00Z","id":1,"text":"a","user":{"id":2}}': "bad_created_at",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":"n/a","text":"a","user":{"id":2}}': "bad_id",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":null,"user":{"id":2}}': "missing_text",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":5,"user":{"id":2}}': "bad_text",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":"a"}': "missing_user_id",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1.5,"text":"a","user":{"id":2}}': "bad_id",
        '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":99999999999999999999,"text":"a","user":{"id":2}}': "bad_id",
    }
    lines = list(cases)
    got = {r.line: r.reason for r in quarantine(lines_df(spark, lines)).collect()}
    assert got == cases


def test_point_rules(spark):
    base = '{"created_at":"Mon Jan 01 00:00:00 +0000 2024","id":1,"text":"a","user":{"id":2},%s}'
    lines = [
        base % '"coordinates":{"coordinates":["1","2"]},"place":{"bounding_box":{"coordinates":[[[0,0]]]}}',
        base % '"coordinates":{"coordinates":[-0.0, 0.0]}',
        base % '"coordinates":{"coordinates":[1, 2, 3]}',
    ]
    rows = sorted(ingest(lines_df(spark, lines)).collect(), key=lambda r: r.line_id)
    assert rows[0].location is None
    assert str(rows[1].location.lon) == "0.0"
    assert (rows[2].location.lat, rows[2].location.lon) == (2.0, 1.0)


def test_parse_runs_json_once(spark):
    plan = parse_lines(lines_df(spark, GOLDEN)).filter(F.col("reason").isNull())._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_a_line_is_one_json_object_and_nothing_else(spark):
    """Made-up lines: text after the object is an error, a key that occurs twice is not."""
    post = '{"created_at":"Mon May 04 06:00:00 +0000 2026","id":1,"text":"}] x","user":{"id":2}}'
    broken = [post + tail for tail in (" garbage", post, "}", "] x", "," + post, "],1")]
    lines = lines_df(spark, [post, post + "  ", post.replace('"id":1', '"id":9,"id":1', 1), *broken, post.replace('"id":1', '"id":"12\\n"', 1)])
    assert sorted((r.line_id, r.id) for r in ingest(lines).collect()) == [(1, 1), (2, 1), (3, 1)]
    assert {r.line_id: r.reason for r in quarantine(lines).collect()} == {**{i: "not_json" for i in range(4, 10)}, 10: "bad_id"}


def test_jobs_parse_the_feed_once(spark, small_dir):
    from postlytics.plans import batch
    for job in (batch.index_write, batch.text_export, batch.late_arrivals):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "parse_json" not in plan.lower() and "parsejson" not in plan.lower(), job.__name__


def test_a_line_is_read_in_one_go(spark):
    plan = ingest(lines_df(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    lookups = re.findall(r"variant_get\(_v#\d+, (\$[^,]*),", plan)
    assert "$" in lookups and len(lookups) == len(set(lookups))


def test_reposts_and_places_of_any_json_type_count_as_present(spark):
    # Made-up lines: the keys hold a null, a number or an object.
    post = '{"created_at":"Mon May 04 06:28:16 +0000 2026","id":1,"text":"t","user":{"id":2},"retweeted_status":%s,"place":%s}'
    lines = [post % (value, value) for value in ("null", "5", '{"id":"7"}')]
    got = parse_lines(lines_df(spark, lines), extras=True).orderBy("line_id").collect()
    assert [(r.reason, r.is_retweet, r.retweeted_id, r.has_place, r.place_id) for r in got] == [
        (None, True, None, False, None), (None, True, None, True, None), (None, True, 7, True, "7")]
