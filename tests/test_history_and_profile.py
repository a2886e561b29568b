"""The merged history and the field profile, beyond what their reference SQL and a plain walk show."""

import json
from collections import Counter, defaultdict

import pytest
from postlytics.plans import batch
from postlytics.sources.tables import read_feed_lines


def test_loading_the_same_feed_again_changes_nothing(spark, small_dir, tmp_path):
    first = batch.load_history(spark, small_dir, str(tmp_path))
    second = batch.load_history(spark, small_dir, str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["version-00000001", "version-00000002"]
    assert first.count() == first.select("id").distinct().count() and first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def walk(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    if path:
        yield path, kinds[type(value)]
    for key, inner in value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []:
        yield from walk(inner, path + key if key == "[]" and isinstance(value, list) else f"{path}.{key}" if path else key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_a_walk_through_every_line(spark, data_root, folder):
    lines, values, times = Counter(), Counter(), defaultdict(list)
    for r in read_feed_lines(spark, f"{data_root}/{folder}").collect():
        try:
            value = json.loads(r.line or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            found = Counter(walk(value))
            values.update(found)
            lines.update(found.keys())
            for field in found:
                times[field].append(r.arrived_at)
    got = {(r.path, r.type): (r.lines, r["values"], r.first_seen, r.last_seen) for r in batch.field_profile(spark, f"{data_root}/{folder}").collect()}
    assert got == {field: (lines[field], values[field], min(times[field]), max(times[field])) for field in lines}
