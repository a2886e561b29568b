"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from postlytics.plans import batch, reference_sql


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir, name):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(reference_sql.statement(name))
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    df = getattr(batch, name)(spark, data_dir)
    cols, expected = _duck(data_dir, name)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == list(cols)
    assert Counter(got) == Counter(expected)
