import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postlytics-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlytics-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def lines_df(spark, lines, start_id=1, arrived="2024-01-01 00:00:05"):
    """A feed_lines frame from raw strings (line_id counts up from start_id)."""
    import datetime as dt
    base = dt.datetime.fromisoformat(arrived)
    rows = [(start_id + i, base + dt.timedelta(seconds=i), "landing/test.jsonl", s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, arrived_at timestamp, landing_file string, line string")
