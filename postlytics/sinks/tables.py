"""The four result tables: writing them and resetting them to empty, typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlytics.schema import GEO_COUNTS, HASHTAG_COUNTS, TYPE_COUNTS, WORD_COUNTS
from postlytics.session import ensure_folder

RESULT_TABLES = {
    "word_counts": WORD_COUNTS,
    "hashtag_counts": HASHTAG_COUNTS,
    "type_counts": TYPE_COUNTS,
    "geo_counts": GEO_COUNTS,
}


def write_result(df: DataFrame, out_dir: str, name: str) -> None:
    """Overwrite one result table with rows of its declared schema."""
    schema = RESULT_TABLES[name]
    df.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(os.path.join(out_dir, name))


def reset_tables(spark: SparkSession, out_dir: str) -> None:
    """Replace the four result tables with empty tables of their fixed types.

    Live counts that wrote into these tables need fresh checkpoints after
    a reset, or their state would resume counting where it stopped.
    """
    for name, schema in RESULT_TABLES.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(out_dir, name))


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[str, bool]]:
    """(folder, complete) of all versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(ensure_folder(spark, table_dir)).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().toString() for status in files.listStatus(path(table_dir))]
    return [(name, files.exists(path(name, "_SUCCESS"))) for name in sorted(names) if "/version-" in name]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the newest complete version, or None."""
    return next((name for name, complete in reversed(_versions(spark, table_dir)) if complete), None)


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write the next version of a table beside the ones before it; returns its folder.

    Readers go on with the old version until the new one is complete, so a
    job may replace the table that it reads.
    """
    older = _versions(df.sparkSession, table_dir)
    number = int(older[-1][0].rsplit("-", 1)[1]) + 1 if older else 1
    path = os.path.join(table_dir, f"version-{number:08d}")
    df.write.parquet(path)
    return path
