"""Streaming ingest: landing files to a posts-and-rejects table, exactly once.

The landing area holds Parquet files with the feed_lines columns, one
file per arrival period; the file source picks them up in modification
order, ``files_per_trigger`` per micro-batch.  The ingest query parses
every line once and appends valid posts and rejected lines to one table
through Spark's file sink, whose commit log plus the query checkpoint
make replays after a crash neither lose nor repeat rows.  The table is
partitioned by status and creation date, so the posts view and the
quarantine view are partition-pruned reads of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.windows import utc_date
from postlytics.operators.parse import parse_lines
from postlytics.schema import FEED_LINES, POST_COLUMNS
from postlytics.session import ensure_folder

# Raw geometry kept beside each post so that streams can apply the region filter.
GEOMETRY_COLUMNS = ("point_lat", "point_lon", "ring_vertices", "ring_min_lat", "ring_max_lat",
                    "ring_min_lon", "ring_max_lon")

STATUS_POST = "post"
STATUS_REJECTED = "rejected"


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing area as a stream of feed lines, with a declared schema."""
    return (spark.readStream.schema(FEED_LINES)
            .option("maxFilesPerTrigger", int(files_per_trigger))
            .parquet(landing_dir))


def ingested(lines: DataFrame) -> DataFrame:
    """Parsed lines with a status, ready for the ingest table."""
    p = parse_lines(lines, extras=True)
    status = F.when(F.col("reason").isNull(), F.lit(STATUS_POST)).otherwise(F.lit(STATUS_REJECTED))
    return p.select(
        *POST_COLUMNS, *GEOMETRY_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        status.alias("status"),
        F.coalesce(utc_date(F.col("created_at")), utc_date(F.col("arrived_at"))).alias("created_date"))


def start_ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str = "10 seconds"):
    """Start the ingest query: append every parsed line to ``table_dir``."""
    writer = (ingested(lines).writeStream.format("parquet")
              .option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy("status", "created_date")
              .outputMode("append"))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": interval})).start()


def read_ingested_posts(spark: SparkSession, table_dir: str, with_geometry: bool = False) -> DataFrame:
    """The posts table: the committed valid rows of the ingest table."""
    df = spark.read.parquet(table_dir)
    extra = GEOMETRY_COLUMNS if with_geometry else ()
    return df.filter(F.col("status") == STATUS_POST).select(*POST_COLUMNS, *extra)


def read_ingested_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every ingested line (posts and rejects) with its arrival, creation time and reason."""
    return spark.read.parquet(table_dir).select("line_id", "arrived_at", "created_at", "reason")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    df = spark.read.parquet(table_dir)
    return df.filter(F.col("status") == STATUS_REJECTED).select("line_id", "arrived_at", "line", "reason")


def posts_stream(spark: SparkSession, table_dir: str, with_geometry: bool = False) -> DataFrame:
    """The posts table as a stream; only files committed by the ingest query are read.

    The stream may start before the first line is ingested.
    """
    schema = ingested(spark.createDataFrame([], FEED_LINES)).schema
    df = spark.readStream.schema(schema).parquet(ensure_folder(spark, table_dir))
    extra = GEOMETRY_COLUMNS if with_geometry else ()
    return df.filter(F.col("status") == STATUS_POST).select(*POST_COLUMNS, *extra)
