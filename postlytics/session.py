"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "postlytics") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time keeps window bounds epoch-aligned in every locale;
    AQE coalesces small shuffle partitions and splits skewed ones at run
    time; checkpoint files go once nothing refers to them; the web UI
    stays off.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach
    (HDFS, object store).  Only a local session without the setting gets
    a private folder of its own; it is recorded as the context's
    checkpoint folder, so that later calls agree.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="postlytics-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return a frame reading it.

    Used instead of ``cache()`` for intermediates that several steps
    reuse: nothing stays pinned in executor memory after the job, and a
    lost executor does not force recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that streams read or write, unless it is there; returns ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored(df, name: str):
    """Write ``df`` as Parquet in the shared folder once and return a frame reading it.

    Columnar and compressed, so a later step reads only the columns it
    needs.  Use it for intermediates that several steps reuse.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
