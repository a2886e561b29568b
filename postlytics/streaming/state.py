"""How streaming queries keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS_CONF = "spark.sql.shuffle.partitions"
#: State partitions for each core.
PER_CORE = 2


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started within have at most ``PER_CORE`` state partitions a core, or the session's fewer.

    Every micro-batch opens and commits the store of each partition, with
    or without rows, which takes far longer than a small task.  A restarted
    query keeps the number recorded in its checkpoint.
    """
    chosen = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, min(int(chosen), PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, chosen)
