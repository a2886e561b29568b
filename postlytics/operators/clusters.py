"""Location hot spots: dense grid cells joined with their dense neighbours.

Located posts are counted per grid cell; cells with at least
``min_posts`` posts are dense, and dense cells that touch (including
diagonally) form one hot spot.  The number of cells is bounded by the
grid itself, not by the data, so the component search runs on a small,
fixed-size graph whatever the input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.graph import connected_components
from postlytics.session import materialize

_OFFSET = 1_000_000


def _cell_id(lat_cell, lon_cell):
    return (lat_cell.cast("long") + _OFFSET) * (2 * _OFFSET) + (lon_cell.cast("long") + _OFFSET)


def location_clusters(posts: DataFrame, cell: float = 0.5, min_posts: int = 3) -> DataFrame:
    """(cluster_id, cells, posts, center_lat, center_lon, min/max lat/lon) per hot spot."""
    located = posts.filter(F.col("location").isNotNull()).select(
        F.col("location.lat").cast("double").alias("lat"), F.col("location.lon").cast("double").alias("lon"))
    cells = located.select(
        F.floor(F.col("lat") / cell).alias("cy"), F.floor(F.col("lon") / cell).alias("cx"), "lat", "lon") \
        .groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("posts"), F.sum("lat").alias("slat"),
                                 F.sum("lon").alias("slon"), F.min("lat").alias("min_lat"),
                                 F.max("lat").alias("max_lat"), F.min("lon").alias("min_lon"),
                                 F.max("lon").alias("max_lon"))
    # Bounded by the grid, not the data; checkpointed because three steps reuse it.
    dense = materialize(cells.filter(F.col("posts") >= int(min_posts)).withColumn(
        "cid", _cell_id(F.col("cy"), F.col("cx"))))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    near = dense.select("cid", F.explode(offsets).alias("o"), "cy", "cx").select(
        "cid", _cell_id(F.col("cy") + F.col("o.dy"), F.col("cx") + F.col("o.dx")).alias("nid"))
    edges = near.join(dense.select(F.col("cid").alias("nid")), "nid").select(
        F.col("cid").alias("src"), F.col("nid").alias("dst"))
    comp = connected_components(edges, nodes=dense.select(F.col("cid").alias("node")))
    joined = dense.join(comp, dense["cid"] == comp["node"])
    return joined.groupBy(F.col("component").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("posts").alias("posts"),
        (F.sum("slat") / F.sum("posts")).alias("center_lat"), (F.sum("slon") / F.sum("posts")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"))
