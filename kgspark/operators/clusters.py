"""Density clusters of points: places where many points lie close together, of any shape.

A core point has at least ``min_points`` points within a radius, itself included. Core points
within the radius of each other belong to one cluster, and so do chains of them. Comparing all
neighbours would take the square of a crowd's size, so points are first put into cells:

* a cell no wider than the radius with ``min_points`` points holds core points only; neighbours
  are counted just for the few points of emptier cells;
* core points of a small cell always belong together, so one of them stands for the cell when
  cells are linked. Only where this leaves open whether two clusters touch are points compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import cut_lineage, store_round
from ..functions.geo import EARTH_RADIUS_M, haversine_m
from ..llm.components import connected_components
from .spatial import radius_join


def _cell(metres: float):
    """The cell of the point ``lat``, ``lon``, in which no two points are over ``metres`` apart."""
    side = math.degrees(metres / math.sqrt(2) / EARTH_RADIUS_M) * (1 - 1e-6)
    band = F.floor((F.col("lat") + 90.0) / side)
    low = band * side - 90.0
    nearest_equator = F.when((low < 0) & (low + side > 0), 0.0).otherwise(F.least(F.abs(low), F.abs(low + side)))
    cells = F.greatest(F.ceil(F.cos(F.radians(nearest_equator)) * 360.0 / side), F.lit(1))
    return F.struct(band.alias("band"), F.floor(F.pmod(F.col("lon") + 180.0, F.lit(360.0)) / 360.0 * cells).alias("cell"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node is linked with, directly or through others.
    ``links`` (a, b) are read in both directions."""
    found = connected_components(links)
    return store_round(nodes.select("node").join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("root")))


def _core_points(points: DataFrame, metres: float, min_points: int) -> DataFrame:
    """``points`` with ``core``: whether ``min_points`` points lie within ``metres``."""
    placed = points.withColumn("cell", _cell(metres))
    crowded = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select(
        "cell", F.lit(True).alias("crowded"))
    known = cut_lineage(placed.join(crowded, "cell", "left").drop("cell"))
    sparse = known.where("crowded IS NULL").select(F.col("id").alias("i"), F.col("lat").alias("i_lat"), F.col("lon").alias("i_lon"))
    counted = radius_join(sparse, points, metres, "i_lat", "i_lon").groupBy(F.col("i").alias("id")).agg(
        F.count(F.lit(1)).alias("n"))
    return known.join(counted, "id", "left").select(
        "id", "lat", "lon", F.coalesce("crowded", F.col("n") >= min_points, F.lit(False)).alias("core"))


def density_clusters(points: DataFrame, metres: float, min_points: int) -> DataFrame:
    """(id, lat, lon, core, cluster) for ``points`` (id, lat, lon) with distinct ids.

    A cluster is named after the smallest id of its core points. A point that is no core point
    has a row for every cluster with a core point within ``metres``, and none without any.
    """
    known = cut_lineage(_core_points(points, metres, min_points))
    core = known.where("core").withColumn("cell", _cell(metres / 4))
    cells = core.groupBy("cell").agg(F.min(F.struct("id", "lat", "lon")).alias("first")).select("cell", "first.*")
    core = cut_lineage(core.join(cells.select("cell", F.col("id").alias("node")), "cell").select("node", "id", "lat", "lon"))
    nodes = core.where("node = id").select("node", "lat", "lon")
    other = nodes.select(F.col("node").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    # Points of two cells can be half a radius closer than the points that stand for the cells.
    pairs = cut_lineage(radius_join(nodes, other, 1.5 * metres, right_lat="b_lat", right_lon="b_lon").where(
        "node < b").select(F.col("node").alias("a"), "b", "distance_m"))
    roots = connected(nodes, pairs.where(F.col("distance_m") <= metres))
    a_root = roots.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
    b_root = roots.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
    places = core.select("node", "lat", "lon").distinct()
    touching = cut_lineage(
        pairs.where(F.col("distance_m") > metres).join(a_root, "a").join(b_root, "b").where("a_root <> b_root")
        .join(places.select(F.col("node").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")), "a")
        .join(places.select(F.col("node").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon")), "b")
        .where(haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= metres)
        .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    if not touching.isEmpty():
        joined = connected(roots.select(F.col("root").alias("node")).distinct(), touching)
        roots = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "root").select(
            "node", F.col("top").alias("root"))
    clustered = cut_lineage(core.join(roots, "node").select("id", "lat", "lon", F.lit(True).alias("core"), F.col("root").alias("cluster")))
    edge = radius_join(known.where("NOT core"), clustered.select("cluster", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")),
                       metres, right_lat="c_lat", right_lon="c_lon")
    return clustered.unionByName(edge.select("id", "lat", "lon", "core", "cluster").distinct())
