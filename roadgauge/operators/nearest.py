"""The nearest other point on a sphere, without comparing every point with every other.

Space is cut into cubes, and each point looks into its own cube and those
around it. Whoever finds a neighbour no further away than a cube's edge is
done; the others go on with cubes four times as large. They are few wherever
they are: points that found nobody lie apart from each other, so a cube holds
a bounded number of them, and a round compares each point with few others.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.sources.tables import checkpointed

EARTH_KM = 6371.0
#: The first cubes' edge; only points in different places this close are ever compared in number.
_FIRST_EDGE_KM = 0.1
_GROWTH = 4


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over the ground between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def nearest_others(points: DataFrame, name: str) -> DataFrame:
    """For each point (``name``, latitude, longitude) the nearest other one.

    Returns ``name``, other and distance_km; the smallest name wins a tie.
    Names are unique. Points with a null or impossible latitude or longitude
    take no part. A point that is alone gives no row.
    """
    valid = points.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    # Points at one place are told apart by name alone, however many they are.
    spot = ("latitude", "longitude")
    spots = checkpointed(valid.groupBy(*spot).agg(F.min(name).alias("first"), F.count(F.lit(1)).alias("n")))
    second = valid.join(spots.where("n > 1"), list(spot)).where(F.col(name) != F.col("first"))
    shared = second.select(name, F.col("first").alias("other"), F.lit(0.0).alias("distance_km")).unionByName(
        second.groupBy("first").agg(F.min(name).alias("other")).select(F.col("first").alias(name), "other", F.lit(0.0).alias("distance_km")))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = spots.select("first", "n", *spot, *[(c * EARTH_KM).alias(a) for a, c in
                                                 (("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))])
    open_, found, edge = placed.where("n = 1"), shared, _FIRST_EDGE_KM
    while edge < 2 * _GROWTH * EARTH_KM and not open_.isEmpty():
        cell = [F.floor(F.col(a) / edge) for a in "xyz"]
        around = F.array(*[F.struct(*[c + d for c, d in zip(cell, step, strict=True)]) for step in product((-1, 0, 1), repeat=3)])
        asking = open_.select("first", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.inline(around).alias("i", "j", "k"))
        there = placed.select(F.col("first").alias("other"), *spot, *[c.alias(a) for a, c in zip("ijk", cell, strict=True)])
        far = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
        best = asking.join(there, ["i", "j", "k"]).where("first != other").groupBy("first").agg(
            F.min(F.struct(far.alias("distance_km"), "other")).alias("b"))
        # A cube's edge is a straight line; the way over the ground is never shorter.
        near = checkpointed(best.where(F.col("b.distance_km") <= edge).select(F.col("first").alias(name), "b.other", "b.distance_km"))
        found = found.unionByName(near)
        open_ = checkpointed(open_.join(near, open_["first"] == near[name], "left_anti"))
        edge *= _GROWTH
    return found
