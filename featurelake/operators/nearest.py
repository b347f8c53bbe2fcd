"""Nearest neighbours on the globe, searched in growing rings of spatial cells.

Places are points on the unit sphere and the cells are cubes of space around it, so neither the
poles nor the date line need special care.  A place looks into its own cube and the 26 around
it.  If its neighbours there are nearer than the side of a cube, nothing nearer can lie
outside; if not, it looks again with larger cubes.
"""

from __future__ import annotations

from math import asin, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.sinks.tables import materialize

EARTH_RADIUS_M = 6371008.8
#: The finest cubes have a side of 2**-FINEST earth radii, about 6 mm.
FINEST = 30
#: The first search uses the largest cubes that hold no more places than this, if any do.
FULL = 64
#: Levels from one search to the next: each one uses cubes with four times the side.
GROWTH = 2
#: This many places or fewer that still search are compared with all others at once.
LAST = 64

_PLACE = ["longitude", "latitude"]


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres, rounded to whole ones."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def _cube(level: int) -> list[Column]:
    """Numbers of the cube that a place lies in."""
    return [F.floor((F.col(axis) + 1) * 2.0 ** level).alias(f"c{axis}") for axis in "xyz"]


def _first_level(places: DataFrame) -> int:
    """The level of the largest cubes that are not crowded."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST), F.lit(GROWTH))).alias("level")
    cubes = places.select("x", "y", "z", levels).groupBy(
        "level", *[F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), "level")).alias(axis) for axis in "xyz"]).count()
    fitting = cubes.groupBy("level").agg(F.max("count").alias("most")).where(F.col("most") <= FULL).agg(F.min("level")).first()[0]
    return FINEST if fitting is None else fitting


def _searched(waiting: DataFrame, places: DataFrame, level: int, wanted: int) -> DataFrame:
    """The ``wanted`` nearest names of each waiting place within the cubes around it."""
    around = waiting.select(*[F.col(c).alias(f"from_{c}") for c in _PLACE], *_cube(level))
    for cube in ("cx", "cy", "cz"):
        around = around.withColumn(cube, F.explode(F.sequence(F.col(cube) - 1, F.col(cube) + 1)))
    inside = places.select(*_PLACE, "names", *_cube(level))
    metres = distance_m(F.col("from_longitude"), F.col("from_latitude"), F.col("longitude"), F.col("latitude"))
    found = around.join(inside, [f"c{axis}" for axis in "xyz"]).select("from_longitude", "from_latitude", metres.alias("distance_m"), F.explode("names").alias("name"))
    near = Window.partitionBy("from_longitude", "from_latitude").orderBy("distance_m", "name")
    best = found.withColumn("n", F.row_number().over(near)).where(F.col("n") <= wanted)
    return best.groupBy("from_longitude", "from_latitude").agg(F.array_sort(F.collect_list(F.struct("distance_m", "name"))).alias("near"))


def nearest_neighbours(points: DataFrame, key: str = "chapter_id", k: int = 5) -> DataFrame:
    """``(key, rank, neighbour_id, distance_m)``: the ``k`` nearest other rows of every row of ``points``.

    ``points`` has a unique ``key`` and valid ``longitude`` and ``latitude`` in degrees.  Neighbours rank
    by distance in whole metres, then by key.  Fewer than ``k`` are returned only where there
    are no more rows.

    Rows at one place search once, and each place offers only its ``k + 1`` first keys, as no
    later one can be among anyone's nearest.  A place that still searches with larger cubes has
    fewer than ``k`` neighbours within the smaller ones, so only a few such places fit into any
    cube: even the most crowded cube is compared with few searches.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    first = Window.partitionBy(*_PLACE).orderBy(key)
    places = materialize(
        points.select(*_PLACE, key).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy(*_PLACE).agg(F.collect_list(key).alias("names"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    level, waiting, done = _first_level(places), places, []
    while True:
        side = 2.0 ** -level
        # Rounding may hide up to a metre, so neighbours count as complete a little within the side of a cube.
        complete = 2 * EARTH_RADIUS_M * asin(side / 2) - 1 if side < 2 else pi * EARTH_RADIUS_M + 1
        found = materialize(_searched(waiting, places, level, k + 1).withColumn(
            "complete", (F.size("near") > k) & (F.element_at("near", -1)["distance_m"] <= complete) | F.lit(level <= -1)))
        done.append(found.where("complete"))
        waiting = found.where("NOT complete").select(*[F.col(f"from_{c}").alias(c) for c in _PLACE]).join(places, _PLACE)
        left = found.where("NOT complete").count()
        if not left:
            break
        level = -1 if left <= LAST else max(level - GROWTH, -1)
    near = done[0]
    for more in done[1:]:
        near = near.unionByName(more)
    others = F.slice(F.filter("near", lambda other: other["name"] != F.col(key)), 1, k)
    ranked = points.select(key, F.col("longitude").alias("from_longitude"), F.col("latitude").alias("from_latitude")).join(
        near, ["from_longitude", "from_latitude"]).select(key, F.posexplode(others).alias("n", "other"))
    return ranked.select(key, (F.col("n") + 1).alias("rank"), F.col("other.name").alias("neighbour_id"), F.col("other.distance_m").alias("distance_m"))
