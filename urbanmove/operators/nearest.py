"""Nearest place on the sphere for each of many points, without comparing all pairs.

Places are filed in a tree of cubes around the globe: each level cuts a cube
into 4096. Every point walks down the tree. At each level, one place of each
cube bounds how far the nearest place can be, and cubes that lie farther away
are left out, so a point keeps only the few cubes that touch its neighbourhood,
however dense or distant the places are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.functions import haversine_km

BITS, LEVELS = 4, 4
"""Cuts of each axis per level, and levels: the smallest cubes have sides of some 200 metres."""
SLACK = 1e-12
"""Room for rounding in squared distances, which are used to leave out cubes, never to choose the place."""


def _axes(latitude: Column, longitude: Column) -> list[Column]:
    phi, lam = F.radians(latitude), F.radians(longitude)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def _cube(level: int) -> Column:
    """Number of the cube that holds (x, y, z)."""
    sides = 1 << (BITS * level)
    number = F.lit(0).cast("long")
    for axis in "xyz":
        number = number * sides + F.least(F.floor((F.col(axis) + 1) / 2 * sides), F.lit(sides - 1))
    return number


def _apart(place: Column) -> Column:
    """Squared distance from the point (px, py, pz) to a place."""
    return sum((F.col(f"p{a}") - place[a]) * (F.col(f"p{a}") - place[a]) for a in "xyz")


def _to_cube(level: int, cube: Column) -> Column:
    """Squared distance from the point (px, py, pz) to the nearest corner, edge or side of a cube."""
    sides = 1 << (BITS * level)
    total = F.lit(0.0)
    for axis, shift in zip("xyz", (2, 1, 0)):
        low = F.shiftright(cube, BITS * level * shift) % sides * (2.0 / sides) - 1
        gap = F.greatest(low - F.col(f"p{axis}"), F.col(f"p{axis}") - low - 2.0 / sides, F.lit(0.0))
        total = total + gap * gap
    return total


def nearest_place(points: DataFrame, places: DataFrame, point: str, place: str) -> DataFrame:
    """The nearest place of each point by great-circle distance, however far.

    Both tables have latitude and longitude in degrees; `point` names a row of
    `points`, and `place` is the column to return. Equally near places go to the
    smaller value. Rows without a position are left out. Returns `point`, `place` and `km`.
    """
    located = lambda df: df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    axes = lambda prefix: dict(zip([f"{prefix}{a}" for a in "xyz"], _axes(F.col("latitude"), F.col("longitude"))))
    # Of places in one spot, only the smallest can be the answer.
    spots = located(places).groupBy("latitude", "longitude").agg(F.min(place).alias("place")).withColumns(axes(""))
    found = located(points).select(F.col(point).alias("point"), "latitude", "longitude").distinct().withColumns(axes("p"))
    position = ["point", "latitude", "longitude", "px", "py", "pz"]

    # The outermost cubes are few (4096 at most), so each point looks at them in place.
    outermost = spots.groupBy(_cube(1).alias("cube")).agg(F.min(F.struct("x", "y", "z")).alias("example")).select("cube", "example.*").collect()
    cubes = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()]) for row in outermost])
    cubes = cubes.cast("array<struct<cube: long, x: double, y: double, z: double>>")
    reach = F.array_min(F.transform(cubes, _apart))
    found = found.withColumn("reach", reach).withColumn("cubes", F.filter(cubes, lambda c: _to_cube(1, c["cube"]) <= F.col("reach") + SLACK))
    found = found.select(*position, F.explode("cubes.cube").alias("cube"))
    for level in range(2, LEVELS + 1):
        cubes = spots.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(F.min(F.struct("x", "y", "z")).alias("example"))
        found = found.join(cubes, "cube").select(*position, F.col("inner").alias("cube"), _apart(F.col("example")).alias("reach"))
        reach = F.min("reach").over(Window.partitionBy("point", "latitude", "longitude"))
        found = found.withColumn("reach", reach).where(_to_cube(level, F.col("cube")) <= F.col("reach") + SLACK).select(*position, "cube")
    last = spots.select(_cube(LEVELS).alias("cube"), "place", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
    km = haversine_km("latitude", "longitude", "place_latitude", "place_longitude")
    best = found.join(last, "cube").groupBy("point").agg(F.min(F.struct(km.alias("km"), "place")).alias("best"))
    return best.select(F.col("point").alias(point), F.col("best.place").alias(place), "best.km")
