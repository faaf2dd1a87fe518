"""Distance from every point to its nearest other point, on grids of growing cells.

Points at one location are 0 apart, so only single locations are searched, and
each location is compared once however many points it holds.  A search of
radius r looks into the grid cells of side 2r that its box touches.  It is
over when something lies within r; the others go on with four times the
radius.  The first radius is chosen from the data so that all searches
together compare a bounded number of locations per location.  Those that go on
have nothing within the last radius, so only a few of them fit into one cell,
and a crowded cell is compared with those few only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa import storage

# Locations that a location may share its cell with, on average, in the first search.
SHARED_CELL = 32

GROWTH = 4
LEVELS_AT_ONCE = 8


def _cell(x: str, low: float, side: Column | float) -> Column:
    return F.floor((F.col(x) - F.lit(low)) / side)


def _first_radius(places: DataFrame, n: int, axes: list[str], low: list[float], width: float) -> float:
    """The largest radius, ``width`` over a power of GROWTH, whose cells are not too crowded."""
    radius = width
    while True:
        sides = F.array(*[F.lit(2 * radius / GROWTH**i) for i in range(LEVELS_AT_ONCE)])
        cells = places.select(*axes, F.posexplode(sides).alias("level", "side")).groupBy(
            "level", *[_cell(x, a, F.col("side")).alias(x) for x, a in zip(axes, low)]).count()
        pairs = dict(map(tuple, cells.groupBy("level").agg(F.sum(F.col("count").cast("double") ** 2)).collect()))
        for level in range(LEVELS_AT_ONCE):
            if pairs[level] <= SHARED_CELL * n:
                return radius / GROWTH**level
        radius /= GROWTH**LEVELS_AT_ONCE


def nearest_other_point(points: DataFrame, dim: int = 2) -> DataFrame:
    """``(point_id, distance)``: how far the nearest point with another id lies, one row per point.

    The distance is exact, 0.0 where another point has equal coordinates, and
    null where there is no other point.  Ids are unique.  The number of cells
    to look into doubles with each dimension, so this is for points of a few.
    """
    axes = [f"x{i}" for i in range(dim)]
    flat = points.select("point_id", *[(F.col("v")[i] + F.lit(0.0)).alias(x) for i, x in enumerate(axes)])
    places = storage.checkpoint(flat.groupBy(*axes).agg(F.min("point_id").alias("place"), F.count("*").alias("held")))
    ends = places.agg(F.count("*"), *[f(x) for f in (F.min, F.max) for x in axes]).first()
    n, low, high = ends[0], ends[1:dim + 1], ends[dim + 1:]
    if n < 2:
        # No point, or all of them at one location.
        alone = places.agg(F.coalesce(F.max("held"), F.lit(0)) == 1).first()[0]
        return flat.select("point_id", F.lit(None if alone else 0.0).cast("double").alias("distance"))
    width = max(b - a for a, b in zip(low, high))
    radius = _first_radius(places, n, axes, low, width)
    open_places, found = places.where(F.col("held") == 1).select("place", *axes), []
    while True:
        side = 2 * radius
        # The box from x - radius to x + radius touches two cells along each axis.
        asking = open_places.select(F.col("place").alias("asks"), *[F.col(x).alias(f"q{x}") for x in axes])
        for x, a in zip(axes, low):
            first = F.floor((F.col(f"q{x}") - F.lit(radius + a)) / side)
            asking = asking.withColumn(f"c{x}", F.explode(F.array(first, first + 1)))
        others = places.select("place", *axes, *[_cell(x, a, side).alias(f"c{x}") for x, a in zip(axes, low)])
        apart = reduce(lambda a, b: a + b, [(F.col(x) - F.col(f"q{x}")) * (F.col(x) - F.col(f"q{x}")) for x in axes])
        near = storage.checkpoint(asking.join(others, [f"c{x}" for x in axes]).where("place != asks").groupBy("asks").agg(
            F.sqrt(F.min(apart)).alias("distance")))
        # Beyond the width of the set the cells hold everything.
        done = near if radius > width * dim else near.where(F.col("distance") <= radius)
        found.append(done)
        if radius > width * dim:
            break
        open_places = storage.checkpoint(open_places.join(done, open_places["place"] == done["asks"], "left_anti"))
        if open_places.isEmpty():
            break
        radius *= GROWTH
    single = reduce(DataFrame.unionByName, found)
    return flat.join(single, F.col("point_id") == F.col("asks"), "left").select(
        "point_id", F.coalesce("distance", F.lit(0.0)).alias("distance"))
