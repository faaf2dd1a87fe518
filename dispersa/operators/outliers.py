"""k centers that leave a given number of stray points uncovered.

For a guessed radius r, k times the disk of radius r that covers the most
uncovered points is taken, and everything within 3r of its middle counts as
covered.  If the best k disks can leave only the allowed strays, so does this
choice (Charikar, Khuller, Mount and Narasimhan).  The smallest guess that
works, found within 14%, gives centers within 4 times the best radius.

The points are first weighed on a grid whose cells are a small part of r wide,
so a square of twice r holds a bounded number of cells, and one task compares
it with its surroundings however many points lie there.  Only squares that may
hold the heaviest disk are compared.  Several guesses are tried in the same jobs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.operators import kernels
from dispersa.operators.positions import with_positions

# Width of a grid cell, corner to corner, as a part of the guessed radius.
PRECISION = 0.1
STEP = 1.14
GUESSES_AT_ONCE = 5
LEVELS_AT_ONCE = 6

# With p = PRECISION a center is within (1 + 2p) r of what its disk weighs, (3 + 4p) r of what
# it covers on the grid, and so (3 + 5p) r * STEP < 4 r of the points themselves.
WEIGHED = 1 + 2 * PRECISION
COVERED = 3 + 4 * PRECISION


def _sq(axes: list[str], at: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(x) - F.lit(c)) * (F.col(x) - F.lit(c)) for x, c in zip(axes, at)])


def _greedy_disks(places: DataFrame, axes: list[str], k: int, allowed: int, guesses: list[float]) -> dict[float, list[int]]:
    """The centers for every guessed radius that leaves at most ``allowed`` points uncovered."""
    radius = F.element_at(F.array(*map(F.lit, guesses)), F.col("guess") + 1)
    side = radius * (PRECISION / math.sqrt(len(axes)))
    placed = places.withColumn("guess", F.explode(F.sequence(F.lit(0), F.lit(len(guesses) - 1)))) \
        .groupBy("guess", *[F.floor(F.col(x) / side).alias(f"c{x}") for x in axes]) \
        .agg(F.min_by(F.struct("place", *axes), "place").alias("p"), F.sum("held").alias("weight"))
    cells = storage.checkpoint(placed.select("guess", "p.*", "weight"))
    # Each cell goes to its own square of side 2r and to those within reach of a disk.
    tiled = cells.withColumn("r", radius).withColumn("own", F.array(*[F.floor(F.col(x) / (2 * F.col("r"))) for x in axes]))
    for i, x in enumerate(axes):
        ends = [F.floor((F.col(x) + s * WEIGHED * F.col("r")) / (2 * F.col("r"))) for s in (-1.0, 1.0)]
        tiled = tiled.withColumn(f"t{i}", F.explode(F.sequence(*ends)))
    tile = F.array(*[F.col(f"t{i}") for i in range(len(axes))])
    tiled = tiled.select("guess", tile.alias("tile"), (tile == F.col("own")).alias("inside"), "place", *axes, "weight",
                         (F.col("r") * WEIGHED).alias("reach"))
    # Held by square, so that no round has to move the cells.
    tiled = tiled.repartition("guess", "tile").persist(StorageLevel.MEMORY_AND_DISK)
    chosen: dict[int, list] = {g: [] for g in range(len(guesses))}

    def is_open() -> Column:
        covered = [(F.col("guess") == g) & (_sq(axes, [c[x] for x in axes]) <= (COVERED * guesses[g]) ** 2)
                   for g, cs in chosen.items() for c in cs]
        return ~reduce(lambda a, b: a | b, covered, F.lit(False))

    schema = "guess int, place long, " + ", ".join(f"{x} double" for x in axes) + ", total long"
    # So many disks cover a square, so the heaviest one weighs at least this part of what the square holds.
    disks = math.ceil(2 * math.sqrt(len(axes)) / WEIGHED) ** len(axes)
    for _ in range(k):
        now = tiled.withColumn("open", is_open())
        weight = F.when(F.col("open"), F.col("weight")).otherwise(0)
        held = now.groupBy("guess", "tile").agg(F.sum(F.when(F.col("inside"), weight).otherwise(0)).alias("held"))
        heaviest = dict(map(tuple, held.groupBy("guess").agg(F.max("held")).collect()))
        least = F.element_at(F.array(*[F.lit(heaviest[g] / disks) for g in range(len(guesses))]), F.col("guess") + 1)
        heavy = now.withColumn("around", F.sum(weight).over(Window.partitionBy("guess", "tile"))).where(F.col("around") >= least)
        best = heavy.groupBy("guess", "tile").applyInArrow(kernels.heaviest_disk(axes), schema)
        for row in best.groupBy("guess").agg(F.max_by(F.struct("place", *axes), F.struct("total", -F.col("place"))).alias("c")).collect():
            chosen[row["guess"]].append(row["c"])
    left = dict(map(tuple, cells.where(is_open()).groupBy("guess").agg(F.sum("weight")).collect()))
    tiled.unpersist()
    return {r: [c["place"] for c in chosen[g]] for g, r in enumerate(guesses) if left.get(g, 0) <= allowed}


def _bounds(places: DataFrame, axes: list[str], n: int, k: int, allowed: int, width: float) -> tuple[float, float]:
    """``(fails, works)``: no k disks of the first radius leave so few points uncovered, some of the second do.

    A disk of radius r lies in two by two squares of side 2r, and a square of
    side 2r in a disk of r * 2 * sqrt(2) around any of its points (in the plane).
    """
    works = width * math.sqrt(len(axes))
    while True:
        radii = [width / 2**i for i in range(1, LEVELS_AT_ONCE + 1)]
        squares = places.select("held", *axes, F.posexplode(F.array(*map(F.lit, radii))).alias("level", "r")).groupBy(
            "level", *[F.floor(F.col(x) / (2 * F.col("r"))).alias(x) for x in axes]).agg(F.sum("held").alias("held"))
        squares = squares.withColumn("block", F.lit(False))
        blocks = squares.withColumn("block", F.lit(True))
        for x in axes:
            blocks = blocks.withColumn(x, F.explode(F.array(F.col(x), F.col(x) - 1)))
        blocks = blocks.groupBy("level", *axes, "block").agg(F.sum("held").alias("held"))
        rank = F.row_number().over(Window.partitionBy("level", "block").orderBy(F.desc("held")))
        top = squares.unionByName(blocks).withColumn("rank", rank).where(F.col("rank") <= k)
        held = {(r["level"], r["block"]): r["held"] for r in top.groupBy("level", "block").agg(F.sum("held").alias("held")).collect()}
        for level, r in enumerate(radii):
            if held[level, True] < n - allowed:
                return r, works
            if held[level, False] >= n - allowed:
                works = min(works, 2 * r * math.sqrt(len(axes)))
        width = radii[-1]


def _centers(places: DataFrame, axes: list[str], n: int, k: int, allowed: int) -> list[int]:
    heaviest = places.orderBy(F.desc("held"), "place").limit(k).collect()
    if sum(r["held"] for r in heaviest) >= n - allowed:
        return [r["place"] for r in heaviest]
    ends = places.agg(*[F.max(x) - F.min(x) for x in axes]).first()
    fails, works = _bounds(places, axes, n, k, allowed, max(ends))
    centers: list[int] = []
    # Guesses lie ever closer between the two ends; the upper end is tried once, for its centers.
    while not centers or works > fails * STEP * (1 + 1e-9):
        step = max((works / fails) ** (1 / (GUESSES_AT_ONCE + 1)), STEP)
        guesses = [works / step**i for i in range(bool(centers), GUESSES_AT_ONCE + 1)]
        guesses = [r for i, r in enumerate(guesses) if r > fails * (1 + 1e-9) or not (centers or i)]
        works, lower, centers = _narrowed(_greedy_disks(places, axes, k, allowed, guesses), guesses, works, centers)
        fails = lower or fails
    return centers


def _narrowed(found: dict, guesses: list[float], works: float, centers: list[int]) -> tuple[float, float | None, list[int]]:
    """The last of the falling guesses that works, the next one, which fails, and the centers."""
    for r in guesses:
        if r not in found:
            return works, r, centers
        works, centers = r, found[r]
    return works, None, centers


def k_center_with_outliers(points: DataFrame, k: int = 5, outliers: int | None = None, dim: int = 2) -> DataFrame:
    """``(point_id, radius, n_outliers)``: min(k, n) centers that all but ``outliers`` points lie close to.

    By default a hundredth of the points may stay uncovered.  ``radius`` is the
    smallest that leaves no more than that, at most 4 times the best possible,
    and ``n_outliers`` counts the points beyond it; both are the same on every
    row.  Points at one location count one by one.  No points give no rows.
    The grid grows with every dimension, so this is for points of a few.
    """
    if k < 1 or (outliers or 0) < 0:
        raise ValueError("k must be at least 1 and outliers at least 0")
    axes = [f"x{i}" for i in range(dim)]
    flat = points.select("point_id", *[(F.col("v")[i] + F.lit(0.0)).alias(x) for i, x in enumerate(axes)])
    flat = flat.persist(StorageLevel.MEMORY_AND_DISK)
    places = storage.checkpoint(flat.groupBy(*axes).agg(F.min("point_id").alias("place"), F.count("*").alias("held")))
    n = places.agg(F.sum("held")).first()[0] or 0
    allowed = n // 100 if outliers is None else outliers
    ids = _centers(places, axes, n, k, allowed) if n else []
    # A greedy choice may name a point twice or need fewer than k.
    ids = list(dict.fromkeys(ids))
    ids += [r[0] for r in flat.where(~F.col("point_id").isin(ids)).select("point_id").orderBy("point_id").limit(k - len(ids)).collect()]
    at = flat.where(F.col("point_id").isin(ids)).collect()
    if not at:
        flat.unpersist()
        return points.sparkSession.createDataFrame([], "point_id long, radius double, n_outliers long")
    away = _sq(axes, [at[0][x] for x in axes])
    for c in at[1:]:
        away = F.least(away, _sq(axes, [c[x] for x in axes]))
    ranked = with_positions(flat.select(F.sqrt(away).alias("away")), ["away"])
    radius = ranked.where(F.col("position") == n - allowed - 1).first()["away"] if allowed < n else 0.0
    beyond = ranked.where(F.col("away") > radius).count()
    flat.unpersist()
    return points.sparkSession.createDataFrame([(i, radius, beyond) for i in sorted(ids)],
                                               "point_id long, radius double, n_outliers long")
