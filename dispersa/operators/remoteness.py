"""Mean distance from every point to all others, with a guaranteed error.

The points are weighed on grids that get finer level by level.  Seen from a
cell, another cell acts like its mean point: for all points p of the one cell,
the distances to the points of the other add up to a linear function of p or
more, up to a bound from the sizes of the cells and their distance.  The middle
of the two is taken.  A pair of
cells with a small enough error is settled for all its points at once, the
others are compared again on the next grid.

What counts is the error of a point's mean, so a cell is done as soon as all its
open pairs together add little to that.  The number of compared cells therefore
depends on the shape of the point set and hardly on the number of points.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa import storage

# Parts of the allowed error for pairs of cells settled one by one, and for those settled with their cell.
ONE_BY_ONE = 0.6
TOGETHER = 0.39

# A cell is cut into so many parts along each axis.
PARTS = 2


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _norm(terms: list[Column]) -> Column:
    return F.sqrt(_sum([t * t for t in terms]))


def _cells(flat: DataFrame, axes: list[str], low: list[float], width: float, level: int) -> DataFrame:
    """``(parent, cell, n, m_x.., size)``: number and mean of each cell's points, and a bound for their distance from it."""
    keys = [F.floor((F.col(x) - F.lit(a)) * F.lit(PARTS**level / width)).alias(f"c{x}") for x, a in zip(axes, low)]
    held = flat.groupBy(*keys).agg(F.count("*").alias("n"), *[f(x).alias(f"{name}_{x}") for x in axes for f, name in (
        (F.avg, "m"), (F.min, "low"), (F.max, "high"))])
    reach = [F.greatest(F.col(f"high_{x}") - F.col(f"m_{x}"), F.col(f"m_{x}") - F.col(f"low_{x}")) for x in axes]
    # One location has no size, whatever its mean is rounded to.
    one = reduce(lambda a, b: a & b, [F.col(f"high_{x}") == F.col(f"low_{x}") for x in axes])
    return held.select(
        F.array(*[F.floor(F.col(f"c{x}") / PARTS) for x in axes]).alias("parent"), F.array(*[f"c{x}" for x in axes]).alias("cell"),
        "n", *[f"m_{x}" for x in axes], F.when(one, 0.0).otherwise(_norm(reach)).alias("size"))


def _compared(pairs: DataFrame, cells: DataFrame, axes: list[str], spread: float) -> DataFrame:
    """The pairs of cells inside each pair of parents: the distances from p to the ``n`` points of cell
    ``b`` add up to ``n * (base + g * p)`` for p in cell ``a``, give or take ``n * error``.

    ``allowed`` is a lower bound for the mean distance of any point of cell ``a``:
    no mean distance is less than that to the mean of all points, which is the
    origin, or than half the mean of those (``spread``).
    """
    a, b = [cells.select(*[F.col(c).alias(f"{side}_{c}") for c in cells.columns]) for side in "ab"]
    both = pairs.join(a, pairs["a"] == a["a_parent"]).join(b, pairs["b"] == b["b_parent"])
    apart = [F.col(f"a_m_{x}") - F.col(f"b_m_{x}") for x in axes]
    both = both.withColumn("d", _norm(apart)).withColumn("r", F.col("a_size") + F.col("b_size"))
    # Distances are convex: never less than the linear function, and more by at most twice this.
    bend = F.col("r") * F.col("r") / (4 * (F.col("d") - F.col("r")))
    error = F.when(F.col("d") > F.col("r"), F.least(F.col("r"), bend)).otherwise(F.col("r"))
    least = F.greatest(F.lit(spread / 2), _norm([F.col(f"a_m_{x}") for x in axes]) - F.col("a_size"))
    towards = [F.when(F.col("d") > 0, t / F.col("d")).otherwise(0.0) for t in apart]
    return both.select(F.col("a_cell").alias("a"), F.col("b_cell").alias("b"), F.col("b_n").alias("n"),
                       (F.col("d") + error - _sum([g * F.col(f"a_m_{x}") for g, x in zip(towards, axes)])).alias("base"),
                       *[g.alias(f"g_{x}") for g, x in zip(towards, axes)], error.alias("error"), least.alias("allowed"))


def mean_distance_per_point(points: DataFrame, error: float = 0.01, dim: int = 2) -> DataFrame:
    """``(point_id, mean_distance)``: each point's mean distance to all points with another id.

    Every value lies within the part ``error`` of the exact one.  Points at one
    location count one by one, at distance 0.0.  A single point has null, no
    points give no rows.  The cells multiply with every dimension, so this is
    for points of a few.
    """
    if not error > 0:
        raise ValueError("error must be above 0")
    axes = [f"x{i}" for i in range(dim)]
    raw = points.select("point_id", *[F.col("v")[i].alias(x) for i, x in enumerate(axes)])
    n, *middle = raw.agg(F.count("*"), *[F.avg(x) for x in axes]).first()
    if n < 2:
        return raw.select("point_id", F.lit(None).cast("double").alias("mean_distance"))
    flat = raw.select("point_id", *[(F.col(x) - F.lit(m)).alias(x) for x, m in zip(axes, middle)])
    flat = flat.persist(StorageLevel.MEMORY_AND_DISK)
    spread, *ends = flat.agg(F.avg(_norm([F.col(x) for x in axes])), *[f(x) for f in (F.min, F.max) for x in axes]).first()
    low, high = ends[:dim], ends[dim:]
    # A little wider than the points, so that the farthest lie inside the first cell.
    width = max(b - a for a, b in zip(low, high)) * (1 + 1e-9) or 1.0

    root = F.array(*[F.lit(0).cast("long")] * dim)
    pairs = flat.sparkSession.range(1).select(root.alias("a"), root.alias("b"))
    sums = ["base", *[f"g_{x}" for x in axes]]
    alone = F.col("error") <= F.lit(ONE_BY_ONE * error) * F.col("allowed")
    tasks = flat.sparkSession.sparkContext.defaultParallelism
    settled, level = [], 0
    while True:
        cells = storage.checkpoint(_cells(flat, axes, low, width, level))
        compared = _compared(pairs, cells, axes, spread).withColumn("alone", alone)
        open_error = F.sum(F.when(F.col("alone"), 0.0).otherwise(F.col("n") * F.col("error")))
        judged = storage.checkpoint(compared.groupBy("a").agg(
            (open_error <= F.lit(TOGETHER * error * n) * F.min("allowed")).alias("done"),
            *[F.sum(F.col("n") * F.col(s)).alias(f"all_{s}") for s in sums],
            *[F.sum(F.when(F.col("alone"), F.col("n") * F.col(s)).otherwise(0.0)).alias(s) for s in sums]))
        settled.append(judged.select(F.lit(level).alias("level"), F.col("a").alias("above"), *[
            F.when(F.col("done"), F.col(f"all_{s}")).otherwise(F.col(s)).alias(s) for s in sums]))
        unfinished = judged.where(~F.col("done")).select("a")
        if unfinished.isEmpty():
            break
        # Every pair becomes many, so few bytes are much work.
        pairs = storage.checkpoint(compared.where(~F.col("alone")).join(unfinished, "a", "left_semi").select("a", "b")
                                   .repartition(4 * tasks))
        level += 1
    # What was settled for a cell holds for all cells inside it.
    inside = cells.select("cell", F.posexplode(F.array(*[F.lit(PARTS**(level - i)) for i in range(level + 1)])).alias("level", "times"))
    inside = inside.withColumn("above", F.array(*[F.floor(F.col("cell")[i] / F.col("times")) for i in range(dim)]))
    known = inside.join(reduce(DataFrame.unionByName, settled), ["level", "above"]).groupBy("cell").agg(
        *[F.sum(s).alias(s) for s in sums])
    own = F.array(*[F.floor((F.col(x) - F.lit(a)) * F.lit(PARTS**level / width)) for x, a in zip(axes, low)])
    total = _sum([F.col("base"), *[F.col(f"g_{x}") * F.col(x) for x in axes]])
    out = storage.checkpoint(flat.withColumn("cell", own).join(known, "cell").select(
        "point_id", F.greatest(total / F.lit(n - 1), F.lit(0.0)).alias("mean_distance")))
    flat.unpersist()
    return out


def average_distance(points: DataFrame, error: float = 0.01, dim: int = 2) -> DataFrame:
    """``avg_distance`` over all pairs of points, within the part ``error`` of the exact one; null without a pair."""
    return mean_distance_per_point(points, error, dim).agg(F.avg("mean_distance").alias("avg_distance"))
