"""The farthest pair of a point set in any dimension, by boxes of points.

Points are sorted into cells, and every cell knows the box around its points.
Two boxes give a distance that no pair of their points exceeds and one that
some pair reaches.  Pairs of cells that cannot hold the farthest pair are
dropped with all their points; the cells that remain are split again.  Only
what is left at the end is compared point by point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa import storage

# Cells that one cell is split into, and the number of its widest axes that are cut.
CHILDREN = 256
CUT_AXES = 8

# Comparisons of points that end the splitting.
COMPARED = 1_000_000


def _sum_of_squares(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [t * t for t in terms])


def _box_pairs(pairs: DataFrame, boxes: DataFrame, axes: list[str]) -> DataFrame:
    """``(a, b, least, most, compared)`` for the cells inside each pair of parent cells."""
    sides = [boxes.select(*[F.col(c).alias(f"{side}_{c}") for c in boxes.columns]) for side in "ab"]
    both = pairs.join(sides[0], F.col("a") == F.col("a_parent")).join(sides[1], F.col("b") == F.col("b_parent")) \
        .where((F.col("a") != F.col("b")) | (F.col("a_cell") <= F.col("b_cell")))
    far = [F.greatest(F.abs(F.col(f"a_high_{x}") - F.col(f"b_low_{x}")), F.abs(F.col(f"b_high_{x}") - F.col(f"a_low_{x}")))
           for x in axes]
    widest = far[0] if len(far) == 1 else F.greatest(*far)
    return both.select(F.col("a_cell").alias("a"), F.col("b_cell").alias("b"), (widest * widest).alias("least"),
                       _sum_of_squares(far).alias("most"), (F.col("a_n") * F.col("b_n")).cast("double").alias("compared"))


def _two_sweeps(points: DataFrame, axes: list[str]) -> float:
    """The squared distance of a far pair: from some point to the farthest one, and on from there."""
    at, d2 = points.agg(F.min_by(F.struct(*axes), "point_id")).first()[0], 0.0
    for _ in range(2):
        away = _sum_of_squares([F.col(x) - F.lit(at[x]) for x in axes])
        at, d2 = points.select(*axes, away.alias("away")).agg(F.max_by(F.struct(*axes), "away"), F.max("away")).first()
    return d2


def remaining_pairs(points: DataFrame, axes: list[str], n: int) -> tuple[DataFrame, DataFrame]:
    """``(pairs, cells)``: the pairs of cells that may hold the farthest pair, and the points in those cells.

    ``points`` is ``(point_id, *axes)`` with coordinates as columns, ``n`` rows.
    """
    held = points.withColumn("cell", F.lit(0).cast("long"))
    pairs = held.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    sides = [f(x).alias(f"{name}_{x}") for x in axes for f, name in ((F.min, "low"), (F.max, "high"))]
    before, compared, reached = float("inf"), float(n) ** 2, None
    while COMPARED < compared < before / 2:
        before = compared
        if reached is None:
            reached = _two_sweeps(points, axes)
        boxes = held.groupBy("cell").agg(*sides)
        wide = F.array_sort(F.array(*[F.struct(-(F.col(f"high_{x}") - F.col(f"low_{x}")), F.lit(i)) for i, x in enumerate(axes)]))
        cuts = min(len(axes), CUT_AXES)
        parts = int(CHILDREN ** (1 / cuts) + 1e-9)
        limit = F.get(wide, F.lit(cuts - 1))
        places = [F.when(F.struct(-(F.col(f"high_{x}") - F.col(f"low_{x}")), F.lit(i)) <= limit, F.coalesce(F.floor(
            F.try_divide(F.col(x) - F.col(f"low_{x}"), F.col(f"high_{x}") - F.col(f"low_{x}")) * parts), F.lit(0)))
            for i, x in enumerate(axes)]
        # Cells whose hashes agree would count as one with a larger box, which is as right.
        held = storage.checkpoint(held.join(boxes, "cell").select(
            "point_id", *axes, F.col("cell").alias("parent"), F.xxhash64("cell", *places).alias("cell")))
        boxes = storage.checkpoint(held.groupBy("parent", "cell").agg(F.count("*").alias("n"), *sides))
        pairs = storage.checkpoint(_box_pairs(pairs, boxes, axes))
        reached = max(reached, pairs.agg(F.max("least")).first()[0])
        pairs = pairs.where(F.col("most") >= F.lit(reached)).select("a", "b", "compared")
        compared = pairs.agg(F.sum("compared")).first()[0] or 0
        cells = pairs.select(F.col("a").alias("cell")).union(pairs.select("b")).distinct()
        held = held.join(cells, "cell", "left_semi").select("point_id", *axes, "cell")
    return pairs.select("a", "b"), held


def farthest_pair(points: DataFrame, dim: int) -> tuple[float, int, int] | None:
    """``(d2, id_a, id_b)``: the largest squared distance and the smallest pair of ids that has it.

    None where all points ``(point_id, v)`` lie at one location.
    """
    axes = [f"x{i}" for i in range(dim)]
    # Of the points at one location only the smallest id can be in the answer.
    places = points.groupBy(*[(F.col("v")[i] + F.lit(0.0)).alias(x) for i, x in enumerate(axes)]).agg(
        F.min("point_id").alias("point_id"))
    places = storage.checkpoint(places)
    n = places.count()
    if n < 2:
        return None
    pairs, held = remaining_pairs(places, axes, n)
    sides = [held.select(F.col("cell").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("point_id", *axes)]) for side in "ab"]
    d2 = _sum_of_squares([F.col(f"a_{x}") - F.col(f"b_{x}") for x in axes])
    ids = F.col("a_point_id"), F.col("b_point_id")
    found = pairs.join(sides[0], "a").join(sides[1], "b").where((F.col("a") != F.col("b")) | (ids[0] < ids[1])).select(
        d2.alias("d2"), F.least(*ids).alias("id_a"), F.greatest(*ids).alias("id_b"))
    return tuple(found.agg(F.min(F.struct((-F.col("d2")).alias("d2"), "id_a", "id_b")).alias("best")).select(
        -F.col("best.d2"), "best.id_a", "best.id_b").first())
