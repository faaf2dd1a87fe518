"""The sum of the distances between all planar points, without comparing all pairs.

The plane is cut into cells, level by level.  Two cells with few points are
compared point by point.  Between two fuller cells that do not touch, the
distance is so smooth that a polynomial through a few nodes of each cell equals
it up to rounding, so the points' weights are moved to these nodes and the
nodes are compared.  All other pairs of cells are cut again.  The work grows in
proportion to the number of points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.operators import kernels

# Nodes along each axis of a cell; 16 leave a relative error below 1e-10 for the closest cells
# and far less for the sum.
NODES = 16

# Comparisons of points up to which two cells are compared point by point.
COMPARED = 2**18

# Cells of the last level are compared point by point, however many points they hold.
DEEPEST = 30


def _cell(level: int) -> Column:
    return F.floor(F.col("u") * 2.0**level) * F.lit(2**DEEPEST) + F.floor(F.col("v") * 2.0**level)


def _apart(shift: int) -> Column:
    """How many cells ``b`` lies beyond ``a`` along the axis whose number starts at bit ``shift``."""
    a, b = (F.shiftright(c, shift).bitwiseAND(F.lit(2**DEEPEST - 1)) for c in "ab")
    return b - a


def _cell_pairs(places: DataFrame) -> DataFrame:
    """``(level, a, b, near)``: pairs of cells that hold every pair of places once, to be compared by points or nodes."""
    pairs = places.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = []
    for level in range(1, DEEPEST + 1):
        cells = places.groupBy(_cell(level - 1).alias("parent"), _cell(level).alias("cell")).agg(F.count("*").alias("n"))
        sides = [cells.select(*[F.col(c).alias(f"{side}_{c}") for c in cells.columns]) for side in "ab"]
        inside = pairs.join(sides[0], F.col("a") == F.col("a_parent")).join(sides[1], F.col("b") == F.col("b_parent")) \
            .where((F.col("a") != F.col("b")) | (F.col("a_cell") <= F.col("b_cell"))) \
            .select(F.col("a_cell").alias("a"), F.col("b_cell").alias("b"), (F.col("a_n") * F.col("b_n")).alias("compared"))
        near = (F.col("compared") <= COMPARED) | F.lit(level == DEEPEST)
        far = F.greatest(F.abs(_apart(DEEPEST)), F.abs(_apart(0))) >= 2
        judged = storage.checkpoint(inside.select(
            F.lit(level).alias("level"), "a", "b", F.when(near, True).when(far, False).alias("near")))
        found.append(judged.where("near is not null"))
        pairs = judged.where("near is null").select("a", "b")
        if pairs.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _inside(places: DataFrame, pairs: DataFrame, levels: list[int]) -> DataFrame:
    """The places in the cells of ``pairs``, once for each level at which their cell occurs."""
    cells = pairs.select("level", F.explode(F.array("a", "b")).alias("cell")).distinct()
    at = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), _cell(i).alias("cell")) for i in levels])).alias("at")
    return places.select("*", at).select("*", "at.*").drop("at").join(cells, ["level", "cell"], "left_semi")


def _both(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """``pairs`` with the columns of both cells, named ``a_..`` and ``b_..``."""
    for side in "ab":
        named = cells.select(F.col("level"), F.col("cell").alias(side),
                             *[F.col(c).alias(f"{side}_{c}") for c in cells.columns if c not in ("level", "cell")])
        pairs = pairs.join(named, ["level", side])
    return pairs


def sum_of_distances(points: DataFrame) -> float:
    """The distances between all unordered pairs of the planar ``points`` ``(point_id, v)``, added up."""
    places = storage.checkpoint(points.groupBy(*[(F.col("v")[i] + F.lit(0.0)).alias(x) for i, x in enumerate("xy")]).agg(
        F.count("*").cast("double").alias("w")))
    low_x, low_y, high_x, high_y = places.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if low_x is None or (low_x, low_y) == (high_x, high_y):
        return 0.0
    width = max(high_x - low_x, high_y - low_y) * (1 + 1e-9)
    # Neighbors share a task, so that few tasks hold points of the same cell.
    places = storage.checkpoint(places.select("x", "y", "w", ((F.col("x") - low_x) / width).alias("u"),
                                              ((F.col("y") - low_y) / width).alias("v"))
                                .repartitionByRange(4 * points.sparkSession.sparkContext.defaultParallelism, "x", "y"))
    pairs = _cell_pairs(places)
    levels = [r[0] for r in pairs.select("level").distinct().collect()]

    near = pairs.where("near").select("level", "a", "b")
    both = _both(near, _inside(places, near, levels).select("level", "cell", "x", "y", "w"))
    dx, dy = F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")
    # Within one cell every pair comes twice.
    once = F.when(F.col("a") == F.col("b"), 0.5).otherwise(1.0)
    total = both.agg(F.sum(once * F.col("a_w") * F.col("b_w") * F.sqrt(dx * dx + dy * dy))).first()[0] or 0.0

    far = pairs.where("not near").select("level", "a", "b")
    scale = F.pow(F.lit(2.0), F.col("level"))
    local = [((F.col(c) * scale - F.floor(F.col(c) * scale)) * 2 - 1).alias(name) for c, name in (("u", "s"), ("v", "t"))]
    schema = "level int, cell long, weights binary"
    nodes = _inside(places, far, levels).select("level", "cell", *local, "w") \
        .mapInArrow(kernels.node_weights(NODES), schema).groupBy("level", "cell").applyInArrow(kernels.added_weights, schema)
    apart = _both(far, nodes).select(_apart(DEEPEST).cast("double").alias("dx"), _apart(0).cast("double").alias("dy"),
                                     (F.lit(width) / scale).alias("side"), "a_weights", "b_weights")
    return total + (apart.mapInArrow(kernels.node_distances(NODES), "total double").agg(F.sum("total")).first()[0] or 0.0)
