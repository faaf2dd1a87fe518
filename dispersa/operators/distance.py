"""Distances over point sets ``(point_id bigint, v array<double>)``.

Pair operators are quadratic by nature, except for the average distance of
many planar points (:mod:`dispersa.operators.distance_sum`) and their histogram
(:mod:`dispersa.operators.distance_bands`).  They are planned as one of two
joins, chosen by the checked size of the input:

* broadcast nested loop: every task streams its share of the points against
  a broadcast copy of all of them (used while the points fit comfortably in
  executor memory);
* block pairs: the points are hashed into B blocks, each block is replicated
  to the B block pairs it belongs to, and an equi-join on the block pair runs
  B(B+1)/2 independent cartesian tasks.  Nothing of size n² is shuffled:
  aggregates run right after the join.

Operators against a small set (centers, samples) pack the set, whose size
is checked, into one array row that is broadcast; each point is scored
against it in place, so the points are not shuffled at all.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.functions.vectors import sq_dist
from dispersa.operators.distance_bands import pairs_per_band
from dispersa.operators.distance_sum import sum_of_distances

# Largest estimated size of the point set broadcast whole to every task in a
# pair join (id plus 8 bytes per coordinate per point).  Above it the block
# join runs, which is several times slower per pair but needs no copy of the
# whole set in any task.
BROADCAST_BYTES = 256 * 1024 * 1024
ASSUMED_DIM = 64

# Point count from which the streamed side of a broadcast pair join is
# spread over several tasks per core (below it one task finishes quickly).
SPREAD_POINTS = 4000

# Point count up to which comparing all pairs takes no longer than adding up
# their distances by cells.
ALL_PAIRS_POINTS = 150_000

# Centers scored at a time, as one array value sent to every task.
CENTER_BLOCK = 100_000

DEFAULT_SEED = 1234004


def count_points(points: DataFrame) -> DataFrame:
    """Number of points, duplicates included: one row ``n_points``."""
    return points.agg(F.count("*").alias("n_points"))


def count_distinct_points(points: DataFrame) -> DataFrame:
    """Points, distinct locations (-0.0 equals 0.0) and unordered pairs."""
    normalized = F.transform("v", lambda x: x + F.lit(0.0))
    n = F.count("*")
    return points.agg(
        n.alias("n_points"),
        F.count_distinct(normalized).alias("n_distinct"),
        (n * (n - F.lit(1)) / F.lit(2)).cast("long").alias("n_pairs"),
    )


def vector_dim(points: DataFrame) -> int | None:
    """The dimension of the first vector (None for an empty input)."""
    row = points.select(F.size("v").alias("d")).head()
    return None if row is None else int(row["d"])


# --------------------------------------------------------------------------- pairs

def _pair_blocks(n: int, parallelism: int) -> int:
    """Blocks B such that the B(B+1)/2 block pairs give a few tasks per core."""
    target = max(1, 3 * parallelism)
    b = int(math.ceil((math.sqrt(8 * target + 1) - 1) / 2))
    return max(1, min(b, max(1, n // 2)))


def _coords(dim: int | None, prefix: str) -> list[Column]:
    """The coordinates as plain double columns ``<prefix>0..`` when ``dim`` is
    known (reading a double column in generated code is much cheaper than
    reading an array element, and a pair loop reads every coordinate n²
    times), else the whole vector as ``<prefix>``."""
    if dim is None:
        return [F.col("v").alias(prefix)]
    return [F.col("v").getItem(i).alias(f"{prefix}{i}") for i in range(dim)]


def _pair_d2(dim: int | None, a: str, b: str) -> Column:
    """Squared distance between the coordinate columns made by :func:`_coords`."""
    if dim is None:
        return sq_dist(a, b)
    total = None
    for i in range(dim):
        d = F.col(f"{a}{i}") - F.col(f"{b}{i}")
        total = d * d if total is None else total + d * d
    return total


def all_pairs(points: DataFrame, dim: int | None = None, n: int | None = None,
              method: str = "auto", blocks: int | None = None) -> DataFrame:
    """Every unordered pair of different points: ``(id_a, id_b, d2)``.

    ``id_a < id_b`` and ``d2`` is the squared distance.  ``method`` is
    ``broadcast``, ``blocks`` or ``auto`` (broadcast while the checked point
    count ``n`` times the row size stays under :data:`BROADCAST_BYTES`).
    """
    pts = points.select("point_id", "v")
    if method == "auto":
        if n is None:
            n = pts.count()
        row_bytes = 16 + 8 * (dim or ASSUMED_DIM)
        method = "broadcast" if n * row_bytes <= BROADCAST_BYTES else "blocks"
    if method == "broadcast":
        a = pts.select(F.col("point_id").alias("id_a"), *_coords(dim, "a"))
        if n is None or n >= SPREAD_POINTS:
            # The work per row is the whole broadcast side, so spread the
            # streamed side over several tasks per core whatever its size in bytes.
            a = a.repartition(4 * points.sparkSession.sparkContext.defaultParallelism)
        b = pts.select(F.col("point_id").alias("id_b"), *_coords(dim, "b"))
        joined = a.join(F.broadcast(b), F.col("id_a") < F.col("id_b"))
        return joined.select("id_a", "id_b", _pair_d2(dim, "a", "b").alias("d2"))
    if method != "blocks":
        raise ValueError("method must be auto, broadcast or blocks")
    spark = points.sparkSession
    if blocks is None:
        blocks = _pair_blocks(n or pts.count(), spark.sparkContext.defaultParallelism)
    nb = F.lit(blocks)
    blocked = pts.withColumn("_b", F.pmod(F.xxhash64("point_id"), nb).cast("int"))
    # A point of block b is the left side of pairs (b, c >= b) and the right
    # side of pairs (a <= b, b).
    left = blocked.select(F.col("_b").alias("_pa"), F.explode(F.sequence(F.col("_b"), nb - 1)).alias("_pb"),
                          F.col("point_id").alias("x_id"), *_coords(dim, "a"))
    right = blocked.select(F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_pa"), F.col("_b").alias("_pb"),
                           F.col("point_id").alias("y_id"), *_coords(dim, "b"))
    joined = left.join(right, ["_pa", "_pb"]).where(
        (F.col("_pa") < F.col("_pb")) | (F.col("x_id") < F.col("y_id")))
    return joined.select(F.least("x_id", "y_id").alias("id_a"), F.greatest("x_id", "y_id").alias("id_b"),
                         _pair_d2(dim, "a", "b").alias("d2"))


def pairwise_distances(points: DataFrame, dim: int | None = None, method: str = "auto") -> DataFrame:
    """Distance of every unordered pair: ``(id_a, id_b, distance)``, ``id_a < id_b``."""
    return all_pairs(points, dim, method=method).select(
        "id_a", "id_b", F.sqrt("d2").alias("distance"))


def average_pairwise_distance(points: DataFrame, dim: int | None = None, method: str = "auto") -> DataFrame:
    """Mean distance over all unordered pairs: one row ``(avg_distance, n_pairs)``.

    ``avg_distance`` is null with fewer than two points; ``n_pairs`` is
    n(n-1)/2 as a 64-bit count.  The square roots are summed right after the
    join, so no pair is shuffled.  For many planar points the sum is taken by
    cells, which differs from that by rounding only, unless ``method`` names a join.
    """
    n = points.count()
    if method == "auto" and dim == 2 and n > ALL_PAIRS_POINTS:
        n_pairs = n * (n - 1) // 2
        return points.sparkSession.range(1).select(
            F.lit(sum_of_distances(points) / n_pairs).alias("avg_distance"), F.lit(n_pairs).cast("long").alias("n_pairs"))
    pairs = all_pairs(points, dim, n=n, method=method)
    return pairs.agg(F.avg(F.sqrt("d2")).alias("avg_distance")).select(
        "avg_distance", F.lit(n * (n - 1) // 2).cast("long").alias("n_pairs"))


def pairwise_distance_histogram(points: DataFrame, width: float = 0.0625, dim: int | None = None) -> DataFrame:
    """Unordered pairs per distance band: ``(band, from_distance, to_distance, n_pairs)``.

    Band ``b`` holds distances from ``b * width`` up to, but without,
    ``(b + 1) * width``; bands without pairs give no row.  Planar points are
    counted by boxes, with the same result as from all pairs.
    """
    if not width > 0:
        raise ValueError("width must be above 0")
    if dim == 2:
        counted = pairs_per_band(points, float(width))
    else:
        band = F.floor(F.sqrt("d2") / F.lit(float(width)))
        counted = all_pairs(points, dim).groupBy(band.alias("band")).agg(F.count("*").alias("n_pairs"))
    return counted.select(
        "band", (F.col("band") * width).alias("from_distance"), ((F.col("band") + 1) * width).alias("to_distance"),
        "n_pairs")


# --------------------------------------------------------------------------- small sets

def centers_array(centers: DataFrame) -> Column:
    """Centers ``(center_id, v)`` as one array of ``struct(center_id, v)``, a
    scalar subquery; use only for center sets whose size has been checked."""
    return centers.agg(F.collect_list(F.struct("center_id", "v")).alias("a")).scalar()


def attach_array(df: DataFrame, small: DataFrame, fields: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name`` holding all of ``small`` as one array of structs.

    The one-row packed table is broadcast and joined on a constant key, so
    ``df`` keeps its partitioning and is not shuffled.  Use only for inputs
    whose size is bounded and checked (centers, samples).
    """
    packed = small.agg(F.collect_list(F.struct(*fields)).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(packed), "_one").drop("_one")


def _center_blocks(centers: DataFrame) -> list[DataFrame]:
    """The centers in blocks of about ``CENTER_BLOCK``, each small enough to send to every task."""
    n = centers.count()
    blocks = -(-n // CENTER_BLOCK)
    return [centers.where(F.pmod(F.xxhash64("center_id"), F.lit(blocks)) == b) for b in range(blocks)]


def cross_distances(points: DataFrame, centers: DataFrame, dim: int | None = None) -> DataFrame:
    """Distance from every point to every center: ``(point_id, center_id, distance)``."""
    parts = [points.select("point_id", "v", F.explode(centers_array(block)).alias("c"))
             for block in _center_blocks(centers) or [centers]]
    return reduce(DataFrame.unionByName, parts).select(
        "point_id", F.col("c.center_id").alias("center_id"),
        F.sqrt(sq_dist("v", "c.v", dim)).alias("distance"))


def _nearest(points: DataFrame, centers: DataFrame, dim: int | None) -> DataFrame:
    """``(point_id, v, m)`` with ``m`` the squared distance and id of the nearest center.

    Each block of centers is one pass over the points that keeps the smaller
    minimum; passes are stored, so one block is in memory at a time.
    """
    blocks = _center_blocks(centers)
    if not blocks:
        raise ValueError("the center set is empty")
    best = points.select("point_id", "v")
    for i, block in enumerate(blocks):
        if i:
            best = storage.checkpoint(best)
        scored = F.transform("_cs", lambda c: F.struct(sq_dist(F.col("v"), c["v"], dim).alias("d2"),
                                                       c["center_id"].alias("center_id")))
        nearest = F.array_min(scored)
        best = attach_array(best, block, ["center_id", "v"], "_cs").select(
            "point_id", "v", (F.least("m", nearest) if i else nearest).alias("m"))
    return best


def nearest_center(points: DataFrame, centers: DataFrame, dim: int | None = None) -> DataFrame:
    """Each point's nearest center (ties to the smallest center_id).

    Rows ``(point_id, center_id, distance)``; the points are scored in place
    against the center array, with no shuffle.
    """
    return _nearest(points, centers, dim).select(
        "point_id", F.col("m.center_id").alias("center_id"), F.sqrt("m.d2").alias("distance"))


def distance_to_centers(points: DataFrame, centers: DataFrame, dim: int | None = None) -> DataFrame:
    """Each point's distance to its nearest center: ``(point_id, distance)``."""
    return _nearest(points, centers, dim).select("point_id", F.sqrt("m.d2").alias("distance"))


def points_per_center(points: DataFrame, centers: DataFrame, dim: int | None = None) -> DataFrame:
    """Points served by each center, each point going to its nearest center.

    Rows ``(center_id, n_points, max_distance)`` for every center, also those
    with no point (0 and null).  The assignment aggregates with a partial
    phase before a shuffle of at most one row per center per task.
    """
    assigned = nearest_center(points, centers, dim)
    served = assigned.groupBy("center_id").agg(
        F.count("*").alias("n_points"), F.max("distance").alias("max_distance"))
    return centers.select("center_id").join(served, "center_id", "left").select(
        "center_id", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "max_distance")


# --------------------------------------------------------------------------- sampling

def sample_rank(seed: int, id_col: str = "point_id") -> Column:
    """A seeded pseudo-random rank: the md5 of ``'<seed>:<id>'``.

    It is stateless, so a retried task ranks every point the same way, and
    DuckDB computes the same key.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def sample_points(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``k`` different points, uniform without replacement, by seed.

    A distributed top-k on the seeded rank: each task keeps its k best rows.
    The same seed and input give the same rows for any partitioning.  ``k``
    above the number of points fails the query, also when there are none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    message = F.concat(F.lit(f"cannot sample {k} points from "), F.col("n").cast("string"))
    # The check sits on the one-row count, which is there even without points.
    total = points.agg(F.count("*").alias("n")).where(
        F.when(F.col("n") < k, F.raise_error(message)).otherwise(F.lit(True)))
    chosen = points.select("point_id", "v", sample_rank(seed).alias("_r")) \
        .orderBy("_r", "point_id").limit(k)
    return total.join(F.broadcast(chosen), F.lit(True), "left").select("point_id", "v")


def sampled_diameter(points: DataFrame, k: int, seed: int = DEFAULT_SEED, dim: int | None = None) -> DataFrame:
    """Largest distance from ``k`` sampled points to any point: one row ``diameter``.

    For the true diameter D it lies in [D/2, D].  The sample is one array
    value, so each point is scored in place and the maximum is a global
    aggregate with a partial phase.
    """
    sample = sample_points(points, k, seed)
    with_sample = attach_array(points.select("v"), sample, ["v"], "_s")
    far = F.array_max(F.transform("_s", lambda s: sq_dist(F.col("v"), s["v"], dim)))
    return with_sample.agg(F.coalesce(F.sqrt(F.max(far)), F.lit(0.0)).alias("diameter"))


def approx_average_pairwise_distance(points: DataFrame, sample_size: int = 16384,
                                     seed: int = DEFAULT_SEED, dim: int | None = None) -> DataFrame:
    """Estimated mean pairwise distance: one row ``avg_distance_estimate``.

    A few far points can carry much of the mean, so a point's chance to be
    drawn grows with its distance from the center of mass (``sample_size`` to
    twice as many are drawn).  Each pair weighs as much as the pairs it stands
    for.  When the set is no larger than ``sample_size`` the value is exact.
    Null with fewer than two points.
    """
    first = points.select(F.size("v").alias("dim")).first()
    if first is None:
        return points.sparkSession.range(1).select(F.lit(None).cast("double").alias("avg_distance_estimate"))
    dim = dim or first["dim"]
    center = points.agg(*[F.avg(F.col("v")[i]).alias(f"c{i}") for i in range(dim)]).first()
    far = F.sqrt(sq_dist(F.col("v"), F.array(*map(F.lit, center)), dim))
    n, mean = points.agg(F.count("*"), F.avg(far)).first()
    chance = F.least(F.lit(1.0), F.lit(sample_size / n) * (1 + (far / mean if mean else F.lit(0.0))))
    draw = F.conv(F.substring(sample_rank(seed), 1, 13), 16, 10).cast("double") / float(16**13)
    flat = [F.col("v")[i].alias(f"x{i}") for i in range(dim)]
    sample = points.select("point_id", *flat, chance.alias("chance"), draw.alias("draw")).where("draw < chance") \
        .select("point_id", *[f"x{i}" for i in range(dim)], (1 / F.col("chance")).alias("w"))
    # Drawn by expectation at most 2 * sample_size points, so they can go to every task.
    a = sample.repartition(4 * points.sparkSession.sparkContext.defaultParallelism).alias("a")
    d2 = sum((F.col(f"a.x{i}") - F.col(f"b.x{i}")) * (F.col(f"a.x{i}") - F.col(f"b.x{i}")) for i in range(dim))
    weight = F.col("a.w") * F.col("b.w")
    return a.join(F.broadcast(sample.alias("b")), F.col("a.point_id") < F.col("b.point_id")).agg(
        (F.sum(weight * F.sqrt(d2)) / F.sum(weight)).alias("avg_distance_estimate"))
