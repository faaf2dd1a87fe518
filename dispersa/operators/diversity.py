"""Exact diameters and diverse subsets.

Diameter (largest pairwise distance).  The pairs that can be farthest are
found through boxes of points (:mod:`dispersa.operators.boxes`), in any
dimension.  In the plane the farthest pair lies on the convex hull, so every
partition first reduces its points to hull candidates in a vectorized NumPy
kernel (``mapInPandas``).

Greedy matching (Hassin, Rubinstein and Tamir): take the farthest pair of
unchosen points floor(k/2) times, plus the smallest unchosen id for odd k.
On a full point set each pick is an exact diameter of the unchosen points.
On a coreset, whose size is bounded by k·L, every group is matched in one
``applyInPandas`` task.

Diversity maximization (Ceccarello, Pietracaprina, Pucci and Upfal): the
matching applied to the union of per-bucket farthest-first coresets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa import storage
from dispersa.operators import boxes, kernels
from dispersa.operators.centers import farthest_first
from dispersa.operators.distance import DEFAULT_SEED, sampled_diameter, vector_dim
from dispersa.operators.positions import even_buckets

_HULL_SCHEMA = "point_id long, x double, y double"


def hull_candidates(points: DataFrame) -> DataFrame:
    """Planar points that may be convex hull vertices: ``(point_id, v)``.

    Every task reduces its own points.  Every hull vertex survives, with the
    smallest id that its task holds at that location.
    """
    flat = points.select("point_id", F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))
    return flat.mapInPandas(kernels.hull_partition, _HULL_SCHEMA).select("point_id", F.array("x", "y").alias("v"))


def _two_smallest(points: DataFrame):
    rows = points.select("point_id").orderBy("point_id").limit(2).collect()
    return [r["point_id"] for r in rows]


def _farthest_pair_row(points: DataFrame, dim: int | None):
    """``(d2, id_a, id_b)`` of the farthest pair (ties to the smallest ids), or None."""
    dim = dim or vector_dim(points)
    if dim is None:
        return None
    best = boxes.farthest_pair(hull_candidates(points) if dim == 2 else points, dim)
    if best:
        return best
    # Every location coincides: any two points form a farthest pair.
    ids = _two_smallest(points)
    return (0.0, ids[0], ids[1]) if len(ids) == 2 else None


def diameter_exact(points: DataFrame, dim: int | None = None) -> DataFrame:
    """Exact diameter: one row ``(diameter, id_a, id_b)``.

    ``id_a < id_b`` is the farthest pair, the smallest among ties; with fewer
    than two points the diameter is 0.0 and both ids are null.
    """
    spark = points.sparkSession
    pts = points.select("point_id", "v").persist(StorageLevel.MEMORY_AND_DISK)
    found = _farthest_pair_row(pts, dim)
    pts.unpersist()
    if found is None:
        d2, a, b = 0.0, None, None
    else:
        d2, a, b = found
    return spark.range(1).select(F.sqrt(F.lit(float(d2))).alias("diameter"),
                                 F.lit(a).cast("long").alias("id_a"),
                                 F.lit(b).cast("long").alias("id_b"))


def diameter_per_group(points: DataFrame, group_col: str) -> DataFrame:
    """Exact diameter of the planar points of each group: ``(group, diameter, id_a, id_b)``.

    Every partition reduces each of its groups to hull candidates, so a group
    holding a large share of the points is reduced in every task that holds
    some of it; the few candidates are reduced once more and paired within
    their group.  Ties go
    to the smallest ``(id_a, id_b)``; a group with one point has diameter 0.0
    and null ids, and a group whose points all coincide has its two smallest
    ids.  Null is a group of its own.
    """
    keyed = points.select(F.to_json(F.struct(group_col)).alias("_gk"), group_col, "point_id",
                          F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))
    schema = T.StructType([T.StructField("_gk", T.StringType()), points.schema[group_col],
                           T.StructField("point_id", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("y", T.DoubleType())])
    cand = keyed.mapInPandas(kernels.grouped_hull_partition, schema).repartition("_gk") \
        .mapInPandas(kernels.grouped_hull_partition, schema)
    a = cand.select("_gk", F.col("point_id").alias("id_a"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    b = cand.select(F.col("_gk").alias("_gk2"), F.col("point_id").alias("id_b"), F.col("x").alias("bx"),
                    F.col("y").alias("by"))
    d2 = (F.col("ax") - F.col("bx")) * (F.col("ax") - F.col("bx")) + \
        (F.col("ay") - F.col("by")) * (F.col("ay") - F.col("by"))
    pairs = a.join(b, (F.col("_gk") == F.col("_gk2")) & (F.col("id_a") < F.col("id_b"))).select(
        "_gk", "id_a", "id_b", d2.alias("d2"))
    best = pairs.groupBy("_gk").agg(F.min_by(F.struct("d2", "id_a", "id_b"),
                                           F.struct(-F.col("d2"), F.col("id_a"), F.col("id_b"))).alias("b"))
    # The two smallest ids of each group, for groups whose points coincide:
    # two partial aggregates, never a sort of a whole group.
    first = keyed.groupBy("_gk").agg(F.first(group_col).alias(group_col), F.min("point_id").alias("s1"),
                                   F.count("*").alias("m"))
    second = keyed.join(first.select(F.col("_gk").alias("_gk3"), "s1"), F.col("_gk") == F.col("_gk3")) \
        .where(F.col("point_id") != F.col("s1")).groupBy("_gk").agg(F.min("point_id").alias("s2"))
    joined = first.join(second, "_gk", "left").join(best, "_gk", "left")
    positive = F.coalesce(F.col("b.d2") > 0, F.lit(False))
    return joined.select(
        group_col,
        F.when(positive, F.sqrt("b.d2")).otherwise(F.lit(0.0)).alias("diameter"),
        F.when(positive, F.col("b.id_a")).when(F.col("m") >= 2, F.col("s1")).alias("id_a"),
        F.when(positive, F.col("b.id_b")).when(F.col("m") >= 2, F.col("s2")).alias("id_b"),
    )


def diameter_of_centers(points: DataFrame, k: int, dim: int | None = None) -> DataFrame:
    """Diameter estimate: the exact diameter of the k farthest-first centers."""
    centers = farthest_first(points, k, dim=dim, keep_vectors=True).select("point_id", "v")
    return diameter_exact(centers, dim).select("diameter")


def diameter(points: DataFrame, method: str = "exact", k: int | None = None,
             seed: int = DEFAULT_SEED, dim: int | None = None) -> DataFrame:
    """Diameter by ``exact``, ``sampled`` (k samples) or ``k_center`` (k centers)."""
    if method == "exact":
        return diameter_exact(points, dim).select("diameter")
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    if method == "sampled":
        return sampled_diameter(points, k, seed, dim)
    if method == "k_center":
        return diameter_of_centers(points, k, dim)
    raise ValueError("method must be exact, sampled or k_center")


# --------------------------------------------------------------------------- greedy matching

def match_within_groups(points: DataFrame, k: int, group_cols: list[str] | None = None) -> DataFrame:
    """Greedy matching inside each group of a bounded set (such as a coreset).

    Rows ``(*group_cols, rank, point_id, avg_distance)``.  Each group is one
    ``applyInPandas`` task, so callers pass sets whose groups are bounded by
    their parameters (a coreset holds at most k·L points per group).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group_cols = list(group_cols or [])
    keyed = points if group_cols else points.withColumn("_grp", F.lit(0))
    gcols = group_cols or ["_grp"]
    schema = T.StructType([keyed.schema[c] for c in gcols] + [
        T.StructField("rank", T.IntegerType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("avg_distance", T.DoubleType()),
    ])

    solve = kernels.matching_solver(k, gcols, [f.name for f in schema.fields])

    out = keyed.select(*gcols, "point_id", "v").groupBy(*gcols).applyInPandas(solve, schema)
    return out.drop("_grp") if not group_cols else out


def diverse_matching(points: DataFrame, k: int, dim: int | None = None) -> DataFrame:
    """Greedy max-distance matching on a full point set: ``(rank, point_id)``.

    If k >= n every point is returned, ranked by id.  Otherwise each of the
    floor(k/2) picks is the farthest pair of unchosen points (ties to the
    smallest ids), found by one distributed pass; for odd k the smallest
    unchosen id comes last.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    pts = points.select("point_id", "v").persist(StorageLevel.MEMORY_AND_DISK)
    n = pts.count()
    if k >= n:
        ranked = [r["point_id"] for r in pts.select("point_id").orderBy("point_id").collect()]
    else:
        ranked = []
        for _ in range(k // 2):
            rest = pts.where(~F.col("point_id").isin(ranked)) if ranked else pts
            _, a, b = _farthest_pair_row(rest, dim)
            ranked += [a, b]
        if k % 2 == 1:
            ranked += _two_smallest(pts.where(~F.col("point_id").isin(ranked)) if ranked else pts)[:1]
    pts.unpersist()
    return _ranked_frame(spark, ranked)


def _ranked_frame(spark, ids: list[int]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(int(p)).cast("long").alias("point_id"))
                     for i, p in enumerate(ids)]) if ids else \
        F.array().cast("array<struct<rank:int,point_id:bigint>>")
    return spark.range(1).select(F.explode(rows).alias("r")).select(
        F.col("r.rank").cast("int").alias("rank"), F.col("r.point_id").alias("point_id"))


def maximize_diversity(points: DataFrame, k: int, buckets: int, dim: int | None = None,
                       group_cols: list[str] | None = None) -> DataFrame:
    """k points with a large average pairwise distance, per group.

    Builds the L-bucket coreset once (farthest-first inside each of L even
    buckets of a group), stores it, and matches greedily on it.  Rows
    ``(*group_cols, rank, point_id, avg_distance)``; min(k, coreset size)
    rows per group, no id twice.  The answer does not depend on how the
    input is partitioned or ordered.
    """
    if k < 1 or buckets < 1:
        raise ValueError("k and L must be at least 1")
    group_cols = list(group_cols or [])
    keyed = even_buckets(points.select(*group_cols, "point_id", "v"), buckets, group_cols)
    core = farthest_first(keyed, k, [*group_cols, "bucket"], dim=dim, keep_vectors=True)
    core = storage.checkpoint(core.select(*group_cols, "point_id", "v"))
    return match_within_groups(core, k, group_cols)
