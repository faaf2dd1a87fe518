"""Farthest-first traversal (Gonzalez k-center) as distributed rounds.

Round r picks, in every group at once, the unchosen point farthest from the
centers chosen so far (ties to the smallest id).  The state is the point
table with one extra column, each point's squared distance to its nearest
chosen center, so a round costs one pass over the points:

* an aggregate ``min_by`` per group picks the new centers (partial phase, so
  a hot group is reduced inside each task before the shuffle);
* a join of the points with the new centers (one row per group) lowers each
  point's distance.  Spark knows the size of the stored center table and
  sends it to every task while it is small.  A single set has one new center
  per round, which travels in the plan instead.

Every group is processed by every task, so no group, however large, has to
fit in one task.  The state is persisted per round and checkpointed to the
shared folder every few rounds, so a lost executor costs a bounded recompute.
Coresets (farthest-first inside L buckets) are the same job grouped by bucket.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa import storage
from dispersa.functions.vectors import sq_dist
from dispersa.operators.distance import attach_array
from dispersa.operators.positions import even_buckets

CHECKPOINT_EVERY = 4

# Rounds between folding the carried centers into a stored distance column.
MATERIALIZE_EVERY = 16


def _group_key(group_cols: list[str]) -> list[Column]:
    return [F.col(c) for c in group_cols]


def _join_on_groups(left: DataFrame, right: DataFrame, group_cols: list[str], how: str) -> DataFrame:
    """Join on the group columns, null matching null."""
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right["_c_" + c]) for c in group_cols])
    return left.join(right, cond, how)


def _farthest_first_in_groups(points: DataFrame, k: int, group_cols: list[str], dim: int | None,
                              keep_vectors: bool) -> DataFrame:
    """Farthest-first in every group: the newest centers are a table joined to
    the point state, which is persisted every round."""
    pts = points.select(*group_cols, "point_id", "v")
    first = pts.groupBy(*group_cols).agg(F.min("point_id").alias("_start"))
    state = _join_on_groups(pts, first.select(*[F.col(c).alias("_c_" + c) for c in group_cols], "_start"),
                            group_cols, "inner")
    # min_d2 < 0 marks a chosen point; +inf means no center yet.
    state = state.select(*group_cols, "point_id", "v", F.when(F.col("point_id") == F.col("_start"), F.lit(-1.0))
                         .otherwise(F.lit(float("inf"))).alias("min_d2")).persist(StorageLevel.MEMORY_AND_DISK)
    newest = state.where(F.col("min_d2") < 0).select(
        *group_cols, F.lit(1).alias("rank"), "point_id", "v", F.lit(None).cast("double").alias("radius"))
    newest = storage.checkpoint(newest)
    chosen_tables = [newest]
    held = [state]
    for rank in range(2, k + 1):
        centers = newest.select(*[F.col(c).alias("_c_" + c) for c in group_cols],
                                F.col("point_id").alias("_c_id"), F.col("v").alias("_c_v"))
        joined = _join_on_groups(state, centers, group_cols, "left")
        # The newest center is marked chosen; every other point moves closer.
        lowered = (
            F.when((F.col("min_d2") < 0) | F.col("_c_id").isNull(), F.col("min_d2"))
            .when(F.col("point_id") == F.col("_c_id"), F.lit(-1.0))
            .otherwise(F.least(F.col("min_d2"), sq_dist("v", "_c_v", dim)))
        )
        state = joined.select(*group_cols, "point_id", "v", lowered.alias("min_d2"))
        if rank % CHECKPOINT_EVERY == 0:
            # Cut the lineage: later rounds recompute from the shared folder.
            state = storage.checkpoint(state)
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        pick = F.min_by(F.struct("point_id", "v", "min_d2"), F.struct(-F.col("min_d2"), F.col("point_id")))
        newest = storage.checkpoint(
            state.where(F.col("min_d2") >= 0).groupBy(*group_cols).agg(pick.alias("b"))
            .select(*group_cols, F.lit(rank).alias("rank"), "b.point_id", "b.v", F.sqrt("b.min_d2").alias("radius")))
        for old in held:
            old.unpersist()
        held = [state]
        if newest.isEmpty():
            break
        chosen_tables.append(newest)
    for old in held:
        old.unpersist()
    out = reduce(DataFrame.unionByName, chosen_tables)
    return out.select(*group_cols, F.col("rank").cast("int").alias("rank"), "point_id", "radius",
                      *(["v"] if keep_vectors else []))


def _sq_dist_to_literal(v: Column, c: list[float]) -> Column:
    """Squared distance from ``v`` to a constant vector, unrolled for codegen."""
    total = None
    for i, x in enumerate(c):
        d = v.getItem(i) - F.lit(float(x))
        total = d * d if total is None else total + d * d
    return total


def _farthest_first_overall(points: DataFrame, k: int, start: int | None, dim: int | None,
                            keep_vectors: bool) -> DataFrame:
    """Farthest-first of one set, with the chosen centers carried as constants in the plan.

    Each round is a single job over the cached points: every point's distance
    to its nearest chosen center is computed in place, and one row per task
    reaches the aggregate that picks the farthest point.
    """
    pts = points.select("point_id", "v").persist(StorageLevel.MEMORY_AND_DISK)
    at_start = pts if start is None else pts.where(F.col("point_id") == F.lit(start))
    first = at_start.agg(F.min_by(F.struct("point_id", "v"), "point_id")).first()[0]
    if first is None:
        empty = pts.isEmpty()
        pts.unpersist()
        if not empty:
            raise ValueError(f"start point {start} is not in the input")
        return _result_frame(points, [], keep_vectors)
    results = [(1, first["point_id"], None, list(first["v"]))]
    recent = [list(first["v"])]
    state = pts.withColumn("_base", F.lit(float("inf")))
    for rank in range(2, k + 1):
        near = [_sq_dist_to_literal(F.col("v"), c) for c in recent]
        d2 = F.least(F.col("_base"), *near) if near else F.col("_base")
        pick = F.min_by(F.struct("point_id", "v", "d2"), F.struct(-F.col("d2"), F.col("point_id")))
        best = state.where(~F.col("point_id").isin([r[1] for r in results])) \
            .select("point_id", "v", d2.alias("d2")).agg(pick).first()[0]
        if best is None:
            break
        if (rank - 1) % MATERIALIZE_EVERY == 0:
            # Fold the centers so far into a stored column, so later rounds
            # compare against new centers only and the plan stays small.
            state = storage.checkpoint(state.select("point_id", "v", d2.alias("_base")))
            recent = []
        results.append((rank, best["point_id"], math.sqrt(best["d2"]), list(best["v"])))
        recent.append(list(best["v"]))
    pts.unpersist()
    return _result_frame(points, results, keep_vectors)


def _result_frame(points: DataFrame, rows: list[tuple], keep_vectors: bool) -> DataFrame:
    schema = T.StructType([
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("point_id", T.LongType(), False),
        T.StructField("radius", T.DoubleType(), True),
        T.StructField("v", T.ArrayType(T.DoubleType()), True),
    ])
    payload = json.dumps([dict(zip(schema.names, r)) for r in rows])
    # The rows travel as one JSON literal, parsed on the JVM side.
    df = points.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(payload), T.ArrayType(schema))).alias("r")).select("r.*")
    return df if keep_vectors else df.drop("v")


def farthest_first(points: DataFrame, k: int, group_cols: list[str] | None = None,
                   start: int | None = None, dim: int | None = None,
                   keep_vectors: bool = False) -> DataFrame:
    """k farthest-first centers in each group of ``points``.

    Returns ``(*group_cols, rank, point_id, radius[, v])``: rank 1 is the
    group's smallest point_id (or ``start`` when there are no groups), each
    next rank the unchosen point whose distance to its nearest chosen center
    is largest, ties to the smallest id; ``radius`` is that distance when the
    point was chosen (null for rank 1).  A group yields min(k, size) rows and
    never repeats an id; point ids must be unique.  Groups compare exactly and
    a null group value is a group of its own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group_cols = list(group_cols or [])
    if start is not None and group_cols:
        raise ValueError("start applies to an ungrouped traversal only")
    storage.shared_dir(points.sparkSession)
    if group_cols:
        return _farthest_first_in_groups(points, k, group_cols, dim, keep_vectors)
    return _farthest_first_overall(points, k, start, dim, keep_vectors)


def k_center(points: DataFrame, k: int, start: int | None = None, dim: int | None = None) -> DataFrame:
    """k farthest-first centers: ``(rank, point_id, radius)``; empty input gives no rows."""
    return farthest_first(points, k, start=start, dim=dim)


def cover_radius(points: DataFrame, centers: DataFrame, dim: int | None = None) -> DataFrame:
    """Largest distance from a point to its nearest center: one row
    ``cover_radius``; ``centers`` (a bounded set) travels as one array value."""
    with_centers = attach_array(points, centers, ["v"], "_cs")
    nearest = F.array_min(F.transform("_cs", lambda c: sq_dist(F.col("v"), c["v"], dim)))
    return with_centers.agg(F.sqrt(F.max(nearest)).alias("cover_radius"))


def k_center_radius(points: DataFrame, k: int, start: int | None = None, dim: int | None = None) -> DataFrame:
    """Covering radius of the k farthest-first centers: ``(n_centers, radius)``.

    It is the distance of the point round k + 1 would choose, so it comes from
    one extra round; 0.0 when every point is a center or coincides with one.
    """
    ranked = farthest_first(points, k + 1, start=start, dim=dim)
    return ranked.agg(
        F.least(F.count("*"), F.lit(k)).cast("long").alias("n_centers"),
        F.coalesce(F.max(F.when(F.col("rank") == k + 1, F.col("radius"))), F.lit(0.0)).alias("radius"),
    )


def coreset(points: DataFrame, k: int, buckets: int, dim: int | None = None,
            bucket_col: Column | None = None) -> DataFrame:
    """Composable coreset: k farthest-first points inside each of ``buckets`` buckets.

    The bucket is the point's position in ascending point_id order modulo
    ``buckets`` (or ``bucket_col``).  Rows ``(bucket, rank, point_id, v)``; a
    bucket with fewer than k points gives all of them and empty buckets give
    nothing.
    """
    points = points.select("point_id", "v")
    bucketed = even_buckets(points, buckets) if bucket_col is None else \
        points.withColumn("bucket", bucket_col.cast("int"))
    return farthest_first(bucketed, k, ["bucket"], dim=dim, keep_vectors=True).select(
        "bucket", "rank", "point_id", "v")


def k_center_from_coreset(points: DataFrame, k: int, buckets: int, dim: int | None = None) -> DataFrame:
    """Distributed k-center: farthest-first over the union of per-bucket centers.

    Rows ``(rank, point_id, radius, cover_radius)``: radius is measured within
    the coreset, cover_radius over all points (the same on every row).
    """
    core = coreset(points, k, buckets, dim).select("point_id", "v")
    core = storage.checkpoint(core)
    chosen = farthest_first(core, k, dim=dim, keep_vectors=True)
    chosen = storage.checkpoint(chosen)
    cover = cover_radius(points, chosen, dim).withColumn("_one", F.lit(1))
    return chosen.withColumn("_one", F.lit(1)).join(F.broadcast(cover), "_one").select(
        "rank", "point_id", "radius", "cover_radius")


def k_center_per_group(points: DataFrame, k: int, group_col: str, dim: int | None = None) -> DataFrame:
    """Farthest-first centers computed separately in each group.

    Rows ``(group, rank, point_id, radius)``; null is a group of its own and a
    group with fewer than k points gives all of them.
    """
    return farthest_first(points, k, [group_col], dim=dim)


def refine_centers(points: DataFrame, centers: DataFrame, group_col: str, rounds: int = 10) -> DataFrame:
    """Move the given centers of every group to the means of their points, ``rounds`` times.

    ``centers`` is ``(group, center_id, v)``.  Every point goes to the nearest
    center of its group, ties to the smallest id; a center without points
    stays.  Rows ``(center_id, group, v, n_vectors, mean_distance)`` describe
    the last positions; groups without points or without centers give none,
    and a center of another dimension than its group's points is an error.
    """
    if rounds < 0:
        raise ValueError("rounds must be at least 0")
    points = points.select(group_col, "v").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = points.groupBy(group_col).agg(F.max(F.size("v")).alias("dim"))
    message = F.concat(F.lit("center "), F.col("center_id").cast("string"), F.lit(" has another dimension than its points"))
    current = storage.checkpoint(centers.join(sizes, group_col).where(
        F.when(F.size("v") != F.col("dim"), F.raise_error(message)).otherwise(F.lit(True))).select(
        group_col, "center_id", "v"))

    def nearest() -> DataFrame:
        sets = current.groupBy(group_col).agg(F.collect_list(F.struct("center_id", F.col("v").alias("at"))).alias("set"))
        scored = F.transform("set", lambda c: F.struct(sq_dist(F.col("v"), c["at"]).alias("d2"), c["center_id"].alias("id")))
        return points.join(sets, group_col).select("v", F.array_min(scored).alias("near")).select(
            F.col("near.id").alias("center_id"), F.sqrt("near.d2").alias("distance"), "v")

    for _ in range(rounds):
        means = nearest().select("center_id", F.posexplode("v").alias("i", "x")).groupBy("center_id", "i") \
            .agg(F.avg("x").alias("x")).groupBy("center_id") \
            .agg(F.sort_array(F.collect_list(F.struct("i", "x")))["x"].alias("mean"))
        current = storage.checkpoint(current.join(means, "center_id", "left").select(
            group_col, "center_id", F.coalesce("mean", "v").alias("v")))
    served = nearest().groupBy("center_id").agg(F.count("*").alias("n"), F.avg("distance").alias("mean_distance"))
    out = storage.checkpoint(current.join(served, "center_id", "left").select(
        "center_id", group_col, "v", F.coalesce("n", F.lit(0)).cast("long").alias("n_vectors"), "mean_distance"))
    points.unpersist()
    return out
