"""Positions of rows in a sorted table or group, counted without a global task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispersa import storage


def with_positions(rows: DataFrame, order_by: Sequence[str], group_cols: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """``rows`` with each row's position in its group, from 0, by ascending ``order_by``.

    One range sort deals the rows out by (group, order), so a large group lies
    in many tasks.  A position is the row's place among its group's rows in its
    task plus the rows of that group in earlier tasks; only those counts, one
    per group and task, are summed in order.  Null is a group of its own, and
    rows that are equal in ``order_by`` get different positions.
    """
    placed = storage.checkpoint(rows.orderBy(*group_cols, *order_by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*group_cols, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_part").alias("_g_part"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = reduce(lambda a, c: a & placed[c].eqNullSafe(parts[f"_g_{c}"]), group_cols, placed["_part"] == parts["_g_part"])
    return placed.join(parts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))


def even_buckets(points: DataFrame, buckets: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """``points`` with a column ``bucket``: the position by ascending point_id, modulo ``buckets``.

    Whatever pattern the ids have, two buckets of a group differ by at most one point.
    """
    if buckets < 1:
        raise ValueError("L must be at least 1")
    placed = with_positions(points, ["point_id"], group_cols, "bucket")
    return placed.withColumn("bucket", F.pmod("bucket", F.lit(buckets)).cast("int"))
