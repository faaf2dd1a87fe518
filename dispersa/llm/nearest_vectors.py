"""Approximate nearest neighbours through a few stable projections.

Each vector is projected on ``PROJECTIONS`` random directions of normal
numbers.  The squared distance of two projections, divided by that of the
vectors, follows a chi-square law whatever the vectors are.  So once the next
projection lies far enough from the query's, a nearer neighbour than those
found is unlikely to follow, and the search stops.

A kd-tree over the projections deals the vectors out to leaves.  Every query
searches its own leaf first and then only the leaves whose boxes do not pass
the stopping test.  Inside a leaf, vectors are verified by their true distance
in the order of their projections.  Leaves with many vectors or many queries
are cut into blocks, so the memory of a task is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispersa.llm.stored import stored

PROJECTIONS = 8

# Chance that the test stops the search before a given nearest neighbour.
MISSED = 0.01

LEAF_VECTORS = 4000
BLOCK_QUERIES = 4000

# Vectors that the tree's splits are taken from, and its greatest depth; all vectors are indexed.
SAMPLE_VECTORS = 20_000
DEEPEST = 10

VERIFIED_AT_ONCE = 256

_FOUND = "query_id long, vec_id long, score double"


def chi_square_limit(freedom: int, chance: float) -> float:
    """The value that a chi-square variable of an even ``freedom`` exceeds with this chance."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 2
        beyond = math.exp(-half / 2) * sum((half / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (half, high) if beyond > chance else (low, half)
    return high


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


class ProjectedTree:
    """Projections of vectors and a kd-tree that halves a sample of them again and again."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int = 5):
        self.directions = np.random.default_rng(seed).standard_normal((sample.shape[1], PROJECTIONS))
        self.depth = depth
        self.axis, self.border = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        projected, nodes = self.project(sample), np.ones(len(sample), np.int64)
        for level in range(depth):
            for node in range(1 << level, 2 << level):
                own = projected[nodes == node]
                if len(own):
                    self.axis[node] = np.argmax(np.ptp(own, axis=0))
                    self.border[node] = np.median(own[:, self.axis[node]])
            nodes = self._down(projected, nodes)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def _down(self, projected: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 2 * nodes + (projected[np.arange(len(nodes)), self.axis[nodes]] > self.border[nodes])

    def leaves(self, projected: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(projected), np.int64)
        for _ in range(self.depth):
            nodes = self._down(projected, nodes)
        return nodes - (1 << self.depth)


def _indexer(tree: ProjectedTree, dim: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = tree.project(_matrix(batch.column("v"), dim))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * PROJECTIONS)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.ListArray.from_arrays(offsets, pa.array(projected.ravel())),
                pa.array(tree.leaves(projected).astype(np.int32))], [*batch.schema.names, "projected", "leaf"])

    return index


def _visitor(boxes: np.ndarray, limit: float):
    """Emits, for every query, the other leaves that may hold a nearer neighbour."""
    leaf, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1:1 + PROJECTIONS], boxes[:, 1 + PROJECTIONS:]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column("projected"), PROJECTIONS)
            reach = limit * batch.column("reached").to_numpy(zero_copy_only=False) ** 2
            away = np.zeros((len(at), len(leaf)))
            for axis in range(PROJECTIONS):
                x = at[:, axis:axis + 1]
                away += np.maximum(0, np.maximum(low[:, axis] - x, x - high[:, axis])) ** 2
            own = batch.column("leaf").to_numpy()
            query, box = np.nonzero((away <= reach[:, None]) & (leaf != own[:, None]))
            kept = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in ("vec_id", "v", "projected", "reached")),
                                              pa.array(leaf[box])], ["vec_id", "v", "projected", "reached", "leaf"])

    return visit


def _searcher(dim: int, k: int, limit: float):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, table = vectors["vec_id"].to_numpy(), _matrix(vectors["v"], dim)
        projected = _matrix(vectors["projected"], PROJECTIONS)
        found = []
        for query, v, at, reached in zip(queries["vec_id"].to_pylist(), _matrix(queries["v"], dim),
                                         _matrix(queries["projected"], PROJECTIONS), queries["reached"].to_pylist()):
            away = ((projected - at) ** 2).sum(axis=1)
            away[ids == query] = np.inf
            order = np.argsort(away)[:len(away) - int((ids == query).sum())]
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            for first in range(0, len(order), VERIFIED_AT_ONCE):
                if away[order[first]] > limit * reached ** 2:
                    break
                rows = order[first:first + VERIFIED_AT_ONCE]
                best_ids = np.concatenate([best_ids, ids[rows]])
                best = np.concatenate([best, np.sqrt(((table[rows] - v) ** 2).sum(axis=1))])
                nearest = np.lexsort((best_ids, best))[:k]
                best_ids, best = best_ids[nearest], best[nearest]
                if len(best) == k:
                    reached = min(reached, best[-1])
            found.append((np.full(len(best), query), best_ids, best))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def _searched(queries: DataFrame, indexed: DataFrame, dim: int, k: int, limit: float) -> DataFrame:
    """The best ``k`` vectors that every query finds in the leaf it was sent to."""
    asked = queries.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("parts"))
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_VECTORS).cast("int").alias("blocks")).join(asked, "leaf")
    sizes = stored(sizes, "leaf-sizes")
    sent = queries.join(sizes, "leaf").select(
        F.col("leaf").alias("leaf"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
        *[F.col(c).alias(c) for c in ("vec_id", "v", "projected", "reached")])
    held = indexed.join(sizes, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "vec_id", "v", "projected")
    key = ["leaf", "block", "part"]
    found = sent.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(
        _searcher(dim, k, limit), _FOUND)
    return stored(found, "neighbours-found")


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors of every query.

    Queries are the rows of ``(vec_id, embedding)`` for which the column
    expression ``is_query`` holds; all other rows are searched.  ``score`` is
    the Euclidean distance, ranks begin at 1, and ties go to the smaller id.
    Each neighbour is found with a chance of about 99%.  Rows without an id and
    vectors that are null, empty, all zero or hold null or non-finite numbers
    take no part; vectors of different lengths are never compared.  Equal rows
    count once, and an id with several vectors is as near as the nearest one.
    """
    norm = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf")) & ~F.isnan(norm)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    # Beyond k + 1 equal vectors, further copies are never among the nearest.
    copies = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    rows = stored(rows.withColumn("copy", copies).where((F.col("copy") <= k + 1) | F.col("asks")), "vectors")
    limit = chi_square_limit(PROJECTIONS, MISSED)
    searches = []
    for dim, n in sorted(map(tuple, rows.groupBy(F.size("v")).count().collect())):
        own = rows.where(F.size("v") == dim)
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("v").toArrow()
        depth = min(DEEPEST, max(0, math.ceil(math.log2(n / LEAF_VECTORS))))
        tree = ProjectedTree(_matrix(sample["v"], dim), depth)
        schema = f"vec_id long, v {own.schema['v'].dataType.simpleString()}, asks boolean, copy int, projected array<double>, leaf int"
        everything = stored(own.mapInArrow(_indexer(tree, dim), schema), "projected-vectors")
        indexed = everything.where(F.col("copy") <= k + 1)
        queries = everything.where("asks").select("vec_id", "v", "projected", "leaf", F.lit(float("inf")).alias("reached"))
        first = _searched(queries, indexed, dim, k, limit)
        scores = F.array_sort(F.collect_list("score"))  # k from each block of one leaf.
        reached = first.groupBy("query_id").agg(F.get(scores, F.lit(k - 1)).alias("far"))
        sides = [f(F.col("projected")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(PROJECTIONS)]
        # One box per leaf, 2 ** DEEPEST at the most.
        boxes = np.array(indexed.groupBy("leaf").agg(*sides).collect(), float)
        onward = queries.drop("reached").join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "v", "projected", "leaf", F.coalesce("far", F.lit(float("inf"))).alias("reached"))
        onward = stored(onward.mapInArrow(_visitor(boxes, limit), schema.split(", asks")[0] + (
            ", projected array<double>, reached double, leaf int")), "leaves-to-visit")
        searches += [first, _searched(onward, indexed, dim, k, limit)]
    if not searches:
        searches = [rows.sparkSession.createDataFrame([], _FOUND)]
    found = searches[0]
    for more in searches[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
