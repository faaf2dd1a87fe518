"""Near-duplicate embedding vectors by a forest of random-projection trees.

Every tree splits the vectors again and again along random directions, at the
median of a bounded sample.  A vector close to a split goes down both sides,
so near neighbours seldom part, and several trees catch those that do.  All
vectors of a leaf are compared with each other by their exact cosine.

A leaf that outgrows one task is cut into blocks, and every pair of blocks is
a task of its own.  Equal vectors are compared once.  Links are counted, not
listed: of the leaves that two vectors share only the first one counts them,
and each leaf reports its connected components rather than its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.components import components
from dispersa.llm.stored import stored

TREES = 8
LEAF_VECTORS = 1000

# Vectors that the split points are taken from; all vectors are indexed.
SAMPLE_VECTORS = 20_000

# Sampled vectors that a median needs.  Nodes with fewer split where the last node above with enough would.
MEDIAN_VECTORS = 16

# Cosines that a task holds at a time.
COSINES_AT_ONCE = 1_000_000

_INDEXED = "vec_id long, copies long, v array<double>, leaves array<int>"
_FOUND = "vec_id long, root long, n_links long"


class Forest:
    """Split directions and thresholds for unit vectors of one length."""

    def __init__(self, sample: np.ndarray, depth: int, least_cosine: float, seed: int = 7):
        dim = sample.shape[1]
        self.depth = depth
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((TREES, dim, max(depth, 1)))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        # Half the usual distance, along a random direction, of two vectors at the threshold.
        self.overlap = 0.5 * math.sqrt(2 - 2 * least_cosine) / math.sqrt(dim)
        # The splits below the sampled levels depend on the sampled node only, so a deeper forest is hardly larger.
        self.sampled = min(depth, int(math.log2(max(len(sample) / MEDIAN_VECTORS, 1))))
        self.splits = np.zeros((TREES, 1 << self.sampled))
        self.lower_splits = np.zeros((TREES, 1 << self.sampled, depth - self.sampled))
        for tree in range(TREES):
            along = sample @ self.directions[tree]
            rows, nodes = np.arange(len(sample)), np.ones(len(sample), np.int64)
            for level in range(self.sampled + 1):
                order = np.argsort(nodes, kind="stable")
                found, first = np.unique(nodes[order], return_index=True)
                for node, part in zip(found, np.split(rows[order], first[1:])):
                    if level < self.sampled:
                        self.splits[tree, node] = np.median(along[part, level])
                    elif level < depth:
                        self.lower_splits[tree, node - (1 << level)] = np.median(along[part, level:], axis=0)
                if level < self.sampled:
                    rows, nodes = self._down(tree, level, along, rows, nodes)

    def _down(self, tree, level, along, rows, nodes):
        below = level - self.sampled
        splits = self.splits[tree, nodes] if below < 0 else \
            self.lower_splits[tree, (nodes >> below) - (1 << self.sampled), below]
        beyond = along[rows, level] - splits
        left, right = beyond <= self.overlap, beyond >= -self.overlap
        return np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of every leaf that each vector belongs to, by row and leaf."""
        found = []
        for tree in range(TREES):
            along = vectors @ self.directions[tree]
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                rows, nodes = self._down(tree, level, along, rows, nodes)
            found.append((rows, nodes - (1 << self.depth) + (tree << self.depth)))
        rows, leaves = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaves, rows))
        return rows[order], leaves[order].astype(np.int32)


def _matrix(column, dim: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _indexer(forest: Forest, dim: int):
    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, leaves = forest.leaves(_matrix(batch.column("v"), dim))
            border = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(border.astype(np.int32)), pa.array(leaves))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("copies"), batch.column("v"), lists],
                                             ["vec_id", "copies", "v", "leaves"])

    return index


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row of every component, after linking the rows ``a`` with the rows ``b``."""
    while True:
        ends = np.stack([roots[a], roots[b]])
        ends = ends[:, ends[0] != ends[1]]
        if not ends.size:
            return roots
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _comparer(dim: int, least_cosine: float):
    def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The smallest leaf that the rows of two padded leaf tables have in common."""
        none = np.iinfo(np.int32).max
        best = np.full(len(a), none, np.int32)
        for k in range(a.shape[1]):
            shared = (b == a[:, k:k + 1]).any(axis=1) & (a[:, k] >= 0)
            best = np.where(shared, np.minimum(best, a[:, k]), best)
        return best

    def compare(key, table):
        leaf, low, high = (k.as_py() for k in key)
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        table, ids = table.take(pa.array(order)), ids[order]
        vectors, copies = _matrix(table["v"], dim), table["copies"].to_numpy()
        block = table["block"].to_numpy()
        lists = table["leaves"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        leaves = np.full((len(ids), int(sizes.max())), -1, np.int32)
        leaves[np.arange(leaves.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        step = max(1, COSINES_AT_ONCE // len(ids))
        for at in range(0, len(ids), step):
            a, b = np.nonzero(vectors[at:at + step] @ vectors.T >= least_cosine)
            a += at
            kept = (a != b) & ((low == high) | (block[a] != block[b]))
            a, b = a[kept], b[kept]
            for part in range(0, len(a), 200_000):
                x, y = a[part:part + 200_000], b[part:part + 200_000]
                first = first_shared(leaves[x], leaves[y]) == leaf
                links += np.bincount(x[first], copies[y[first]], len(ids)).astype(np.int64)
            roots = _joined(roots, a, b)
        some = np.flatnonzero((links > 0) | (roots != np.arange(len(ids))))
        return pa.table({"vec_id": ids[some], "root": ids[roots[some]], "n_links": links[some]})

    return compare


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per input row of ``(vec_id, embedding)``.

    Vectors are linked when their cosine is at least ``least_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks that row.  Vectors that are null,
    empty, all zero, or hold null or non-finite numbers are linked with
    nothing, and so are rows without an id; vectors of different lengths are
    never linked.  Rows that repeat an id share a component.  Other columns,
    such as labels, are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf")) & ~F.isnan(norm)
    rows = stored(rows.select("vec_id", F.when(usable, F.transform("v", lambda x: x / norm)).alias("v")), "unit-vectors")
    classes = stored(rows.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")

    found = None
    for dim, n in sorted((r["dim"], r["n"]) for r in classes.groupBy(F.size("v").alias("dim")).agg(
            F.count("*").alias("n")).collect()):
        own = classes.where(F.size("v") == dim)
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("v").toArrow()
        depth = max(0, math.ceil(math.log2(n / LEAF_VECTORS)))
        forest = Forest(_matrix(sample["v"], dim), depth, least_cosine)
        indexed = stored(own.select("vec_id", "copies", "v").mapInArrow(
            _indexer(forest, dim), _INDEXED), "forest")
        sizes = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
            F.ceil(F.count("*") / (4 * LEAF_VECTORS)).cast("int").alias("blocks"))
        placed = indexed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf") \
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        links = placed.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
            .groupBy("leaf", "low", "high").applyInArrow(_comparer(dim, least_cosine), _FOUND)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = rows.sparkSession.createDataFrame([], _FOUND)
    found = stored(found, "vector-links")
    joined = components(found.where(F.col("vec_id") != F.col("root")), "vec_id", "root")
    counted = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = classes.join(counted, "vec_id", "left") \
        .join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    groups = stored(groups.select(
        "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
