"""Python kernels that run inside Spark tasks.

These functions are shipped to the Python workers with the task itself
(pickled by value), so executors need no installed copy of the package.
They work on one partition or one bounded group at a time; Spark does the
partitioning and shuffling around them.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points held by one hull reduction task before it reduces them.
HULL_TASK_POINTS = 50_000


def _cross(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _hull_reduce(ids: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Indices of a superset of the convex hull vertices of the points.

    Equal locations keep only their smallest id.  Points strictly inside the
    octagon of the eight extreme points are dropped with vectorized tests,
    then a monotone chain that keeps collinear boundary points runs on the
    rest.
    """
    if len(ids) == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort((ids, y, x))
    xs, ys = x[order], y[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
    idx = order[first]
    if len(idx) <= 3:
        return idx
    px, py = x[idx], y[idx]
    extremes = [np.argmin(px), np.argmin(px + py), np.argmin(py), np.argmax(px - py),
                np.argmax(px), np.argmax(px + py), np.argmax(py), np.argmin(px - py)]
    poly = []
    for e in extremes:
        if not poly or poly[-1] != e:
            poly.append(e)
    if len(poly) > 1 and poly[0] == poly[-1]:
        poly.pop()
    if len(poly) >= 3:
        inside = np.ones(len(idx), dtype=bool)
        scale = max(float(np.ptp(px)), float(np.ptp(py)), 1e-300)
        for a, b in zip(poly, poly[1:] + poly[:1]):
            if px[a] == px[b] and py[a] == py[b]:
                continue
            c = _cross(px[a], py[a], px[b], py[b], px, py)
            inside &= c > 1e-9 * scale * scale
        idx = idx[~inside]
        px, py = x[idx], y[idx]
    if len(idx) <= 3:
        return idx
    # idx is still sorted by (x, y): monotone chain, popping only clockwise turns.
    pts = list(zip(px.tolist(), py.tolist(), range(len(idx))))

    def chain(seq):
        out = []
        for p in seq:
            while len(out) >= 2 and _cross(out[-2][0], out[-2][1], out[-1][0], out[-1][1], p[0], p[1]) < 0:
                out.pop()
            out.append(p)
        return out

    lower = chain(pts)
    upper = chain(reversed(pts))
    keep = sorted({p[2] for p in lower} | {p[2] for p in upper})
    return idx[np.array(keep, dtype=np.int64)]


def hull_partition(batches):
    """mapInPandas kernel: the hull candidates of one partition."""
    ids = np.zeros(0, dtype=np.int64)
    xs = np.zeros(0)
    ys = np.zeros(0)
    for pdf in batches:
        ids = np.concatenate([ids, pdf["point_id"].to_numpy(dtype=np.int64)])
        xs = np.concatenate([xs, pdf["x"].to_numpy(dtype=np.float64)])
        ys = np.concatenate([ys, pdf["y"].to_numpy(dtype=np.float64)])
        if len(ids) > 4 * HULL_TASK_POINTS:
            keep = _hull_reduce(ids, xs, ys)
            ids, xs, ys = ids[keep], xs[keep], ys[keep]
    keep = _hull_reduce(ids, xs, ys)
    yield pd.DataFrame({"point_id": ids[keep], "x": xs[keep], "y": ys[keep]})


def greedy_matching_local(ids: np.ndarray, vectors: np.ndarray, k: int) -> list[int]:
    """Greedy max-distance matching on a small in-memory set (ids ascending).

    Pairs are compared by squared distance, summed over coordinates left to
    right like the Spark expressions; ties go to the smallest (id_a, id_b).
    """
    m = len(ids)
    if k >= m:
        return [int(i) for i in ids]
    d2 = np.zeros((m, m))
    for j in range(vectors.shape[1]):
        diff = vectors[:, j][:, None] - vectors[:, j][None, :]
        d2 = d2 + diff * diff
    usable = np.triu(np.ones((m, m), dtype=bool), 1)
    picked: list[int] = []
    for _ in range(k // 2):
        masked = np.where(usable, d2, -1.0)
        flat = int(np.argmax(masked))
        a, b = divmod(flat, m)
        picked += [a, b]
        usable[[a, b], :] = False
        usable[:, [a, b]] = False
    if k % 2 == 1:
        rest = [i for i in range(m) if i not in set(picked)]
        picked.append(rest[0])
    return [int(ids[i]) for i in picked]


def _mean_distance(vectors: np.ndarray) -> float | None:
    m = len(vectors)
    if m < 2:
        return None
    total, count = 0.0, 0
    for i in range(m):
        for j in range(i + 1, m):
            d = vectors[i] - vectors[j]
            total += math.sqrt(float(sum(x * x for x in d)))
            count += 1
    return total / count



def matching_solver(k: int, group_cols: list[str], out_cols: list[str]):
    """applyInPandas kernel: greedy matching of one bounded group."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_id", kind="stable")
        ids = pdf["point_id"].to_numpy(dtype=np.int64)
        vecs = np.array([np.asarray(v, dtype=np.float64) for v in pdf["v"]])
        chosen = greedy_matching_local(ids, vecs, k)
        pos = {int(i): n for n, i in enumerate(ids)}
        avg = _mean_distance(vecs[[pos[c] for c in chosen]])
        out = pd.DataFrame({"rank": np.arange(1, len(chosen) + 1, dtype=np.int32),
                            "point_id": np.array(chosen, dtype=np.int64),
                            "avg_distance": [avg] * len(chosen)})
        for c in group_cols:
            out.insert(0, c, pdf[c].iloc[0])
        return out[out_cols]

    return solve


def _grouped_hull_reduce(frames: list[pd.DataFrame]) -> pd.DataFrame:
    pdf = pd.concat(frames, ignore_index=True)
    ids = pdf["point_id"].to_numpy(dtype=np.int64)
    xs, ys = pdf["x"].to_numpy(dtype=np.float64), pdf["y"].to_numpy(dtype=np.float64)
    groups = pdf.groupby("_gk", sort=False, dropna=False).indices.values()
    return pdf.iloc[np.concatenate([at[_hull_reduce(ids[at], xs[at], ys[at])] for at in groups])]


def grouped_hull_partition(batches):
    """mapInPandas kernel: the hull candidates of every group in one partition.

    The points held are reduced whenever they have doubled, so memory grows
    with the candidates and not with the partition.
    """
    held, rows, limit = [], 0, 4 * HULL_TASK_POINTS
    for pdf in batches:
        held.append(pdf)
        rows += len(pdf)
        if rows > limit:
            held = [_grouped_hull_reduce(held)]
            rows = len(held[0])
            limit = max(4 * HULL_TASK_POINTS, 2 * rows)
    if rows:
        yield _grouped_hull_reduce(held)


def heaviest_disk(axes: list[str]):
    """applyInArrow kernel: the cell of one square whose disk weighs the most uncovered points."""

    def weigh(table: pa.Table) -> pa.Table:
        at = np.stack([table[x].to_numpy() for x in axes], axis=1)
        inside, uncovered = table["inside"].to_numpy(), table["open"].to_numpy()
        own, others = at[inside], at[uncovered]
        weight, reach = table["weight"].to_numpy()[uncovered], table["reach"][0].as_py()
        total = np.zeros(len(own), np.int64)
        for first in range(0, len(own), 500):
            away = sum((own[first:first + 500, i:i + 1] - others[:, i]) ** 2 for i in range(len(axes)))
            total[first:first + 500] = (away <= reach * reach) @ weight
        ids = table["place"].to_numpy()[inside]
        best = np.lexsort((ids, -total))[:1]
        return pa.table({"guess": table["guess"].to_numpy()[:len(best)], "place": ids[best],
                         **{x: own[best, i] for i, x in enumerate(axes)}, "total": total[best]})

    return weigh


def _nodes(count: int) -> np.ndarray:
    """The Chebyshev nodes in [-1, 1]."""
    return np.cos((2 * np.arange(count) + 1) * np.pi / (2 * count))


def _shares(at: np.ndarray, count: int) -> np.ndarray:
    """What each node gets of a unit weight at ``at``, so that polynomials keep their sums."""
    order = np.arange(count)
    waves = np.cos(np.arccos(np.clip(at, -1, 1))[:, None] * order)
    waves[:, 0] /= 2
    return waves @ np.cos(order[:, None] * np.arccos(_nodes(count))) * (2 / count)


def node_weights(count: int, held: int = 200_000):
    """mapInArrow kernel: the weights ``w`` at ``s, t`` moved to the nodes of their cell, ``held`` rows at a time."""

    def reduced(table: pa.Table) -> pa.RecordBatch:
        level, cell, s, t, w = (table[c].to_numpy() for c in ("level", "cell", "s", "t", "w"))
        order = np.lexsort((cell, level))
        level, cell = level[order], cell[order]
        across, along = _shares(s[order], count) * w[order, None], _shares(t[order], count)
        starts = np.flatnonzero(np.r_[True, (level[1:] != level[:-1]) | (cell[1:] != cell[:-1])])
        sums = [(across[i:j].T @ along[i:j]).tobytes() for i, j in zip(starts, [*starts[1:], len(cell)])]
        return pa.record_batch({"level": level[starts], "cell": cell[starts], "weights": pa.array(sums, pa.binary())})

    def move(batches):
        kept, rows = [], 0
        for batch in batches:
            kept.append(batch)
            rows += len(batch)
            if rows >= held:
                yield reduced(pa.Table.from_batches(kept))
                kept, rows = [], 0
        if rows:
            yield reduced(pa.Table.from_batches(kept))

    return move


def added_weights(table: pa.Table) -> pa.Table:
    """applyInArrow kernel: the node weights of one cell, a row from each task that holds some of its points, added up."""
    total = sum(np.frombuffer(w.as_buffer()) for w in table["weights"])
    return table.slice(0, 1).select(["level", "cell"]).append_column("weights", pa.array([total.tobytes()], pa.binary()))


def node_distances(count: int):
    """mapInArrow kernel: the weighted distances between the nodes of cells that lie ``dx, dy`` cells apart."""

    def add(batches):
        x, y = (side.ravel() / 2 for side in np.meshgrid(_nodes(count), _nodes(count), indexing="ij"))
        for batch in batches:
            dx, dy, side = (batch[c].to_numpy() for c in ("dx", "dy", "side"))
            a, b = (np.stack([np.frombuffer(w.as_buffer()) for w in batch[c]]) if len(batch) else np.zeros((0, count**2))
                    for c in ("a_weights", "b_weights"))
            total = 0.0
            for i, j in set(zip(dx.tolist(), dy.tolist())):
                rows = (dx == i) & (dy == j)
                apart = np.sqrt((x[:, None] - x - i) ** 2 + (y[:, None] - y - j) ** 2)
                total += float((((a[rows] @ apart) * b[rows]).sum(axis=1) * side[rows]).sum())
            yield pa.record_batch({"total": pa.array([total], pa.float64())})

    return add


# Most places in a leaf of a tree over a block of places, and pairs of tree nodes judged at a time.
LEAF_PLACES = 24
JUDGED_PAIRS = 2**17


def _place_tree(places: pa.Table, depth: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The places in tree order, as rows x, y and weight, and for every level the boxes and weights of its nodes.

    A node's places are halved along the longer side of its box, so all leaves
    hold equally many; missing ones are filled up with copies that weigh nothing.
    """
    x, y, w = (places.column(c).to_numpy().astype(float) for c in ("x", "y", "w"))
    missing = -len(x) % 2**depth
    rows = np.stack([np.append(c, np.full(missing, fill)) for c, fill in ((x, x[0]), (y, y[0]), (w, 0.0))])
    for level in range(depth):
        nodes = rows.reshape(3, 2**level, -1)
        wide = np.ptp(nodes[0], axis=1) >= np.ptp(nodes[1], axis=1)
        order = np.argpartition(np.where(wide[:, None], nodes[0], nodes[1]), nodes.shape[2] // 2, axis=1)
        rows = np.take_along_axis(nodes, order[None], axis=2)
    levels = []
    for level in range(depth + 1):
        nodes = rows.reshape(3, 2**level, -1)
        boxes = np.stack([nodes[0].min(1), nodes[0].max(1), nodes[1].min(1), nodes[1].max(1)])
        levels.append((boxes, nodes[2].sum(1).astype(np.int64)))
    return np.ascontiguousarray(rows.reshape(3, 2**depth, -1).transpose(0, 2, 1)), levels


def _band(dx: np.ndarray, dy: np.ndarray, width: float) -> np.ndarray:
    return np.floor(np.sqrt(dx * dx + dy * dy) / width)


def _band_start(band: np.ndarray, width: float) -> np.ndarray:
    """The smallest squared distance in each band, as rounding has it."""
    start = (band * width) ** 2
    while (high := np.sqrt(start) / width >= band).any():
        start = np.where(high, np.nextafter(start, -1.0), start)
    while (low := np.sqrt(start) / width < band).any():
        start = np.where(low, np.nextafter(start, np.inf), start)
    return start


def _leaf_bands(places: tuple, leaves: tuple, low: np.ndarray, high: np.ndarray, width: float):
    """Bands and numbers of the pairs between the places of two leaves each, which lie in bands ``low`` to ``high``.

    Mostly one border between two bands is in question; then squared distances
    are compared with it.  The last axis runs over the pairs of leaves.
    """
    border = high * width
    two = (high == low + 1) & (border > 1e-150) & (border < 1e150)
    for some in np.array_split(np.flatnonzero(two), two.sum() // 1024 + 1):
        (ax, ay, aw), (bx, by, bw) = (p.take(n[some], 2) for p, n in zip(places, leaves))
        start, n, dx, dy = _band_start(high[some], width), np.zeros(len(some)), np.empty_like(bx), np.empty_like(by)
        for x, y, w in zip(ax, ay, aw):
            np.subtract(bx, x, dx)
            np.subtract(by, y, dy)
            dx *= dx
            dy *= dy
            dx += dy
            n += w * np.einsum("ik,ik->k", dx >= start, bw)
        yield high[some], n
        yield low[some], aw.sum(0) * bw.sum(0) - n
    for some in np.array_split(np.flatnonzero(~two), (~two).sum() // 1024 + 1):
        (ax, ay, aw), (bx, by, bw) = (p.take(n[some], 2) for p, n in zip(places, leaves))
        yield _band(ax[:, None] - bx, ay[:, None] - by, width).ravel(), (aw[:, None] * bw).ravel()


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each band once, with all its pairs."""
    bands, at = np.unique(np.concatenate([b for b, _ in found]).astype(np.int64), return_inverse=True)
    n = np.zeros(len(bands), np.int64)
    np.add.at(n, at, np.concatenate([n for _, n in found]).astype(np.int64))
    return bands, n


def pairs_between_blocks(width: float):
    """Counts the pairs of points of two blocks by distance band and in both orders, as ``(band, n)``.

    The pairs of a block with itself come in both orders anyway, with each point's own.

    Both blocks become trees of boxes.  If the nearest and the farthest
    distance between two boxes lie in one band, so do all their pairs; else
    their halves are judged, and in the end single places.  Rounding never
    turns a shorter distance into a longer one, so this is exact.
    """
    def count(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
        if not (len(a) and len(b)):
            return pa.table({"band": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        depth = max(0, math.ceil(math.log2(max(len(a), len(b)) / LEAF_PLACES)))
        (a_places, a_levels), (b_places, b_levels) = _place_tree(a, depth), _place_tree(b, depth)
        found, waiting = [], [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, i, j = waiting.pop()
            if len(i) > JUDGED_PAIRS:
                half = len(i) // 2
                waiting += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
                continue
            (a_boxes, a_weights), (b_boxes, b_weights) = a_levels[level], b_levels[level]
            a_left, a_right, a_low, a_high = a_boxes[:, i]
            b_left, b_right, b_low, b_high = b_boxes[:, j]
            x, y = (a_left - b_right, b_left - a_right), (a_low - b_high, b_low - a_high)
            nearest = _band(np.maximum(0, np.maximum(*x)), np.maximum(0, np.maximum(*y)), width)
            farthest = _band(np.minimum(*x), np.minimum(*y), width)
            one = nearest == farthest
            judged = [(nearest[one], a_weights[i[one]] * b_weights[j[one]])]
            i, j = i[~one], j[~one]
            if level == depth:
                judged += _leaf_bands((a_places, b_places), (i, j), nearest[~one], farthest[~one], width)
            elif len(i):
                waiting.append((level + 1, (2 * i[:, None] + [0, 0, 1, 1]).ravel(), (2 * j[:, None] + [0, 1, 0, 1]).ravel()))
            found = [_added_up(found + judged)]
        return pa.table({"band": found[0][0], "n": found[0][1] * (1 if key[0] == key[1] else 2)})

    return count
