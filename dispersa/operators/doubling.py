"""Centers of a growing point set that never lose what they covered before.

Some of the k centers are anchors, which lie farther apart than ``reach``; every
point seen so far is within twice that of an anchor, or of a point that a batch
was reduced to.  A new point farther than ``reach`` from all anchors becomes one
too.  Too many anchors prove that k centers need a larger radius, so the reach
at least doubles and close anchors are merged (Charikar, Chekuri, Feder and
Motwani).  What the merges add up to stays below twice the last reach, however
many batches there were.
"""

from __future__ import annotations

import math
from itertools import combinations

Point = tuple[int, list[float]]


def _apart(points: list[Point], reach: float) -> list[Point]:
    """The points in order, without those within ``reach`` of an earlier one."""
    kept: list[Point] = []
    for p in points:
        if all(math.dist(p[1], q[1]) > reach for q in kept):
            kept.append(p)
    return kept


def merge_centers(anchors: list[Point], others: list[Point], k: int, reach: float) -> tuple[list[Point], list[Point], float]:
    """``(anchors, fillers, reach)`` after ``others`` arrived; a few times k points at most.

    With ``others`` holding k farthest-first points of a batch, every point ever
    seen lies within 10 times the best radius that k centers have for all of them.
    Fillers are the farthest of the remaining points, up to k centers in all.
    """
    kept = _apart(anchors + others, reach)
    while len(kept) > k:
        # These k + 1 points need a radius of half the smallest distance among them.
        closest = min(math.dist(p[1], q[1]) for p, q in combinations(kept[:k + 1], 2))
        reach = max(2 * reach, closest)
        kept = _apart(kept, reach)
    ids = {i for i, _ in kept}
    away = {i: (min(math.dist(v, w) for _, w in kept), -i, v) for i, v in anchors + others if i not in ids}
    fillers: list[Point] = []
    while away and len(kept) + len(fillers) < k:
        i = max(away, key=lambda p: away[p][:2])
        at = away.pop(i)[2]
        fillers.append((i, at))
        away = {p: (min(d, math.dist(v, at)), order, v) for p, (d, order, v) in away.items()}
    return kept, fillers, reach
