"""Nearest other points, mean distances and centers with strays, against brute force on small point sets."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from dispersa.operators import doubling, neighbors, outliers, remoteness


def _points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, v array<double>")


def _crowd(seed, n):
    """A crowded spot, a wide cloud, repeated locations and a few far points."""
    rng = random.Random(seed)
    rows = [[rng.gauss(50, 0.001), rng.gauss(5, 0.001)] for _ in range(n // 2)]
    rows += [[rng.uniform(40, 60), rng.uniform(0, 10)] for _ in range(n // 3)]
    rows += [[50.0, 5.0]] * 20 + [[0.0, -0.0], [0.0, 0.0], [-900.0, 3.0], [1e6, 1e6], [1e6, 1e6 + 1]]
    return [(7 * i - 50, v) for i, v in enumerate(rows)]


@pytest.mark.parametrize("shared", [32, 2])
def test_nearest_other_point_equals_brute_force(spark, monkeypatch, shared):
    monkeypatch.setattr(neighbors, "SHARED_CELL", shared)
    rows = _crowd(1, 600)
    got = {r["point_id"]: r["distance"] for r in neighbors.nearest_other_point(_points(spark, rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for i, v in rows:
        assert got[i] == pytest.approx(min(math.dist(v, w) for j, w in rows if j != i), rel=1e-12)


def test_nearest_other_point_of_few_points(spark):
    def distances(rows, dim=2):
        return [tuple(r) for r in sorted(neighbors.nearest_other_point(_points(spark, rows), dim).collect())]

    assert distances([]) == []
    assert distances([(3, [1.0, 2.0])]) == [(3, None)]
    assert distances([(3, [1.0, 2.0]), (4, [1.0, 2.0])]) == [(3, 0.0), (4, 0.0)]
    assert distances([(3, [1.0, 2.0]), (4, [1.0, 5.0])]) == [(3, 3.0), (4, 3.0)]
    assert distances([(1, [0.0, 0.0, 1.0]), (2, [0.0, 0.0, 3.0]), (3, [9.0, 0.0, 3.0])], 3) == [(1, 2.0), (2, 2.0), (3, 9.0)]


@pytest.mark.parametrize("seed", range(20))
def test_merged_centers_keep_their_bound_over_many_batches(seed):
    """Batches that drift outwards, each as close to the centers as it can be without becoming one."""
    rng = random.Random(seed)
    k, seen, anchors, fillers, reach = 3, [], [], [], 0.0
    for b in range(40):
        new = [(b * 3 + i, [rng.choice([-1, 1]) * 1.3**b * rng.random(), rng.random()]) for i in range(3)]
        seen += new
        anchors, fillers, reach = doubling.merge_centers(anchors, fillers + new, k, reach)
        assert len(anchors) + len(fillers) == k
        # k + 1 points farthest-first: no k centers have less than half their last distance.
        far = [seen[0][1]]
        for _ in range(k):
            far.append(max((v for _, v in seen), key=lambda v: min(math.dist(v, c) for c in far)))
        least = min(math.dist(v, far[-1]) for v in far[:-1]) / 2
        assert max(min(math.dist(v, c) for _, c in anchors) for _, v in seen) <= min(2 * reach, 16 * least) + 1e-9


def test_merged_centers_of_equal_points():
    same = [(i, [1.0, 1.0]) for i in range(5)]
    assert doubling.merge_centers([], same, 3, 0.0) == (same[:1], same[1:3], 0.0)
    assert doubling.merge_centers([], [], 3, 0.0) == ([], [], 0.0)


def _radius(points, centers, z):
    away = sorted(min(math.dist(p, c) for c in centers) for p in points)
    return away[len(points) - z - 1] if z < len(points) else 0.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_centers_with_strays_are_within_factor_four(spark, seed):
    rng = random.Random(seed)
    middles = [(rng.uniform(0, 100), rng.uniform(0, 100)) for _ in range(3)]
    vectors = [[x + rng.gauss(0, 1), y + rng.gauss(0, 1)] for x, y in middles for _ in range(8)]
    vectors += [[1e4 * rng.random(), -1e4 * rng.random()] for _ in range(3)]
    rows = [(i * 4, v) for i, v in enumerate(vectors)]
    got = outliers.k_center_with_outliers(_points(spark, rows).repartition(3), 3, 3).collect()
    best = min(_radius(vectors, c, 3) for c in itertools.combinations(vectors, 3))
    chosen = [dict(rows)[r["point_id"]] for r in got]
    assert len({r["point_id"] for r in got}) == 3 and len({(r["radius"], r["n_outliers"]) for r in got}) == 1
    assert got[0]["radius"] == pytest.approx(_radius(vectors, chosen, 3)) and got[0]["n_outliers"] <= 3
    assert got[0]["radius"] <= 4 * best


def test_centers_with_strays_of_few_places(spark):
    rows = [(i, [1.0, 1.0]) for i in range(5)] + [(i, [2.0, 2.0]) for i in range(5, 9)] + [(9, [50.0, 0.0])]
    got = outliers.k_center_with_outliers(_points(spark, rows), 2, 1).collect()
    assert sorted(map(tuple, got)) == [(0, 0.0, 1), (5, 0.0, 1)]
    assert len(outliers.k_center_with_outliers(_points(spark, rows), 4, 0).collect()) == 4
    assert outliers.k_center_with_outliers(_points(spark, rows), 20).count() == 10
    assert outliers.k_center_with_outliers(_points(spark, []), 2).count() == 0


@pytest.mark.parametrize("error", [0.01, 0.1])
def test_mean_distances_keep_the_guaranteed_error(spark, error):
    rng = random.Random(5)
    rows = _crowd(2, 300)[:-4] + [(9000 + i, [50 + rng.expovariate(2), 5.0]) for i in range(60)] + [(9999, [80.0, -7.0])]
    got = dict(map(tuple, remoteness.mean_distance_per_point(_points(spark, rows).repartition(3), error).collect()))
    want = {i: sum(math.dist(v, w) for _, w in rows) / (len(rows) - 1) for i, v in rows}
    assert got.keys() == want.keys()
    assert max(abs(got[i] / want[i] - 1) for i in want) <= error


def test_mean_distances_of_few_points(spark):
    def means(rows, dim=2):
        return [tuple(r) for r in sorted(remoteness.mean_distance_per_point(_points(spark, rows), dim=dim).collect())]

    assert means([]) == []
    assert means([(3, [1.0, 2.0])]) == [(3, None)]
    assert means([(3, [0.1, 0.7]), (4, [0.1, 0.7]), (5, [0.1, 0.7])]) == [(3, 0.0), (4, 0.0), (5, 0.0)]
    line = means([(1, [0.0, 0.0, 1.0]), (2, [0.0, 0.0, 3.0]), (3, [0.0, 0.0, 9.0])], 3)
    assert [m for _, m in line] == pytest.approx([5.0, 4.0, 7.0], rel=0.01)
    assert remoteness.average_distance(_points(spark, [(3, [1.0, 2.0]), (4, [4.0, 6.0])])).first()[0] == pytest.approx(5.0, rel=0.01)
