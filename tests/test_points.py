"""Point parsing, distances, centers and diversity, checked against brute force.

Inputs are small point sets built here: a rectangle with an interior point
and a duplicate, random sets with many ties, and dirty lines.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dispersa.operators import boxes, centers, distance, distance_sum, diversity, kernels, positions
from dispersa.operators.kernels import greedy_matching_local
from dispersa.sources.points import (classify_vectors, current_pickups, invalid_point_lines,
                                     pickup_points, read_points)

RECT = [(0, [0.0, 0.0]), (1, [4.0, 0.0]), (2, [4.0, 3.0]), (3, [0.0, 3.0]), (4, [2.0, 1.0]), (5, [0.0, 0.0])]


def _points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, v array<double>")


def _brute_diameter(rows):
    best = (0.0, None, None)
    for (i, a), (j, b) in itertools.combinations(sorted(rows), 2):
        d = math.dist(a, b)
        if d > best[0] or (d == best[0] and best[1] is None):
            best = (d, i, j)
    return best


def _brute_greedy(rows, k):
    ids = np.array([i for i, _ in sorted(rows)])
    vecs = np.array([v for _, v in sorted(rows)])
    return greedy_matching_local(ids, vecs, k)


def test_rectangle_diameter_and_average(spark):
    pts = _points(spark, RECT)
    row = diversity.diameter_exact(pts, 2).first()
    assert (row["diameter"], row["id_a"], row["id_b"]) == (5.0, 0, 2)
    avg = distance.average_pairwise_distance(pts, 2).first()
    assert round(avg["avg_distance"], 6) == 3.224337 and avg["n_pairs"] == 15
    blocks = distance.average_pairwise_distance(pts, 2, method="blocks").first()
    assert abs(blocks["avg_distance"] - avg["avg_distance"]) < 1e-12


def test_average_distance_by_cells_equals_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    at = np.concatenate([rng.normal(50, 0.1, (1500, 2)), rng.uniform(49, 51, (1500, 2)), np.full((200, 2), 50.25), [[0.0, 0.0]]])
    pts = _points(spark, [(i, [float(x), float(y)]) for i, (x, y) in enumerate(at)])
    # Small limits, so that few points already take many cells.
    monkeypatch.setattr(distance, "ALL_PAIRS_POINTS", 100)
    monkeypatch.setattr(distance_sum, "COMPARED", 2000)
    monkeypatch.setattr(distance, "all_pairs", None)
    row = distance.average_pairwise_distance(pts, 2).first()
    n = len(at)
    want = sum(np.sqrt(((at[i + 1:] - at[i]) ** 2).sum(axis=1)).sum() for i in range(n)) / (n * (n - 1) // 2)
    assert row["avg_distance"] == pytest.approx(want, rel=1e-11) and row["n_pairs"] == n * (n - 1) // 2
    same = _points(spark, [(i, [2.0, 2.0]) for i in range(101)])
    assert distance.average_pairwise_distance(same, 2).first()["avg_distance"] == 0.0


def test_single_point_and_identical_points(spark):
    one = _points(spark, [(7, [1.0, 1.0])])
    row = diversity.diameter_exact(one, 2).first()
    assert row["diameter"] == 0.0 and row["id_a"] is None
    assert distance.average_pairwise_distance(one, 2).first()["avg_distance"] is None
    same = _points(spark, [(i, [2.0, 2.0]) for i in (3, 1, 2, 0)])
    row = diversity.diameter_exact(same, 2).first()
    assert (row["diameter"], row["id_a"], row["id_b"]) == (0.0, 0, 1)
    assert [r["point_id"] for r in diversity.diverse_matching(same, 2, 2).orderBy("rank").collect()] == [0, 1]


def test_identical_points_in_several_partitions(spark):
    same = _points(spark, [(i, [2.0, 2.0]) for i in (3, 1, 2, 0, 9, 7)]).repartition(3)
    row = diversity.diameter_exact(same, 2).first()
    assert (row["diameter"], row["id_a"], row["id_b"]) == (0.0, 0, 1)


def test_pairwise_distances_methods_agree(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(0, 5)), float(rng.randint(0, 5))]) for i in range(40)]
    pts = _points(spark, rows)
    a = sorted(distance.pairwise_distances(pts, 2, "broadcast").collect())
    b = sorted(distance.pairwise_distances(pts, 2, "blocks").collect())
    assert len(a) == 40 * 39 // 2 and a == b
    assert all(r["id_a"] < r["id_b"] for r in a)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hull_diameter_matches_brute_force_with_ties(spark, seed, monkeypatch):
    # A tiny limit splits the cells again and again.
    monkeypatch.setattr(boxes, "COMPARED", 4)
    rng = random.Random(seed)
    rows = [(rng.randint(-50, 10**6), [float(rng.randint(0, 6)), float(rng.randint(0, 6))]) for _ in range(300)]
    rows = list({i: v for i, v in rows}.items())
    pts = _points(spark, rows).repartition(5)
    row = diversity.diameter_exact(pts, 2).first()
    d, i, j = _brute_diameter(rows)
    assert (row["diameter"], row["id_a"], row["id_b"]) == (pytest.approx(d, abs=0), i, j)


@pytest.mark.parametrize("seed", [4, 5])
def test_diverse_matching_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, [float(rng.randint(0, 4)), float(rng.randint(0, 4))]) for i in range(60)]
    pts = _points(spark, rows).repartition(4)
    for k in (1, 2, 5, 6):
        got = [r["point_id"] for r in diversity.diverse_matching(pts, k, 2).orderBy("rank").collect()]
        assert got == _brute_greedy(rows, k)


@pytest.mark.parametrize("seed", [6, 7])
def test_matching_in_three_dimensions_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, [float(rng.randint(0, 3)) for _ in range(3)]) for i in range(50)]
    pts = _points(spark, rows).repartition(3)
    for k in (1, 2, 3, 6, 7):
        got = [r["point_id"] for r in diversity.diverse_matching(pts, k, 3).orderBy("rank").collect()]
        assert got == _brute_greedy(rows, k)
        unrolled = [r["point_id"] for r in diversity.diverse_matching(pts, k, None).orderBy("rank").collect()]
        assert unrolled == got


@pytest.mark.parametrize("dim", [1, 3, 10])
def test_boxes_find_the_diameter_and_rule_out_most_pairs(spark, monkeypatch, dim):
    monkeypatch.setattr(boxes, "COMPARED", 20_000)
    rng = random.Random(dim)
    rows = [(i, [rng.gauss(0, 1) ** 3 for _ in range(dim)]) for i in range(900)]
    rows += [(i + 5000, v) for i, v in rows[:50]]
    row = diversity.diameter_exact(_points(spark, rows).repartition(4), dim).first()
    want = _brute_diameter(rows)
    assert (row["diameter"], row["id_a"], row["id_b"]) == (pytest.approx(want[0], rel=1e-12), *want[1:])
    flat = spark.createDataFrame([(i, *v) for i, v in rows], ["point_id", *[f"x{i}" for i in range(dim)]])
    pairs, held = boxes.remaining_pairs(flat, [f"x{i}" for i in range(dim)], len(rows))
    sizes = {r["cell"]: r["count"] for r in held.groupBy("cell").count().collect()}
    # Boxes say less about distances the more axes there are.
    assert sum(sizes[r["a"]] * sizes[r["b"]] for r in pairs.collect()) < len(rows) ** 2 / (40 if dim < 10 else 1.1)


def test_diameter_per_group_matches_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        g = rng.choice(["hot", "hot", "hot", "b", None, "B"])
        rows.append((i, [float(rng.randint(0, 9)), float(rng.randint(0, 9))], g))
    rows += [(1000, [1.0, 1.0], "single"), (1001, [2.0, 2.0], "same"), (1003, [2.0, 2.0], "same"),
             (1002, [2.0, 2.0], "same")]
    df = spark.createDataFrame(rows, "point_id long, v array<double>, g string").repartition(6)
    got = {r["g"]: (r["diameter"], r["id_a"], r["id_b"]) for r in diversity.diameter_per_group(df, "g").collect()}
    for g in {r[2] for r in rows}:
        members = [(i, v) for i, v, gg in rows if gg == g]
        d, a, b = _brute_diameter(members)
        if len(members) >= 2 and d == 0.0:
            a, b = sorted(i for i, _ in members)[:2]
        assert got[g] == (d, a, b), g


def test_hull_candidates_of_groups_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(kernels, "HULL_TASK_POINTS", 100)
    reduced, sizes = kernels._grouped_hull_reduce, []

    def measured(frames):
        sizes.append(sum(map(len, frames)))
        return reduced(frames)

    monkeypatch.setattr(kernels, "_grouped_hull_reduce", measured)
    at = np.random.default_rng(1).uniform(size=(10_000, 2))
    rows = pd.DataFrame({"_gk": np.where(np.arange(10_000) % 3 == 0, "a", None), "point_id": np.arange(10_000), "x": at[:, 0], "y": at[:, 1]})
    found = pd.concat(kernels.grouped_hull_partition(rows[i:i + 50] for i in range(0, 10_000, 50)))
    assert max(sizes) <= 450
    assert set(found["point_id"]) == set(reduced([rows])["point_id"])


def test_matching_fixture(spark):
    pts = _points(spark, RECT)
    assert [r["point_id"] for r in diversity.diverse_matching(pts, 3, 2).orderBy("rank").collect()] == [0, 2, 1]
    assert [r["point_id"] for r in diversity.diverse_matching(pts, 4, 2).orderBy("rank").collect()] == [0, 2, 1, 3]
    assert [r["point_id"] for r in diversity.diverse_matching(pts, 10, 2).orderBy("rank").collect()] == list(range(6))


def test_k_center_fixture_and_laws(spark):
    pts = _points(spark, RECT)
    ranked = centers.k_center(pts, 4, dim=2).orderBy("rank").collect()
    assert [r["point_id"] for r in ranked] == [0, 2, 1, 3]
    assert ranked[0]["radius"] is None and ranked[1]["radius"] == 5.0
    all_rows = centers.k_center(pts, 10, dim=2).orderBy("rank").collect()
    assert sorted(r["point_id"] for r in all_rows) == list(range(6))
    assert all_rows[-1]["point_id"] == 5 and all_rows[-1]["radius"] == 0.0
    radii = [r["radius"] for r in all_rows[1:]]
    assert radii == sorted(radii, reverse=True)
    assert centers.k_center_radius(pts, 4, dim=2).first()["radius"] == pytest.approx(math.sqrt(5))
    assert centers.k_center_radius(pts, 6, dim=2).first()["radius"] == 0.0
    started = centers.k_center(pts, 2, start=4, dim=2).orderBy("rank").collect()
    assert [r["point_id"] for r in started] == [4, 2]
    with pytest.raises(ValueError):
        centers.k_center(pts, 2, start=99, dim=2)


def test_grouped_traversal_equals_per_group_runs(spark):
    rng = random.Random(9)
    rows = [(i, [rng.random(), rng.random()], rng.choice(["a", "b", None, "A"])) for i in range(80)]
    df = spark.createDataFrame(rows, "point_id long, v array<double>, base_code string")
    grouped = centers.k_center_per_group(df, 4, "base_code", 2).collect()
    for g in ["a", "b", None, "A"]:
        sub = df.where(df.base_code.isNull() if g is None else df.base_code == g).select("point_id", "v")
        want = [r["point_id"] for r in centers.k_center(sub, 4, dim=2).orderBy("rank").collect()]
        got = [r["point_id"] for r in sorted((r for r in grouped if r["base_code"] == g), key=lambda r: r["rank"])]
        assert got == want


def test_coreset_with_one_bucket_equals_k_center(spark):
    pts = _points(spark, RECT)
    core = [(r["bucket"], r["rank"], r["point_id"]) for r in centers.coreset(pts, 3, 1, 2).collect()]
    kc = [(0, r["rank"], r["point_id"]) for r in centers.k_center(pts, 3, dim=2).collect()]
    assert sorted(core) == sorted(kc)
    two = centers.coreset(pts, 3, 2, 2).collect()
    assert sorted((r["bucket"], r["point_id"]) for r in two) == [(0, 0), (0, 2), (0, 4), (1, 1), (1, 3), (1, 5)]


def test_coreset_buckets_are_even_whatever_the_ids(spark):
    # All ids leave the same remainder, so only positions can spread them.
    rows = [(4 * i + 8, [float(i % 7), float(i % 5)]) for i in range(50)]
    placed = positions.even_buckets(_points(spark, rows).repartition(6), 4).collect()
    assert {r["point_id"]: r["bucket"] for r in placed} == {i: n % 4 for n, (i, _) in enumerate(rows)}
    core = centers.coreset(_points(spark, rows), 3, 4, 2).collect()
    assert sorted((r["bucket"], r["rank"]) for r in core) == [(b, r) for b in range(4) for r in (1, 2, 3)]


def test_positions_within_groups_and_ties(spark):
    rng = random.Random(21)
    rows = [(rng.randint(0, 9), rng.choice(["hot", "hot", "hot", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "x int, g string").repartition(5)
    got = positions.with_positions(df, ["x"], ["g"]).collect()
    for g in ("hot", "b", None):
        xs = [r["x"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["position"])]
        assert sorted(r["position"] for r in got if r["g"] == g) == list(range(len(xs)))
        assert xs == sorted(x for x, gg in rows if gg == g)
    assert positions.with_positions(df.limit(0), ["x"]).count() == 0


def test_one_group_equals_the_ungrouped_traversal(spark):
    rng = random.Random(11)
    rows = [(i, [rng.random(), rng.random()], "all") for i in range(80)]
    df = spark.createDataFrame(rows, "point_id long, v array<double>, g string")
    want = sorted(centers.farthest_first(df, 20, dim=2).collect())
    got = sorted(centers.farthest_first(df, 20, ["g"], dim=2).drop("g").collect())
    assert got == want


def test_sampled_and_center_diameters_are_bounded(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(0, 1)]) for i in range(200)]
    pts = _points(spark, rows)
    d = _brute_diameter(rows)[0]
    for seed in (1, 2, 3):
        s = distance.sampled_diameter(pts, 5, seed, 2).first()["diameter"]
        assert d / 2 - 1e-12 <= s <= d + 1e-12
    kc = diversity.diameter_of_centers(pts, 5, 2).first()["diameter"]
    assert d / 2 - 1e-12 <= kc <= d + 1e-12
    assert diversity.diameter_of_centers(pts, 1, 2).first()["diameter"] == 0.0


def test_sample_points_is_exact_size_and_repeatable(spark):
    pts = _points(spark, RECT)
    a = sorted(r["point_id"] for r in distance.sample_points(pts, 3, 7).collect())
    b = sorted(r["point_id"] for r in distance.sample_points(pts.repartition(3), 3, 7).collect())
    assert a == b and len(set(a)) == 3
    with pytest.raises(Exception, match="cannot sample 7 points"):
        distance.sample_points(pts, 7).collect()


def test_nearest_center_ties_and_counts(spark):
    pts = _points(spark, RECT)
    cs = spark.createDataFrame([(20, [2.0, 0.0]), (10, [2.0, 3.0]), (30, [9.0, 9.0])], "center_id long, v array<double>")
    near = {r["point_id"]: (r["center_id"], r["distance"]) for r in distance.nearest_center(pts, cs, 2).collect()}
    assert near[4] == (20, 1.0)
    per = {r["center_id"]: (r["n_points"], r["max_distance"]) for r in distance.points_per_center(pts, cs, 2).collect()}
    assert per[30] == (0, None) and sum(n for n, _ in per.values()) == 6
    cross = distance.cross_distances(pts, cs, 2).collect()
    assert len(cross) == 18


def test_maximize_diversity_small_cases(spark):
    pts = _points(spark, RECT)
    all_rows = diversity.maximize_diversity(pts, 10, 1, 2).orderBy("rank").collect()
    assert [r["point_id"] for r in all_rows] == list(range(6))
    sel = diversity.maximize_diversity(pts, 3, 2, 2).orderBy("rank").collect()
    assert len(sel) == 3 and len({r["point_id"] for r in sel}) == 3
    assert len({r["avg_distance"] for r in sel}) == 1


def test_point_line_parsing(spark):
    rows = [(1, "p/a.csv", "1.5,2"), (2, "p/a.csv", "3, 4,\r"), (3, "p/a.csv", "lat,lon"), (4, "p/a.csv", ""),
            (5, "p/a.csv", "NaN,1"), (6, "p/a.csv", "1e400,1"), (7, "p/a.csv", "1,2,3"), (8, "p/a.csv", "1;2"),
            (9, "p/a.csv", "-2.5e1,.5"), (10, "p/b.csv", "1,2,3"), (11, "p/b.csv", "1,2"), (12, "p/b.csv", " , ,"),
            (1, "p/a.csv", "1.5,2")]
    df = spark.createDataFrame([(i, f, 0, l, None) for i, f, l in rows],
                               "line_id long, file_path string, line_no int, line string, loaded_at timestamp")
    good = {r["point_id"]: (r["dim"], r["v"]) for r in read_points(df, strict=False).collect()}
    # File b has one 2-value and one 3-value line: the tie goes to the smaller dimension.
    assert good == {1: (2, [1.5, 2.0]), 2: (2, [3.0, 4.0]), 9: (2, [-25.0, 0.5]), 11: (2, [1.0, 2.0])}
    bad = {r["line_id"]: r["reason"] for r in invalid_point_lines(df).collect()}
    assert bad == {3: "not_numeric", 4: "empty", 5: "not_finite", 6: "not_finite", 7: "ragged",
                   8: "not_numeric", 10: "ragged", 12: "not_numeric"}
    with pytest.raises(Exception, match="invalid point line"):
        read_points(df, strict=True).collect()


def test_current_pickups_and_points(spark):
    rows = [(1, None, 1, "dsp-1", 1.0, 2.0), (1, None, 3, "dsp-1", 5.0, 6.0), (1, None, 3, "dsp-1", 5.0, 6.0),
            (2, None, 2, None, None, None), (3, None, 1, "DSP-1", float("nan"), 1.0), (4, None, 9, "x", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "pickup_id long, pickup_ts timestamp, loaded_at long, base_code string, "
                                     "lat double, lon double").withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    cur = {r["pickup_id"]: (r["lat"], r["lon"]) for r in current_pickups(df).collect()}
    assert cur[1] == (5.0, 6.0) and len(cur) == 4
    pts = {r["point_id"]: r["v"] for r in pickup_points(df).collect()}
    assert pts == {1: [5.0, 6.0], 4: [0.0, 0.0]}


def test_vector_classification(spark):
    rows = [(1, "c", [1.0, 2.0]), (2, "c", [1.0, None]), (3, "c", [float("inf"), 1.0]), (4, "c", None),
            (5, "c", []), (6, "c", [1.0]), (7, "c", [3.0, 4.0]), (8, "d", [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, collection string, v array<double>")
    got = {r["vec_id"]: r["reason"] for r in classify_vectors(df, "vec_id", "v", ["collection"]).collect()}
    assert got == {1: None, 2: "null_element", 3: "not_finite", 4: "null", 5: "wrong_length",
                   6: "wrong_length", 7: None, 8: None}


def test_k_center_prefix_and_two_approximation(spark):
    rng = random.Random(12)
    rows = [(i, [rng.random(), rng.random()]) for i in range(10)]
    pts = _points(spark, rows)
    five = [r["point_id"] for r in centers.k_center(pts, 5, dim=2).orderBy("rank").collect()]
    three = [r["point_id"] for r in centers.k_center(pts, 3, dim=2).orderBy("rank").collect()]
    assert five[:3] == three
    vec = dict(rows)

    def radius(chosen):
        return max(min(math.dist(vec[p], vec[c]) for c in chosen) for p in vec)

    best = min(radius(c) for c in itertools.combinations(vec, 3))
    got = centers.k_center_radius(pts, 3, dim=2).first()["radius"]
    assert got == pytest.approx(radius(three)) and got <= 2 * best + 1e-12


def test_matching_is_within_factor_two_of_best_diversity(spark):
    rng = random.Random(13)
    rows = [(i, [rng.random(), rng.random()]) for i in range(9)]
    vec = dict(rows)

    def mean_distance(ids):
        return sum(math.dist(vec[a], vec[b]) for a, b in itertools.combinations(ids, 2)) / math.comb(len(ids), 2)

    best = max(mean_distance(c) for c in itertools.combinations(vec, 4))
    got = [r["point_id"] for r in diversity.diverse_matching(_points(spark, rows), 4, 2).collect()]
    assert mean_distance(got) >= best / 2
