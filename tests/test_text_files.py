"""Jobs over plain text files, on files the tests write, with answers worked out by hand or by brute force."""

from __future__ import annotations

import itertools
import json
import math
import os
import random
import re

import numpy as np
import pytest

from dispersa.operators.centers import refine_centers
from dispersa.operators.distance import pairwise_distance_histogram
from dispersa.operators.diversity import diameter_exact
from dispersa.plans import jobs


def _write(folder, **files):
    os.makedirs(folder)
    for name, content in files.items():
        with open(f"{folder}/{name}.txt", "wb") as f:
            f.write(content)
    return folder


def _report(spark, path):
    return json.loads(spark.read.text(path).first()[0])


def test_word_count_of_files(spark, tmp_path):
    folder = _write(f"{tmp_path}/in", one=b"a bb a\r\n\r\nbb\n", two=b"a\rccc")
    rows = jobs.word_count_files(spark, ["3", folder, f"{tmp_path}/out"]).collect()
    assert {r.word: r.n for r in rows} == {"a": 3, "bb": 2, "ccc": 1, "": 1}
    assert _report(spark, f"{tmp_path}/out/report")["documents"] == 5
    single = jobs.word_count_files(spark, ["1", f"{folder}/two.txt", f"{tmp_path}/single"]).collect()
    assert {r.word: r.n for r in single} == {"a": 1, "ccc": 1}


def test_class_count_of_files(spark, tmp_path):
    folder = _write(f"{tmp_path}/in", one=b"1 War\n2 War\r\n1 War\n", two=b"x War\n3 Art more\n4\n")
    rows = jobs.class_count_files(spark, ["2", folder, f"{tmp_path}/out"]).collect()
    assert [tuple(r) for r in rows] == [("Art", 1), ("War", 3)]
    assert _report(spark, f"{tmp_path}/out/report")["most_frequent_class"] == "War"
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(r.line, r.reason) for r in bad} == {("x War", "bad_id"), ("4", "too_few_fields")}


POINTS = {2: [(0, 0), (3, 4), (3, 4), (1, 1), (-2, 0), (2, 2)], 3: [(0, 0, 0), (1, 2, 2)]}


@pytest.fixture()
def point_files(tmp_path):
    return _write(f"{tmp_path}/points", **{
        f"d{dim}": "\n".join([",".join(map(str, p)) for p in points] + ["lat,lon"]).encode()
        for dim, points in POINTS.items()})


def test_diameters_of_point_files(spark, point_files):
    rows = {r.dim: r for r in jobs.diameter_files(spark, [point_files, "3"]).collect()}
    assert set(rows) == {2, 3}
    for dim, points in POINTS.items():
        exact = max(math.dist(a, b) for a, b in itertools.combinations(points, 2))
        row = rows[dim]
        assert (row.n_points, row.exact) == (len(points), pytest.approx(exact))
        assert exact / 2 <= row.sampled <= exact + 1e-9
    # From (-2, 0), the smallest point, the next centers are (3, 4) and (0, 0).
    assert rows[2].k_center == pytest.approx(math.dist((-2, 0), (3, 4)))


def test_diverse_points_of_files(spark, point_files, tmp_path):
    rows = jobs.diversity_files(spark, [point_files, f"{tmp_path}/out", "2", "1"]).collect()
    chosen = {dim: sorted(tuple(r.v) for r in rows if r.dim == dim) for dim in POINTS}
    assert chosen == {2: [(-2, 0), (3, 4)], 3: [(0, 0, 0), (1, 2, 2)]}
    report = {r.dim: (r.n_points, r.coreset_size) for r in spark.read.json(f"{tmp_path}/out/report").collect()}
    assert report == {2: (6, 2), 3: (2, 2)}


@pytest.mark.parametrize("job, args", [
    (jobs.word_count_files, ["0", "in", "out"]), (jobs.class_count_files, ["1", "in"]),
    (jobs.diameter_files, []), (jobs.diameter_files, ["in", "0"]), (jobs.diversity_files, ["in", "out", "2", "0"])])
def test_wrong_arguments_fail_before_reading(spark, job, args):
    with pytest.raises(jobs.UsageError):
        job(spark, args)


def test_diameter_in_space_pairs_only_outer_points(spark):
    # 5,000 points near the origin and two far ones.
    rows = [(i, [i % 17 / 17, i % 19 / 19, i % 23 / 23]) for i in range(5000)] + [(5000, [9.0, 0.0, 0.0]), (5001, [-9.0, 0.0, 1.0])]
    row = diameter_exact(spark.createDataFrame(rows, "point_id long, v array<double>"), 3).first()
    assert (row.id_a, row.id_b) == (5000, 5001)
    assert row.diameter == pytest.approx(math.sqrt(325))


def test_histogram_of_distances(spark):
    points = spark.createDataFrame([(i, [x, 0.0]) for i, x in enumerate([0.0, 0.0, 1.0, 2.5])], "point_id long, v array<double>")
    rows = pairwise_distance_histogram(points, 0.5, 2).orderBy("band").collect()
    assert [tuple(r) for r in rows] == [(0, 0.0, 0.5, 1), (2, 1.0, 1.5, 2), (3, 1.5, 2.0, 1), (5, 2.5, 3.0, 2)]


def test_histogram_of_planar_points_equals_all_pairs(spark):
    # A crowd, points on a lattice (distances on the borders of bands), copies and two far points.
    rng = np.random.default_rng(5)
    places = np.concatenate([rng.normal(0, 0.3, (2000, 2)), rng.integers(-9, 9, (500, 2)) / 16, [[0.1, -0.0]] * 300, [[50.0, 4.0], [-70.0, 9.0]]])
    points = spark.createDataFrame([(i, v) for i, v in enumerate(places.tolist())], "point_id long, v array<double>")
    for width in (0.0625, 0.1, 1000.0):
        a, b = np.triu_indices(len(places), 1)
        dx, dy = (places[a] - places[b]).T
        expected = np.unique(np.floor(np.sqrt(dx * dx + dy * dy) / width), return_counts=True)
        found = pairwise_distance_histogram(points, width, 2).orderBy("band")
        assert [(r.band, r.n_pairs) for r in found.collect()] == list(zip(*expected))
    # No join of all points with all others is planned.
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert pairwise_distance_histogram(points.limit(1), 0.5, 2).count() == pairwise_distance_histogram(points.limit(0), 0.5, 2).count() == 0


def test_centers_move_to_the_mean_of_their_points(spark):
    points = spark.createDataFrame([("a", [0.0]), ("a", [2.0]), ("a", [10.0]), ("b", [1.0])], "kind string, v array<double>")
    centers = spark.createDataFrame([("a", 1, [3.0]), ("a", 2, [8.0]), ("a", 3, [99.0]), ("c", 4, [0.0])],
                                    "kind string, center_id long, v array<double>")
    rows = refine_centers(points, centers, "kind", 2).orderBy("center_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a", [1.0], 2, 1.0), (2, "a", [10.0], 1, 0.0), (3, "a", [99.0], 0, None)]
    wrong = spark.createDataFrame([("a", 1, [3.0, 1.0])], "kind string, center_id long, v array<double>")
    with pytest.raises(Exception, match="another dimension"):
        refine_centers(points, wrong, "kind", 1).collect()


def _lines(text):
    """The lines of a text; LF, CR LF and a lone CR end one, also the last."""
    parts = re.split("\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts
