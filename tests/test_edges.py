"""Ordinary inputs at the edges: one load time, tables stored as folders, odd numbers, no or far points."""

from __future__ import annotations

import datetime as dt
import glob
import json
import random

import pytest

from dispersa import storage
from dispersa.functions.parse import is_decimal, parse_long
from dispersa.operators import distance
from dispersa.plans import catalog


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables stored as several part files, all rows loaded at one moment."""
    path = str(tmp_path_factory.mktemp("tables"))
    now = dt.datetime(2026, 3, 5, 12)
    spark.createDataFrame([(i, "a.txt", i, f"one w{i % 3} two", now) for i in range(40)],
                          "line_id long, file_path string, line_no int, text string, loaded_at timestamp") \
        .repartition(3).write.parquet(f"{path}/text_lines.parquet")
    spark.createDataFrame([(i, "a.txt", i, f"{i} {'Drama' if i % 4 else 'Western'}", now) for i in range(40)],
                          "line_id long, file_path string, line_no int, line string, loaded_at timestamp") \
        .repartition(3).write.parquet(f"{path}/label_lines.parquet")
    spark.createDataFrame([(4 * i, now, now, "b", float(i % 7), float(i % 5)) for i in range(60)],
                          "pickup_id long, pickup_ts timestamp, loaded_at timestamp, base_code string, lat double, "
                          "lon double").repartition(3).write.parquet(f"{path}/pickups.parquet")
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merges_keep_rows_loaded_at_one_moment(spark, folder):
    words = _rows(catalog.word_count(spark, folder))
    assert ("one", 40) in words
    assert _rows(catalog.word_count_merge(spark, folder)) == words
    assert catalog.upsert_pickups(spark, folder).count() == 60


def test_streams_read_tables_stored_as_folders(spark, folder):
    assert _rows(catalog.word_count_stream(spark, folder)) == _rows(catalog.word_count(spark, folder))
    assert _rows(catalog.class_count_stream(spark, folder)) == [("Drama", 30), ("Western", 10)]
    assert catalog.pickups_stream_upsert(spark, folder).count() == 60
    assert catalog.k_center_stream(spark, folder).count() == 5
    assert catalog.diversity_stream(spark, folder).count() == 5


def test_numbers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(parse_long("t")).collect()] == [None, None, 12]
    assert [r[0] for r in df.select(is_decimal("t")).collect()] == [False, False, True]


def test_sampling_from_no_points_is_an_error(spark):
    none = spark.createDataFrame([], "point_id long, v array<double>")
    for query in (distance.sample_points(none, 1), distance.sampled_diameter(none, 1, dim=2)):
        with pytest.raises(Exception, match="cannot sample 1 points from 0"):
            query.collect()


def test_nearest_center_in_several_blocks(spark, monkeypatch):
    points = spark.createDataFrame([(i, [i * 0.37, 1.0]) for i in range(50)], "point_id long, v array<double>")
    centers = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(20)], "center_id long, v array<double>")
    whole = _rows(distance.nearest_center(points, centers, 2))
    pairs = _rows(distance.cross_distances(points, centers, 2))
    monkeypatch.setattr(distance, "CENTER_BLOCK", 6)
    assert _rows(distance.nearest_center(points, centers, 2)) == whole
    assert _rows(distance.cross_distances(points, centers, 2)) == pairs
    assert len(pairs) == 1000


def test_far_points_do_not_upset_the_sampled_average(spark):
    rng = random.Random(4)
    rows = [(i, [rng.random() * 0.3, rng.random() * 0.3]) for i in range(4995)] + [
        (5000 + i, [-50.0, 10.0 + i]) for i in range(5)]
    points = spark.createDataFrame(rows, "point_id long, v array<double>").cache()
    exact = distance.average_pairwise_distance(points, 2).first()["avg_distance"]
    off = [abs(distance.approx_average_pairwise_distance(points, 2500, seed, 2).first()[0] / exact - 1)
           for seed in range(20)]
    assert sum(x > 0.02 for x in off) <= 1


def test_diversity_job_spreads_buckets_and_stores_its_report(spark, folder):
    assert catalog.diversity_job(spark, folder).count() == 5
    reports = [json.loads(open(f).read()) for f in glob.glob(
        f"{storage.shared_dir(spark).removeprefix('file:')}/diversity-report-*/part-*") if open(f).read()]
    assert {"n_points": 60, "coreset_size": 20} == {k: reports[-1][k] for k in ("n_points", "coreset_size")}
