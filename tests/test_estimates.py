"""Queries without an exact answer, checked against exact values or brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

from dispersa.operators import distance, words
from dispersa.plans import catalog
from dispersa.sources.text import read_documents


def test_vocabulary_estimate_is_within_five_percent(spark, mid_dir):
    docs = read_documents(spark.read.parquet(f"{mid_dir}/text_lines.parquet"), keep=[])
    exact = words.count_distinct_words(docs).first()["vocabulary"]
    est = words.approx_distinct_words(docs).first()["vocabulary_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    again = words.approx_distinct_words(docs.repartition(7)).first()["vocabulary_estimate"]
    assert again == est


def test_average_distance_estimate_on_a_sample(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(0, 3)]) for i in range(3000)]
    pts = spark.createDataFrame(rows, "point_id long, v array<double>")
    exact = distance.average_pairwise_distance(pts, 2).first()["avg_distance"]
    est = distance.approx_average_pairwise_distance(pts, sample_size=1500, seed=9, dim=2).first()
    assert abs(est["avg_distance_estimate"] - exact) <= 0.02 * exact
    full = distance.approx_average_pairwise_distance(pts, sample_size=5000, dim=2).first()
    assert abs(full["avg_distance_estimate"] - exact) <= 1e-9 * exact


def test_max_partition_size_is_the_ceiling_for_one_split(spark, mid_dir):
    row = catalog.max_partition_size(spark, mid_dir).first()
    n = catalog.read_labeled_items(spark, mid_dir).count()
    assert row["partitions"] == 4
    assert -(-n // 4) <= row["max_partition_size"] <= n


def test_stream_summaries_are_bounded_subsets(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    pts = {r["point_id"] for r in catalog._pickup_points(spark, small).collect()}
    centers = catalog.k_center_stream(spark, small).collect()
    assert len(centers) == 5 and {r["point_id"] for r in centers} <= pts
    chosen = catalog.diversity_stream(spark, small).collect()
    assert len(chosen) == 5 and len({r["point_id"] for r in chosen}) == 5
    assert {r["point_id"] for r in chosen} <= pts
