"""Physical plans: partial aggregation, pruning, pushdown, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

from dispersa.operators import distance, words
from dispersa.plans import catalog
from dispersa.sources.text import read_documents


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_count_aggregates_before_the_shuffle(spark, small_dir):
    docs = read_documents(spark.read.parquet(f"{small_dir}/text_lines.parquet"), keep=[])
    plan = _plan(words.word_count(docs))
    assert "partial_count" in plan
    assert "file_path" not in plan.split("ReadSchema:")[1]
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_event_type_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(catalog.class_count_events(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_type)]" in plan


def test_center_scoring_does_not_shuffle_the_points(spark):
    pts = spark.range(1000).selectExpr("id AS point_id", "array(CAST(id AS DOUBLE), 0D) AS v")
    centers = spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 9.0])], "center_id long, v array<double>")
    plan = _plan(distance.nearest_center(pts, centers, 2))
    assert "hashpartitioning" not in plan and "EvalPython" not in plan
