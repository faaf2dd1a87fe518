"""Jobs, idempotent loads, upserts and streams, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from dispersa.operators import words
from dispersa.plans import jobs
from dispersa.sources.text import read_documents
from dispersa.streaming import jobs as streams

TEXT_SCHEMA = "line_id long, file_path string, line_no int, text string, loaded_at timestamp"
LABEL_SCHEMA = "line_id long, file_path string, line_no int, line string, loaded_at timestamp"
PICKUP_SCHEMA = "pickup_id long, pickup_ts timestamp, loaded_at timestamp, base_code string, lat double, lon double"
T0 = dt.datetime(2026, 3, 1)


def _ts(hours):
    return T0 + dt.timedelta(hours=hours)


def _text_lines(spark, rows):
    return spark.createDataFrame([(i, "f", i, t, _ts(h)) for i, t, h in rows], TEXT_SCHEMA)


def _folder():
    return tempfile.mkdtemp(prefix="dispersa-job-")


def test_word_count_job_checks_arguments_before_reading(spark):
    with pytest.raises(jobs.UsageError):
        jobs.word_count_job(spark, ["4", "/nonexistent"])
    with pytest.raises(jobs.UsageError):
        jobs.word_count_job(spark, ["0", "/nonexistent", "/nonexistent-out"])


def test_word_count_job_writes_the_frequency_table(spark):
    base = _folder()
    lines = _text_lines(spark, [(1, "a b a", 1), (2, "", 2), (3, "b\nc", 3), (3, "b\nc", 3)])
    lines.write.parquet(f"{base}/text_lines.parquet")
    row = jobs.word_count_job(spark, ["3", f"{base}/text_lines.parquet", f"{base}/out"]).first()
    assert tuple(row) == (4, 6, 4, 0)
    stored = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").collect())
    assert stored == [("", 1), ("a", 2), ("b", 2), ("c", 1)]


def test_class_count_job_strict_and_quarantine(spark):
    base = _folder()
    rows = [(0, "f", 0, "1 a", None), (1, "f", 1, "bad", None), (2, "f", 2, "3 maxPartitionSize", None)]
    spark.createDataFrame(rows, LABEL_SCHEMA).write.parquet(f"{base}/label_lines.parquet")
    with pytest.raises(ValueError, match="invalid label line 1"):
        jobs.class_count_job(spark, ["2", f"{base}/label_lines.parquet", f"{base}/strict", "true"])
    assert not os.path.exists(f"{base}/strict")
    out = jobs.class_count_job(spark, ["2", f"{base}/label_lines.parquet", f"{base}/loose", "false"])
    assert [tuple(r) for r in out.collect()] == [("a", 1), ("maxPartitionSize", 1)]
    assert spark.read.parquet(f"{base}/loose/quarantine").first()["reason"] == "too_few_fields"
    with pytest.raises(jobs.UsageError):
        jobs.class_count_job(spark, ["2"])


def test_word_count_merge_windows_in_any_order(spark):
    lines = _text_lines(spark, [(1, "a b", 1), (2, "b c", 5), (3, "c c", 9), (3, "c c", 9)])
    store = _folder()
    jobs.word_count_merge(lines, store, _ts(4), _ts(10))
    jobs.word_count_merge(lines, store, _ts(0), _ts(4))
    jobs.word_count_merge(lines, store, _ts(4), _ts(10))
    got = sorted(tuple(r) for r in jobs.stored_word_counts(spark, store).collect())
    want = sorted(tuple(r) for r in words.word_count(read_documents(lines)).collect())
    assert got == want == [("a", 1), ("b", 2), ("c", 3)]


def test_word_count_stream_survives_restart(spark):
    src, store = _folder(), _folder()
    cp = store + "-checkpoint"
    _text_lines(spark, [(1, "a b", 1), (2, "b", 2)]).write.mode("append").parquet(src)
    q = streams.read_stream(spark, src, streams.TEXT_LINES_SCHEMA, "*.parquet")
    streams.word_count_stream(q, store, cp)
    # A copy of line 2 and a new line arrive after a restart from the same checkpoint.
    _text_lines(spark, [(2, "b", 2), (3, "a", 3)]).write.mode("append").parquet(src)
    q = streams.read_stream(spark, src, streams.TEXT_LINES_SCHEMA, "*.parquet")
    streams.word_count_stream(q, store, cp)
    streams.word_count_stream(q, store, cp)
    got = sorted(tuple(r) for r in streams.word_totals(spark, store).collect())
    assert got == [("a", 2), ("b", 2)]
