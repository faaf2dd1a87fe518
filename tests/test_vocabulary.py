"""Adjacent words, vocabulary over time, and batches that run again with more rows."""

from __future__ import annotations

import datetime as dt
import math

from dispersa.operators import words
from dispersa.plans import jobs

UTC = dt.timezone.utc


def test_collocations(spark):
    docs = spark.createDataFrame([("a a a",), ("a b",), ("x",), ("",), ("a  b",)], "text string")
    got = {(r["word"], r["next_word"]): r for r in words.collocations(docs).collect()}
    assert {k: (r["n"], r["n_word"], r["n_next"]) for k, r in got.items()} == {
        ("a", "a"): (2, 4, 2), ("a", "b"): (1, 4, 2), ("a", ""): (1, 4, 1), ("", "b"): (1, 1, 2)}
    assert math.isclose(got["a", "a"]["weight"], 2 * math.log(2 * 5 / 8))
    assert words.collocations(docs.limit(0)).count() == 0


def test_a_frequent_word_is_spread_over_tasks(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "0 as sub_line", "concat('the w', id, ' x', id % 997) as text")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "20",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        weighed = words.tf_idf(docs)
        assert len(weighed.collect()) == 180_000
        assert "skew=true" in weighed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_vocabulary_over_time(spark, scratch):
    days = {1: 3000, 2: 2000, 9: 4000, 10: 0}
    rows, first = [], {}
    for day, n in days.items():
        # Each day has some words of its own and some of the first days.
        own = [f"w{k}" for k in range(n // 2)] + [f"d{day}-{k}" for k in range(n - n // 2)]
        first[day] = set(own)
        at = dt.datetime(2026, 3, day, 23, 59, 59, tzinfo=UTC)
        rows += [(k, " ".join(own[k:k + 50]), at) for k in range(0, n, 50)] or [(0, "   ", at)]
    lines = spark.createDataFrame(rows, "line_id long, text string, loaded_at timestamp")
    for part in (lines.where("line_id % 100 = 0"), lines, lines.where("day(loaded_at) = 1")):
        jobs.load_vocabulary(part, f"{scratch}/words")
    got = {r["day"].day: r for r in jobs.stored_vocabulary(spark, f"{scratch}/words").collect()}
    assert set(got) == set(days)
    for day in days:
        for column, span in (("vocabulary", 1), ("vocabulary_7_days", 7), ("vocabulary_to_date", 99)):
            want = len(set().union(*[w for d, w in first.items() if day - span < d <= day]))
            assert abs(got[day][column] - want) <= 0.05 * want
