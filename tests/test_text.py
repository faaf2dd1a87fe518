"""Documents and word statistics on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispersa.functions.text import split_lines, split_words, utf16_length
from dispersa.operators import words
from dispersa.sources.text import documents_from_texts, read_documents

LINE_SCHEMA = "line_id long, file_path string, line_no int, text string, loaded_at timestamp"


def _lines(spark, rows):
    return spark.createDataFrame([(i, f, 0, t, None) for i, f, t in rows], LINE_SCHEMA)


@pytest.mark.parametrize("text,expected", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("x y z", ["x y", "z"]),
])
def test_split_words(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(split_words("t").alias("w")).first()
    assert row["w"] == expected


@pytest.mark.parametrize("text,expected", [
    ("a\nb", ["a", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("", [""]),
    ("\n", [""]),
    ("  \n b", ["  ", " b"]),
])
def test_split_lines(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(split_lines("t").alias("l")).first()
    assert row["l"] == expected


def test_utf16_length_counts_supplementary_characters_twice(spark):
    row = spark.createDataFrame([("a\U0001F600é",)], "t string").select(utf16_length("t").alias("n")).first()
    assert row["n"] == 5


def test_read_documents_dedupes_copies_and_skips_null(spark):
    lines = _lines(spark, [(1, "f", "a b\nc"), (1, "f", "a b\nc"), (2, "g", None), (3, "g", "   "), (4, "g", "")])
    docs = read_documents(lines, num_partitions=3)
    got = sorted((r["doc_id"], r["sub_line"], r["text"]) for r in docs.collect())
    assert got == [(1, 0, "a b"), (1, 1, "c"), (3, 0, "   "), (4, 0, "")]
    assert docs.rdd.getNumPartitions() == 3


def test_word_count_strategies_agree(spark):
    texts = ["the cat the", "The cat", "", "   ", "a  b ", "dataset dataset", "x\ty"] * 3
    lines = _lines(spark, [(i, "f", t) for i, t in enumerate(texts)])
    docs = read_documents(lines)
    base = sorted(words.word_count(docs).collect())
    for k in (1, 2, 5):
        assert sorted(words.word_count(docs, "salted", k).collect()) == base
        assert sorted(words.word_count(docs, "partition", k).collect()) == base
    counts = dict((r["word"], r["n"]) for r in base)
    assert counts["the"] == 6 and counts["The"] == 3 and counts[""] == 6 and counts["x\ty"] == 3


def test_average_word_length_truncates_over_distinct_words(spark):
    lines = _lines(spark, [(1, "f", "a a a a bbbb")])
    row = words.average_word_length(read_documents(lines)).first()
    assert row["average_word_length"] == 2 and row["average_exact"] == 2.5


def test_empty_corpus(spark):
    docs = read_documents(_lines(spark, [(1, "f", "   ")]))
    assert words.count_distinct_words(docs).first()["vocabulary"] == 0
    row = words.average_word_length(docs).first()
    assert row["average_word_length"] is None and row["average_exact"] is None
    assert words.most_frequent_word(docs).count() == 0
    assert words.approx_distinct_words(docs).first()["vocabulary_estimate"] == 0.0


def test_top_words_ties_by_code_point_and_prefix_law(spark):
    lines = _lines(spark, [(1, "f", "b a c b a c d Z")])
    docs = read_documents(lines)
    top3 = [(r["rank"], r["word"], r["n"]) for r in words.top_words(docs, 3).orderBy("rank").collect()]
    assert top3 == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
    top5 = [(r["rank"], r["word"], r["n"]) for r in words.top_words(docs, 5).orderBy("rank").collect()]
    assert top5[:3] == top3 and top5[3][1] == "Z"
    assert words.most_frequent_word(docs).first()["word"] == "a"


def test_heavy_hitters_match_brute_force(spark):
    texts = ["w%d" % (i % 7) if i % 3 else "common" for i in range(300)]
    docs = read_documents(_lines(spark, [(i, "f", t) for i, t in enumerate(texts)]))
    got = {r["word"]: r["n_estimate"] for r in words.heavy_hitter_words(docs, 0.2, 0.05).collect()}
    assert got == {"common": 100}


def test_term_counts_and_by_file_sum_to_word_count(spark):
    lines = _lines(spark, [(1, "f1", "a a b"), (2, "f2", "a\nb b"), (3, "f1", "")])
    docs = read_documents(lines)
    tc = sorted((r["doc_id"], r["sub_line"], r["word"], r["n"]) for r in words.term_counts(docs).collect())
    assert tc == [(1, 0, "a", 2), (1, 0, "b", 1), (2, 0, "a", 1), (2, 1, "b", 2), (3, 0, "", 1)]
    by_file = words.term_counts_by_file(docs).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(by_file.collect()) == sorted(words.word_count(docs).collect())


def test_documents_table_reads_every_row(spark):
    texts = spark.createDataFrame([(1, "x y\ny"), (2, None), (3, "y\n")], "doc_id long, text string")
    counts = dict((r["word"], r["n"]) for r in words.word_count(documents_from_texts(texts)).collect())
    assert counts == {"x": 1, "y": 2 + 1}
