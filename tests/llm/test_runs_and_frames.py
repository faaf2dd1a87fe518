"""Word runs, fill-in-the-middle texts and nearest vectors against brute force on small rows made here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispersa.llm import fill_in_middle, nearest_vectors, word_runs


def _brute_runs(words):
    """Every maximal stretch by its smallest period, from all periods."""
    best = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q) and i > start:
                    best.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, q, e) for (s, e), q in best.items())


def _texts(seed):
    rng = random.Random(seed)
    texts = ["", None, " \n ", "a", " ".join(["x"] * 24), " ".join(["x"] * 23), "A a " * 12]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            unit = [rng.choice("abé") + str(rng.randint(0, 3)) for _ in range(rng.randint(1, 25))]
            words += (unit * 7)[:rng.randint(1, 7 * len(unit))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[-5:]


def test_word_runs_equal_brute_force(spark):
    texts = _texts(1)
    rows = [(i if i else None, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in word_runs.find_word_runs(df).collect()}
    assert len(got) == len(texts)
    found = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _brute_runs(words)
        found += len(want)
        row = got[i if i else None]
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in row["runs"]] == want
        dropped = {j for s, q, e in want for j in range(s + q, e)}
        assert row["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert row["n_words"] == len(words)
    assert found > 50
    assert word_runs.find_word_runs(df.limit(0)).count() == 0


def test_grammar_expands_to_the_words():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 4, 3000)
    text_of = np.repeat(np.arange(30), 100)
    grammar = word_runs.re_pair(words, text_of)

    def expand(symbol):
        stack, out = [int(symbol)], []
        while stack:
            s = stack.pop()
            if s < grammar.first_rule:
                out.append(s)
            else:
                stack += [int(grammar.right[s - grammar.first_rule]), int(grammar.left[s - grammar.first_rule])]
        return out

    assert sum((expand(s) for s in grammar.symbols), []) == words.tolist()
    assert len(grammar.symbols) < 1500
    assert all(a // 100 * 100 in grammar.starts for a in grammar.starts)


@pytest.mark.parametrize("frame", [3, 65_536])
def test_fill_in_middle_cuts_at_units_and_restores(spark, monkeypatch, frame):
    monkeypatch.setattr(fill_in_middle, "FRAME_CHARS", frame)
    rng = random.Random(5)
    texts = ["", None, "\n", "one line", "holds <M> a marker\n", "\n\n\n", "é😀\nßx"] + [
        "".join(rng.choice("ab\né😀<") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    # The frames are made here, where the small frame size applies.
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
    rows = [r for b in fill_in_middle._rearranger(7, 100, 50)(fill_in_middle._frames([batch])) for r in b.to_pylist()]
    restored = {r["doc_id"]: r for r in fill_in_middle.fill_in_middle(fill_in_middle.frame_texts(df)).select(
        "*", fill_in_middle.original_text("output", "form").alias("original"), F.sha2("output", 256).alias("digest")).collect()}
    forms = set()
    for row, text in zip(rows, texts):
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        other = restored[row["doc_id"]]
        assert row["n_units"] == len(units) and row["output"] == other["output"]
        assert other["original"] == text and other["digest"] == other["output_sha256"] == row["output_sha256"]
        forms.add(row["form"])
        if row["form"] == "plain":
            assert (row["output"], row["prefix_chars"]) == (text, None)
            continue
        cuts = {sum(map(len, units[:n])) for n in range(len(units) + 1)}
        assert row["prefix_chars"] in cuts and row["prefix_chars"] + row["middle_chars"] in cuts
    assert forms == {"plain", "psm", "spm"}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    # Small leaves send the queries through the tree and its boxes.
    monkeypatch.setattr(nearest_vectors, "LEAF_VECTORS", 40)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 16))
    vectors = middles[rng.integers(0, 12, 600)] + 0.3 * rng.normal(size=(600, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, [], 1),
           (None, [1.0] * 16, 1), (1005, [1.0, 2.0], 1), (1010, [1.0, 2.5], 1), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 10 == 0, 10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 600, 10):
        away = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        want = [j for j in np.lexsort((np.arange(600), away)) if j != i][:10]
        found = sorted(got[i])
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(s - away[j]) < 1e-12 for _, j, s in found)
        hits += len({j for _, j, _ in found} & set(want))
    assert hits >= 0.95 * 600
    assert got[1010] == [(1, 1005, 0.5)] and 1000 not in got
    assert nearest_vectors.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_chi_square_limit():
    assert nearest_vectors.chi_square_limit(8, 0.01) == pytest.approx(20.0902, abs=1e-3)
