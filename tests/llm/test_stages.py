"""The stages that take documents out of a corpus, and the whole pipeline, on odd rows made here."""

from __future__ import annotations

import random

import corpus_pipeline
from dispersa.llm import decontamination, near_duplicates, quality
from dispersa.llm.stored import stored


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_near_copies_go_row_by_row(spark):
    text = _prose(1, 60)
    rows = [(5, text, 1), (5, text, 1), (5, text, 1), (3, text + " end", 2), (None, text, 3), (7, _prose(2, 60), 4),
            (7, _prose(3, 60), 5), (None, _prose(4, 60), 6), (8, None, 7), (8, None, 7), (9, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [2, 4, 5, 6, 7, 7, 8]
    only = docs.where("row = 3").unionByName(docs.where("row = 3"))
    assert near_duplicates.drop_near_duplicates(only).count() == 1


def test_contaminated_texts_go_whatever_their_ids(spark):
    item = _prose(5, 30)
    rows = [(1, _prose(6, 40), 1), (1, f"{_prose(7, 9)} {item}", 2), (None, item, 3), (None, _prose(8, 40), 4), (2, None, 5),
            (2, None, 5), (3, "", 6), (4, item.upper(), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["digest"] for r in kept.collect()) == [1, 4, 5, 5, 6]


def test_quality_is_learned_without_ids(spark):
    bad = "!! ".join(["BUY", "NOW", "$$$", "###", "WIN", "CASH"] * 4)
    rows = [(None, _prose(k, 40)) for k in range(150)] + [(None, f"{bad} {k}##") for k in range(30)]
    weights = quality.learn_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()
    assert [r["kept"] for r in kept] == [True] * 150 + [False] * 30


def test_the_pipeline_on_odd_and_empty_tables(spark, scratch):
    item = _prose(9, 30)
    texts = [(1, _prose(10, 50)), (2, _prose(10, 50)), (3, f"{item} {_prose(11, 20)}"), (4, None), (None, _prose(12, 50)),
             (None, _prose(12, 50)), (5, f"{_prose(13, 50)} a.b@mail.example.com")]
    docs = spark.createDataFrame([(*t, "x", None) for t in texts], "doc_id long, text string, lang string, kept boolean")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for name, rows in (("full", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        benchmark.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    out = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, f"{scratch}/full").collect()}
    assert set(out) == {1, 4, 5, None} and "example" not in out[5].replace(" ", "")
    assert out[1].replace("</w>", "").replace(" ", "") == texts[0][1].replace(" ", "")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    docs = spark.read.parquet(f"{scratch}/full/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, f"{scratch}/full"), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "kept"]
