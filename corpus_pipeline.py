"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the stage before it kept, with all their
columns, and the folder of the other tables.  The last one returns token ids.

    spark-submit --py-files dispersa.zip corpus_pipeline.py <table folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from dispersa.llm import bpe, decontamination, near_duplicates, personal_data, quality
from dispersa.llm.queries import tokenizer_path
from dispersa.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, learned from these documents, accepts."""
    return quality.drop_low_quality(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``benchmark.parquet``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and the text that they stand for."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("personal data", masked_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit("usage: corpus_pipeline.py <table folder> <output folder>")
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
