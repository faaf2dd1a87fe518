"""The text-corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and runs its operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.llm import (bpe, decontamination, fill_in_middle, language, licenses, near_duplicates, near_vectors, nearest_vectors,
                          personal_data, quality, sharding, token_files)
from dispersa.llm.stored import stored

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to and whether it stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the corpus."""
    path = storage.scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path(), path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares with benchmark items and a digest of those items."""
    found = decontamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.array_join("near_item_ids", ",").alias("near_items"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of sixteen, its slot there, and its shard once there are seventeen."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 16)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and scores of every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and the group they form."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    The fifth that is held out (by a checksum of the id) measures accuracy.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    prototypes = language.learn_prototypes(documents.where(~held_out))
    return language.identify_language(documents, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by a scorer learned from the documents' surface, without labels."""
    documents = _table(spark, folder, "documents")
    return quality.score_quality(documents, quality.learn_quality(documents))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts per pattern, a digest of the patterns' spans, and all spans."""
    documents = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.learn_field(documents))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and part sizes, with digests of the rearranged text and of the text restored from it."""
    framed = stored(fill_in_middle.frame_texts(_table(spark, folder, "documents")), "text-frames")
    return fill_in_middle.fill_in_middle(framed).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(fill_in_middle.original_text("output", "form"), 256).alias("restored_sha256"))


def nearest_vector_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)
