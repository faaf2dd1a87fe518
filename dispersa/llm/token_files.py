"""Token ids of a corpus as Parquet files made for selective reading.

Documents lie in ascending id order, one row each, with their ids as a list
column.  Ids are dictionary-encoded, positions are delta-encoded, and small
pages with a page index let a reader fetch the ids of a few documents, or
only the lengths and positions of all, without reading the rest.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dispersa.llm.bpe import byte_letters
from dispersa.llm.word_pieces import REMEMBERED_CHARACTERS, PieceTable, WordTable, kept_while_broadcast, read_tokenizer, text_slices

END_ID = 2
ROW_GROUP_BYTES = 64 * 1024 * 1024
PAGE_BYTES = 256 * 1024

# Text encoded at a time; the more, the fewer times a word is looked up.
SLICE_BYTES = 6_000_000

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def _library_encoder(tokenizer: Tokenizer):
    """Encodes words one by one with the library's model, which takes their bytes as letters."""
    letters, model = byte_letters(), tokenizer.model

    def encode(words: list[str]) -> Iterator[list[int]]:
        for w in words:
            plain = w.isascii() and w.isprintable()
            yield [t.id for t in model.tokenize(w if plain else "".join([letters[b] for b in w.encode()]))]

    return encode


def _word_table(tokenizer: str) -> PieceTable:
    """The table of a tokenizer file's text, filled by the library."""
    encode = _library_encoder(Tokenizer.from_str(tokenizer))
    return PieceTable(WordTable(json.loads(tokenizer), encode, REMEMBERED_CHARACTERS // 4))


def _writer(tokenizer, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_while_broadcast(tokenizer.value, "library", _word_table)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                ids, borders = table.ids(texts)
                ids = np.insert(ids, borders[1:], end_id)
                borders = borders + np.arange(len(borders), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(np.full(len(texts), part, np.int32)),
                    pa.array(start + borders[:-1].astype(np.int64)), pa.array(np.diff(borders).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(borders), pa.array(ids))],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += len(ids)

    return encode


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write its ids, closed by ``end_id``, to ``path``.

    The documents are dealt out by id range before they are encoded, so each
    text is encoded once, in its final place.  A null text has the end id
    only.  Rows with a null id come first; rows that repeat an id stand side
    by side, in the order of their texts.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_writer(tokenizer, end_id), FILE_SCHEMA)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", "true").option("parquet.writer.version", "v2").parquet(path))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens)`` of the files at ``path``; the ids themselves are not read.

    ``start`` counts the ids of all documents before: those of earlier parts,
    summed over one row per part, and those before it in its own part.
    """
    return _positioned(spark.read.schema(FILE_SCHEMA).parquet(path)).select("doc_id", "start", "n_tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; a filter on ``doc_id`` reads only its pages."""
    return _positioned(spark.read.schema(FILE_SCHEMA).parquet(path)).select("doc_id", "start", "n_tokens", "ids")


def _positioned(files: DataFrame) -> DataFrame:
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers, to compare files without moving them."""
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
