"""Sharding by jump consistent hashing.

A document's shard follows from its id and the number of shards alone; there
is no table of shards to keep.  When a shard is appended, just the documents
that move into it change their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispersa.llm.stored import stored

_PLACED = ("doc_id long, size long, text_crc32 long, part int, shard int, slot_in_part long, grown_shard int")


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").

    A key jumps ahead through the shard counts at which it would move and
    stops at the last one within ``shards``.
    """
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead = ((shard[moving] + 1) * (2.0**31 / spread)).astype(np.int64)
        moving, ahead = moving[ahead < shards], ahead[ahead < shards]
        shard[moving] = ahead
    return shard.astype(np.int32)


def _placer(shards: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            sizes = np.bincount(shard, minlength=shards)
            slot = np.empty(len(keys), np.int64)
            slot[order] = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes - filled, sizes)
            filled += sizes
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "size", "text_crc32")),
                pa.array(np.full(len(keys), part, np.int32)), pa.array(shard), pa.array(slot),
                pa.array(jump_hash(keys, shards + 1))],
                ["doc_id", "size", "text_crc32", "part", "shard", "slot_in_part", "grown_shard"])

    return place


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every input row.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the place in the
    shard without gaps from 0, and ``grown_shard`` the shard once one more is
    appended.  A null text has no bytes.  Rows with the same id, null included,
    share a shard and have slots of their own.  Other columns are ignored.

    Slots are counted inside each task first and then moved up by what earlier
    tasks put into the same shard, so no shard is ever gathered in one place.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    placed = stored(keyed.mapInArrow(_placer(shards), _PLACED), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("slot_in_part")).alias("slot"), "grown_shard")


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write ``documents`` with all their columns to one folder ``shard=<n>`` per shard.

    Each task writes its own files into the folders, so a shard may have many.
    """
    places = documents.select("*", F.xxhash64(F.col("doc_id").cast("long")).alias("_key"))
    jump = F.pandas_udf(lambda keys: jump_series(keys, shards), "int")
    places.withColumn("shard", jump("_key")).drop("_key").write.partitionBy("shard").parquet(path)


def jump_series(keys, shards: int):
    """:func:`jump_hash` for a pandas series."""
    import pandas as pd

    return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards))
