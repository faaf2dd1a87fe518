"""Structured Streaming versions of the counting, upsert and selection jobs.

Every query reads Parquet files as they land in a folder, keeps its progress
(and any state) in a checkpoint folder, and writes each micro-batch to a
batch log (see :mod:`dispersa.plans.tables`) under the micro-batch id.  A
micro-batch that runs again after a failure rewrites the same batch folder
with the same rows, so the stored result neither loses nor doubles a line.

* Counting jobs drop repeated line ids with stateful deduplication (no
  watermark: a copy may arrive any time later) and keep running totals in
  the aggregation state; each micro-batch writes the totals it changed.
* The pickup upsert needs no state: each micro-batch writes its newest
  version per pickup id and the table keeps the latest ``loaded_at``.
* Center and coreset maintenance carry a summary of at most k (or k·L)
  points from micro-batch to micro-batch: the new points are reduced by
  farthest-first traversal and merged into the summary so that all points
  ever seen stay within a constant factor of the best radius
  (see :mod:`dispersa.operators.doubling`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.operators.centers import farthest_first
from dispersa.operators.diversity import match_within_groups
from dispersa.operators.doubling import merge_centers
from dispersa.operators.words import explode_words
from dispersa.plans import tables
from dispersa.plans.ingest import PICKUP_SCHEMA, QUARANTINE_SCHEMA
from dispersa.sources.labels import parse_label_lines
from dispersa.sources.points import current_pickups, pickup_points
from dispersa.sources.text import explode_lines

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
LABEL_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
CLASS_TOTALS = T.StructType([T.StructField("class", T.StringType()), T.StructField("n", T.LongType())])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()), T.StructField("v", T.ArrayType(T.DoubleType())),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("anchor", T.BooleanType()),
    T.StructField("reach", T.DoubleType()),
])


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(query_writer, checkpoint: str, available_now: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _latest_totals(spark: SparkSession, store: str, schema: T.StructType, key: str) -> DataFrame:
    log = tables.read_batches(spark, store, schema)
    return log.groupBy(key).agg(F.max_by("n", "batch").alias("n"))


# --------------------------------------------------------------------------- word counts

def word_count_stream(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Running word totals over streamed text lines, written to ``store``."""
    distinct = lines.dropDuplicates(["line_id"])
    docs = explode_lines(distinct.select("line_id", "text"), "text", ["line_id"])
    totals = explode_words(docs).groupBy("word").agg(F.count("*").alias("n"))

    def write(df: DataFrame, batch_id: int) -> None:
        tables.write_batch(df, store, _batch_name(batch_id))

    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def word_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored running word totals ``(word, n)``."""
    return _latest_totals(spark, store, WORD_TOTALS, "word")


# --------------------------------------------------------------------------- class counts

def class_count_stream(lines: DataFrame, store: str, quarantine: str, checkpoint: str,
                       available_now: bool = True):
    """Running class totals over streamed id-class lines.

    Two queries share the deduplicated, parsed stream: valid lines feed the
    class totals in ``store``; invalid lines are appended with their reason to
    ``quarantine`` by the exactly-once file sink.
    """
    parsed = parse_label_lines(lines.dropDuplicates(["line_id"]), dedupe=False)
    totals = parsed.where(F.col("reason").isNull()).groupBy("class").agg(F.count("*").alias("n"))

    def write(df: DataFrame, batch_id: int) -> None:
        tables.write_batch(df, store, _batch_name(batch_id))

    q1 = _run(totals.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/counts",
              available_now)
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names)
    q2 = _run(bad.writeStream.outputMode("append").format("parquet").option("path", quarantine),
              f"{checkpoint}/quarantine", available_now)
    return q1, q2


def class_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored running class totals ``(class, n)``."""
    return _latest_totals(spark, store, CLASS_TOTALS, "class")


# --------------------------------------------------------------------------- pickups

def pickups_stream_upsert(pickups: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep the current-pickups table of ``store`` up to date from a stream.

    Late rows are applied whenever they arrive; an older version arriving
    after a newer one never replaces it.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        tables.write_batch(current_pickups(df.select(*PICKUP_SCHEMA.names)), store, _batch_name(batch_id))

    return _run(pickups.writeStream.foreachBatch(write), checkpoint, available_now)


# --------------------------------------------------------------------------- summaries

def _summary_stream(pickups: DataFrame, store: str, checkpoint: str, size: int, available_now: bool):
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = current_pickups(df)
        anchors, reach = {}, 0.0
        earlier = [b for b in tables.batch_names(spark, store) if b < _batch_name(batch_id)]
        if earlier:
            # The summarized points compete with the new rows, and the newest version of each
            # pickup counts: a late older one changes nothing, one without a location removes it.
            summary = tables.read_batches(spark, store, SUMMARY_SCHEMA).where(F.col("batch") == earlier[-1])
            held = summary.where("anchor").select("point_id", "v", "reach").collect()
            anchors, reach = {r["point_id"]: r["v"] for r in held}, max((r["reach"] for r in held), default=0.0)
            previous = summary.select(
                F.col("point_id").alias("pickup_id"), "loaded_at", F.col("v")[0].alias("lat"), F.col("v")[1].alias("lon"))
            rows = current_pickups(rows.unionByName(previous, allowMissingColumns=True))
        points = pickup_points(rows, keep=["loaded_at"], current=True).persist(StorageLevel.MEMORY_AND_DISK)
        chosen = farthest_first(points, size, dim=2).select("point_id")
        # At most ``size`` points each: those of this batch, and the anchors, which may have moved.
        ids = [r["point_id"] for r in chosen.collect()] + list(anchors)
        at = {r["point_id"]: r["v"] for r in points.where(F.col("point_id").isin(ids)).orderBy("point_id").collect()}
        stay = [(i, v) for i, v in at.items() if anchors.get(i) == v]
        kept, fillers, reach = merge_centers(stay, [(i, v) for i, v in at.items() if anchors.get(i) != v], size, reach)
        ids = [i for i, _ in kept]
        summary = points.where(F.col("point_id").isin(ids + [i for i, _ in fillers])).select(
            "point_id", "v", "loaded_at", F.col("point_id").isin(ids).alias("anchor"), F.lit(reach).alias("reach"))
        tables.write_batch(summary, store, _batch_name(batch_id))
        points.unpersist()

    return _run(pickups.writeStream.foreachBatch(write), checkpoint, available_now)


def latest_summary(spark: SparkSession, store: str) -> DataFrame:
    names = tables.batch_names(spark, store)
    log = tables.read_batches(spark, store, SUMMARY_SCHEMA)
    if not names:
        return log.select("point_id", "v")
    return log.where(F.col("batch") == names[-1]).select("point_id", "v")


def k_center_stream(pickups: DataFrame, store: str, checkpoint: str, k: int = 5,
                    available_now: bool = True):
    """Maintain k centers of streamed pickup points in bounded memory.

    After any number of micro-batches every point seen lies within 10 times the
    best radius of a center, as long as no center's pickup is corrected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return _summary_stream(pickups, store, checkpoint, k, available_now)


def stream_centers(spark: SparkSession, store: str, k: int) -> DataFrame:
    """The current centers ``(rank, point_id, radius)`` of a k-center stream."""
    return farthest_first(latest_summary(spark, store), k, dim=2)


def diversity_stream(pickups: DataFrame, store: str, checkpoint: str, k: int = 5, buckets: int = 4,
                     available_now: bool = True):
    """Maintain a k·L-point coreset of streamed pickup points."""
    if k < 1 or buckets < 1:
        raise ValueError("k and L must be at least 1")
    return _summary_stream(pickups, store, checkpoint, k * buckets, available_now)


def stream_diverse_subset(spark: SparkSession, store: str, k: int) -> DataFrame:
    """A diverse k-subset ``(rank, point_id, avg_distance)`` of everything seen."""
    return match_within_groups(latest_summary(spark, store), k)
