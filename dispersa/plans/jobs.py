"""End-to-end jobs with command-line style arguments.

Each job checks its arguments before it reads any data, so a wrong call
fails fast and writes nothing.  Run one from a shell with::

    PYTHONPATH=<folder that holds dispersa> spark-submit dispersa/plans/jobs.py word_count <K> <text_lines.parquet> <out_dir>
"""

from __future__ import annotations

import json
import logging
import sys
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa import storage
from dispersa.operators import classes, words
from dispersa.operators.centers import farthest_first
from dispersa.operators.distance import DEFAULT_SEED, sampled_diameter
from dispersa.operators.diversity import diameter, diameter_exact, match_within_groups
from dispersa.operators.positions import even_buckets, with_positions
from dispersa.plans import tables
from dispersa.sources.labels import parse_label_lines
from dispersa.sources.points import parse_point_lines, pickup_points
from dispersa.sources.text import dedupe_by_key, explode_lines, read_documents, read_text_files

log = logging.getLogger("dispersa.jobs")


class UsageError(ValueError):
    """Raised for a wrong argument count or value, before any data is read."""


def _positive_int(value: str, name: str) -> int:
    try:
        n = int(value)
    except (TypeError, ValueError):
        raise UsageError(f"{name} must be an integer, got {value!r}") from None
    if n < 1:
        raise UsageError(f"{name} must be at least 1, got {n}")
    return n


def _expect(args: list[str], n: int, usage: str) -> None:
    if len(args) != n:
        raise UsageError(f"expected {n} arguments, got {len(args)}: {usage}")


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Store a job's figures at ``path`` as one line of JSON."""
    spark.range(1).select(F.lit(json.dumps(report)).alias("report")).write.mode("errorifexists").text(path)


# --------------------------------------------------------------------------- word count

def word_count_job(spark: SparkSession, args: list[str]) -> DataFrame:
    """``K text_lines_path out_dir``: document and word statistics.

    Spreads the documents over K partitions, writes the word frequency table
    ``(word, n)`` to ``out_dir`` and returns one row ``(documents, tokens,
    vocabulary, average_word_length)``.  The statistics are read back from
    the written table, so the words are counted once.
    """
    _expect(args, 3, "K text_lines_path out_dir")
    k = _positive_int(args[0], "K")
    source, out = args[1], args[2]
    return _count_words(read_documents(spark.read.parquet(source), num_partitions=k), k, out)


def word_count_files(spark: SparkSession, args: list[str]) -> DataFrame:
    """``K path out_dir``: word frequencies ``(word, n)`` of the plain text files at ``path``.

    Every line is a document.  The frequencies are also written to
    ``<out_dir>/counts``, and the numbers of documents, tokens and distinct
    words with the average word length to ``<out_dir>/report``.
    """
    _expect(args, 3, "K path out_dir")
    k = _positive_int(args[0], "K")
    docs = read_text_files(spark, args[1]).select(F.col("line").alias("text")).repartition(k)
    stats = _count_words(docs, k, f"{args[2]}/counts").first()
    write_report(spark, stats.asDict(), f"{args[2]}/report")
    return spark.read.parquet(f"{args[2]}/counts")


def _count_words(docs: DataFrame, k: int, out: str) -> DataFrame:
    """Write the word frequencies of ``docs`` to ``out``; return their one row of statistics."""
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_docs = docs.count()
        words.word_count(docs, "partition", k).write.mode("errorifexists").parquet(out)
    finally:
        docs.unpersist()
    stats = words.length_stats(docs.sparkSession.read.parquet(out))
    has = F.col("vocabulary") > 0
    return stats.select(
        F.lit(n_docs).cast("long").alias("documents"),
        "tokens", "vocabulary",
        F.when(has, F.expr("total_length div vocabulary")).cast("long").alias("average_word_length"))


# --------------------------------------------------------------------------- class count

def class_count_files(spark: SparkSession, args: list[str]) -> DataFrame:
    """``K path out_dir``: class counts of the plain ``"<id> <class>"`` text files at ``path``.

    Counts, report and quarantine are stored and returned as by
    :func:`class_count_job` without ``strict``; equal lines are separate items.
    """
    _expect(args, 3, "K path out_dir")
    k = _positive_int(args[0], "K")
    return _count_classes(parse_label_lines(read_text_files(spark, args[1]), dedupe=False), k, args[2], strict=False)


def class_count_job(spark: SparkSession, args: list[str]) -> DataFrame:
    """``K label_lines_path out_dir [strict]``: class counts with a report.

    Returns ``(class, n)`` in class order and writes it to
    ``<out_dir>/counts``.  The most frequent class and the largest of K
    partitions go to ``<out_dir>/report`` (one JSON row, separate fields, so a
    class named like a field never mixes with it).  Invalid lines go to
    ``<out_dir>/quarantine`` with a reason; with ``strict`` the first of them
    fails the job before anything is written.
    """
    if len(args) not in (3, 4):
        raise UsageError(f"expected 3 or 4 arguments, got {len(args)}: K label_lines_path out_dir [strict]")
    k = _positive_int(args[0], "K")
    strict = False
    if len(args) == 4:
        if args[3].lower() not in ("true", "false"):
            raise UsageError(f"strict must be true or false, got {args[3]!r}")
        strict = args[3].lower() == "true"
    return _count_classes(parse_label_lines(spark.read.parquet(args[1])), k, args[2], strict)


def _count_classes(parsed: DataFrame, k: int, out: str, strict: bool) -> DataFrame:
    """Store counts, report and quarantine of parsed label lines; return the counts in class order."""
    spark = parsed.sparkSession
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(F.col("reason").isNotNull())
        if strict:
            first = bad.orderBy("line_id").limit(1).collect()
            if first:
                r = first[0]
                raise ValueError(f"invalid label line {r['line_id']} ({r['reason']}): {r['line']!r}")
        else:
            bad.select("line_id", "line", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
        items = parsed.where(F.col("reason").isNull()).select("item_id", "class")
        counts = classes.class_count(items, k)
        counts.write.mode("errorifexists").parquet(f"{out}/counts")
        top = classes.most_frequent_class(items).collect()
        biggest = classes.max_partition_size(items, k).collect()[0]["max_partition_size"]
    finally:
        parsed.unpersist()
    report = {
        "most_frequent_class": top[0]["class"] if top else None,
        "most_frequent_count": top[0]["n"] if top else None,
        "partitions": k,
        "max_partition_size": biggest,
    }
    write_report(spark, report, f"{out}/report")
    log.info("class count report: %s", report)
    return classes.order_by_class(spark.read.parquet(f"{out}/counts"))


# --------------------------------------------------------------------------- diameter

def diameter_job(spark: SparkSession, args: list[str]) -> DataFrame:
    """``k pickups_path [seed]``: exact, sampled and k-center diameters side by side.

    One row ``(n_points, exact, sampled, k_center)``; k above the point count
    is an error.
    """
    if len(args) not in (2, 3):
        raise UsageError(f"expected 2 or 3 arguments, got {len(args)}: k pickups_path [seed]")
    k = _positive_int(args[0], "k")
    seed = int(args[2]) if len(args) == 3 else DEFAULT_SEED
    pts = pickup_points(spark.read.parquet(args[1])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        if k > n:
            raise ValueError(f"k = {k} is larger than the {n} points")
        exact = diameter_exact(pts, 2).collect()[0]["diameter"]
        sampled = sampled_diameter(pts, k, seed, 2).collect()[0]["diameter"]
        centers = farthest_first(pts, k, dim=2, keep_vectors=True).select("point_id", "v")
        kc = diameter_exact(centers, 2).collect()[0]["diameter"]
    finally:
        pts.unpersist()
    schema = T.StructType([T.StructField("n_points", T.LongType()), T.StructField("exact", T.DoubleType()),
                           T.StructField("sampled", T.DoubleType()), T.StructField("k_center", T.DoubleType())])
    return spark.range(1).select(F.lit(n).cast("long").alias("n_points"), F.lit(exact).alias("exact"),
                                 F.lit(sampled).alias("sampled"), F.lit(kc).alias("k_center")) \
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# --------------------------------------------------------------------------- diversity

def diversity_job(spark: SparkSession, args: list[str]) -> DataFrame:
    """``k L pickups_path``: k diverse points through an L-bucket coreset.

    The points are held in L even buckets, each spread over all tasks; the coreset is built once, stored, and the matching runs on that
    stored coreset.  Returns ``(rank, point_id, avg_distance)`` with min(k,
    coreset size) rows.  The number of points, the coreset size and the
    average distance go to a report (one JSON row) in a new
    ``diversity-report`` folder under the session's shared folder.
    """
    _expect(args, 3, "k L pickups_path")
    k = _positive_int(args[0], "k")
    buckets = _positive_int(args[1], "L")
    pts = pickup_points(spark.read.parquet(args[2]))
    held = even_buckets(pts, buckets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_points = held.count()
        core = farthest_first(held, k, ["bucket"], dim=2, keep_vectors=True).select("point_id", "v")
        core = storage.checkpoint(core)
        core_size = core.count()
        solution = match_within_groups(core, k)
        solution = storage.checkpoint(solution)
        size = solution.count()
    finally:
        held.unpersist()
    if size != min(k, core_size):
        raise RuntimeError(f"solution has {size} points, expected {min(k, core_size)}")
    first = solution.first()
    report = {"n_points": n_points, "coreset_size": core_size, "avg_distance": first["avg_distance"] if first else None}
    write_report(spark, report, storage.scratch_path(spark, "diversity-report"))
    log.info("diversity report: %s", report)
    return solution


# --------------------------------------------------------------------------- point files

def _point_sets(spark: SparkSession, path: str) -> DataFrame:
    """``(dim, point_id, v)``: the valid points of comma-separated text files.

    Points of one dimension form a set, and ``point_id`` is a point's position
    in it, from 0, by ascending ``v``.
    """
    parsed = parse_point_lines(read_text_files(spark, path), dedupe=False).where(F.col("reason").isNull())
    return with_positions(parsed.select("dim", "v"), ["v"], ["dim"], "point_id")


def diameter_files(spark: SparkSession, args: list[str]) -> DataFrame:
    """``path [k [seed]]``: three diameters of every point set in the text files at ``path``.

    Rows ``(dim, n_points, exact, sampled, k_center)``, one per dimension; a
    set of fewer than k points is taken whole.
    """
    if len(args) not in (1, 2, 3):
        raise UsageError(f"expected 1 to 3 arguments, got {len(args)}: path [k [seed]]")
    k = _positive_int(args[1], "k") if len(args) > 1 else 5
    seed = int(args[2]) if len(args) > 2 else DEFAULT_SEED
    points = _point_sets(spark, args[0]).persist(StorageLevel.MEMORY_AND_DISK)
    rows = spark.createDataFrame([], "dim int, n_points long, exact double, sampled double, k_center double")
    try:
        for dim, n in sorted(map(tuple, points.groupBy("dim").count().collect())):
            of_dim = points.where(F.col("dim") == dim).select("point_id", "v")
            found = [diameter(of_dim, method, min(k, n), seed, dim).first()[0]
                     for method in ("exact", "sampled", "k_center")]
            rows = rows.unionByName(spark.range(1).select(
                F.lit(dim).alias("dim"), F.lit(n).cast("long").alias("n_points"),
                *[F.lit(d).alias(c) for d, c in zip(found, ("exact", "sampled", "k_center"))]))
    finally:
        points.unpersist()
    return rows


def diversity_files(spark: SparkSession, args: list[str]) -> DataFrame:
    """``path out_dir [k L]``: k diverse points of every point set in the text files at ``path``.

    Rows ``(dim, rank, v, avg_distance)``.  The coreset of L buckets is stored
    in ``<out_dir>/coreset`` and the points are chosen from there; each set's
    number of points and coreset size go to ``<out_dir>/report``.
    """
    if len(args) not in (2, 4):
        raise UsageError(f"expected 2 or 4 arguments, got {len(args)}: path out_dir [k L]")
    k, buckets = (_positive_int(args[2], "k"), _positive_int(args[3], "L")) if len(args) == 4 else (5, 4)
    # The ids are positions already, so their remainders are even buckets.
    points = _point_sets(spark, args[0]).withColumn("bucket", F.pmod("point_id", F.lit(buckets)).cast("int")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        farthest_first(points, k, ["dim", "bucket"], keep_vectors=True).select("dim", "point_id", "v") \
            .write.mode("errorifexists").parquet(f"{args[1]}/coreset")
        core = spark.read.parquet(f"{args[1]}/coreset")
        sizes = points.groupBy("dim").agg(F.count("*").alias("n_points")).join(
            core.groupBy("dim").agg(F.count("*").alias("coreset_size")), "dim")
        sizes.write.mode("errorifexists").json(f"{args[1]}/report")
    finally:
        points.unpersist()
    return match_within_groups(core, k, ["dim"]).join(core, ["dim", "point_id"]).select(
        "dim", "rank", "v", "avg_distance")


# --------------------------------------------------------------------------- vocabulary over time

SKETCH_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])


def load_vocabulary(text_lines: DataFrame, store: str) -> None:
    """Add the words of ``text_lines``, by the UTC day they were loaded, to the daily sketches in ``store``.

    Sketches of the same words merge into themselves, so lines may come
    repeatedly and in any order.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    docs = explode_lines(text_lines.withColumn("day", day), "text", ["day"])
    tables.write_batch(words.vocabulary_sketches(docs, "day"), store, uuid.uuid4().hex)


def stored_vocabulary(spark: SparkSession, store: str) -> DataFrame:
    """Vocabulary per day, per seven days and to date, from the sketches in ``store``."""
    return words.vocabulary_over_time(tables.read_batches(spark, store, SKETCH_SCHEMA))


# --------------------------------------------------------------------------- incremental word counts

MERGE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("line_id", T.LongType()),
])


def stored_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored frequency table ``(word, n)``: the latest committed version."""
    vs = tables.versions(spark, store)
    if not vs:
        return spark.createDataFrame([], "word string, n bigint")
    return tables.read_version(spark, store, vs[-1], MERGE_SCHEMA).where(
        F.col("kind") == "count").select("word", "n")


def word_count_merge(text_lines: DataFrame, store: str, start, end) -> DataFrame:
    """Merge the words of lines loaded in ``[start, end)`` into a stored table.

    Each version of ``store`` holds the full frequency table plus the line ids
    that version merged, written together in one Spark write, so a version is
    either wholly there or absent.  Lines merged by any earlier version are
    skipped, so rerunning a window changes nothing, and merging all windows
    in any order gives the word counts of all lines.
    """
    spark = text_lines.sparkSession
    vs = tables.versions(spark, store)
    merged = spark.createDataFrame([], "line_id bigint")
    counts = spark.createDataFrame([], "word string, n bigint")
    if vs:
        paths = [tables.version_path(spark, store, v) for v in vs]
        merged = spark.read.schema(MERGE_SCHEMA).parquet(*paths).where(
            F.col("kind") == "line").select("line_id")
        counts = stored_word_counts(spark, store)
    window = text_lines.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
    lines = dedupe_by_key(window.select("line_id", "file_path", "text"), "line_id") \
        .join(merged, "line_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if lines.isEmpty():
            return counts
        batch = words.word_count(read_documents(lines))
        total = counts.unionByName(batch).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        rows = total.select(F.lit("count").alias("kind"), "word", "n", F.lit(None).cast("long").alias("line_id")) \
            .unionByName(lines.select(F.lit("line").alias("kind"), F.lit(None).cast("string").alias("word"),
                                      F.lit(None).cast("long").alias("n"), "line_id"))
        tables.write_version(rows, store, (vs[-1] + 1) if vs else 1)
    finally:
        lines.unpersist()
    return stored_word_counts(spark, store)


JOBS = {
    "word_count": word_count_job,
    "class_count": class_count_job,
    "diameter": diameter_job,
    "diversity": diversity_job,
    "word_count_files": word_count_files,
    "class_count_files": class_count_files,
    "diameter_files": diameter_files,
    "diversity_files": diversity_files,
}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        print(f"usage: jobs.py {{{'|'.join(JOBS)}}} ARGS...", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"dispersa-{argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1:]).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
