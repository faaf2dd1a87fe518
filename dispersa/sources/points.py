"""Point sets from raw tables.

Three inputs give points ``(point_id bigint, v array<double>)``:

* comma-separated point lines (any dimension, validated per file),
* the pickup feed, a table of versioned rows of which the latest is current,
* stored feature vectors, validated per collection.

Every point job downstream relies on these checks: vectors are non-null,
finite and of one length, so distance expressions never see NaN or ragged
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.functions.parse import is_decimal, is_non_finite_word
from dispersa.functions.text import strip_one_cr
from dispersa.functions.vectors import is_finite, vector_problem
from dispersa.sources.text import dedupe_by_key


# --------------------------------------------------------------------------- point lines

def parse_point_lines(point_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct line with its parse: ``line_id, file_path, line, dim, v, reason``.

    One trailing CR and then all trailing commas are removed, and the rest is
    split at commas.  ``reason`` is the first problem that applies:
    ``empty``, ``not_finite`` (NaN, an infinity, or a number too large for a
    double), ``not_numeric``, or ``ragged`` when the dimension differs from the
    one most numeric lines of the same file have (ties: the smaller).  Pass
    ``dedupe=False`` when the lines are already one per line id.
    """
    lines = point_lines.select("line_id", "file_path", "line")
    if dedupe:
        lines = dedupe_by_key(lines, "line_id")
    body = F.regexp_replace(strip_one_cr("line"), r",+\z", "")
    fields = F.transform(F.split(body, ",", -1), lambda f: F.trim(f))
    parsed = lines.withColumn("_body", body).withColumn("_f", fields)
    not_finite = F.exists("_f", lambda f: is_non_finite_word(f) | (
        is_decimal(f) & (F.abs(f.cast("double")) == F.lit(float("inf")))))
    not_numeric = F.exists("_f", lambda f: ~is_decimal(f))
    early = (
        F.when(F.trim("_body") == F.lit(""), F.lit("empty"))
        .when(not_finite, F.lit("not_finite"))
        .when(not_numeric, F.lit("not_numeric"))
    )
    parsed = parsed.select(
        "line_id", "file_path", "line",
        F.size("_f").cast("int").alias("dim"),
        F.when(early.isNull(), F.transform("_f", lambda f: f.cast("double"))).alias("v"),
        early.alias("_early"),
    )
    # The usual dimension of each file: a small table, one row per file.  The
    # numeric test is counted rather than filtered, so both branches share the
    # same de-duplicating exchange.
    per_file = (
        parsed.groupBy("file_path", "dim").agg(F.count(F.when(F.col("_early").isNull(), 1)).alias("count"))
        .where(F.col("count") > 0)
        .groupBy("file_path")
        .agg(F.min_by("dim", F.struct(-F.col("count"), F.col("dim"))).alias("_file_dim"))
    )
    joined = parsed.join(per_file, "file_path", "left")
    reason = F.coalesce(
        F.col("_early"),
        F.when(F.col("dim") != F.col("_file_dim"), F.lit("ragged")),
    )
    return joined.select("line_id", "file_path", "line", "dim", "v", reason.alias("reason"))


def read_points(point_lines: DataFrame, strict: bool = True) -> DataFrame:
    """Points ``(point_id, file_path, dim, v)`` from comma-separated lines.

    ``point_id`` is the line id.  With ``strict`` an invalid line fails the
    query; without it invalid lines are left out (see
    :func:`invalid_point_lines`).
    """
    parsed = parse_point_lines(point_lines)
    if strict:
        message = F.concat(F.lit("invalid point line "), F.col("line_id").cast("string"),
                           F.lit(" ("), F.col("reason"), F.lit("): "), F.col("line"))
        parsed = parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message))
                              .otherwise(F.lit(True)))
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(F.col("line_id").alias("point_id"), "file_path", "dim", "v")


def invalid_point_lines(point_lines: DataFrame) -> DataFrame:
    """The distinct lines :func:`read_points` rejects: ``line_id, line, reason``."""
    return parse_point_lines(point_lines).where(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason")


# --------------------------------------------------------------------------- pickups

PICKUP_COLUMNS = ["pickup_id", "pickup_ts", "loaded_at", "base_code", "lat", "lon"]


def current_pickups(pickups: DataFrame) -> DataFrame:
    """One row per ``pickup_id``: the version with the latest ``loaded_at``.

    Rows equal in ``(pickup_id, loaded_at)`` are copies, so there is no tie.
    ``max_by`` is a partial aggregate: each map task keeps one version per id
    before the shuffle, so a hot id costs no more than a cold one.
    """
    row = F.struct(*[F.col(c) for c in PICKUP_COLUMNS])
    return (
        pickups.groupBy("pickup_id")
        .agg(F.max_by(row, F.col("loaded_at")).alias("r"))
        .select(*[F.col("r." + c).alias(c) for c in PICKUP_COLUMNS])
    )


def pickup_points(pickups: DataFrame, keep: list[str] | None = None, current: bool = False) -> DataFrame:
    """Pickup points ``(point_id, v)``: current rows with finite lat and lon.

    ``v = [lat, lon]`` in planar coordinates.  Points at equal coordinates stay
    separate points.  Pass ``current=True`` when the input already holds only
    current rows.
    """
    cur = pickups if current else current_pickups(pickups)
    keep = list(keep or [])
    return cur.where(is_finite("lat") & is_finite("lon")).select(
        F.col("pickup_id").alias("point_id"), F.array("lat", "lon").alias("v"), *keep)


def invalid_pickups(pickups: DataFrame) -> DataFrame:
    """Current pickup rows no point job can use: ``pickup_id, loaded_at, reason``.

    ``missing`` when lat or lon is null, else ``not_finite``.
    """
    cur = current_pickups(pickups)
    reason = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing"))
        .when(~(is_finite("lat") & is_finite("lon")), F.lit("not_finite"))
    )
    return cur.select("pickup_id", "loaded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- stored vectors

def classify_vectors(vectors: DataFrame, id_col: str, vec_col: str,
                     group_cols: list[str] | None = None) -> DataFrame:
    """Each distinct vector id with ``reason``: null when usable, else ``null``,
    ``null_element``, ``not_finite`` or ``wrong_length`` (its length differs
    from the one most vectors of its group have; ties: the smaller length).
    """
    group_cols = list(group_cols or [])
    if not group_cols:
        vectors = vectors.withColumn("_all", F.lit(0))
        return classify_vectors(vectors, id_col, vec_col, ["_all"]).drop("_all")
    distinct = dedupe_by_key(vectors.select(id_col, *group_cols, vec_col), id_col)
    with_len = distinct.withColumn("_len", F.size(vec_col))
    usual = (
        with_len.groupBy(*group_cols, "_len").agg(F.count(F.when(F.col(vec_col).isNotNull(), 1)).alias("count"))
        .where(F.col("count") > 0)
        .groupBy(*group_cols)
        .agg(F.min_by("_len", F.struct(-F.col("count"), F.col("_len"))).alias("_usual"))
    )
    joined = with_len.join(usual, group_cols, "left")
    reason = F.coalesce(vector_problem(vec_col),
                        F.when(F.col("_len") != F.col("_usual"), F.lit("wrong_length")))
    return joined.select(id_col, *group_cols, vec_col, reason.alias("reason"))


def feature_points(feature_vectors: DataFrame) -> DataFrame:
    """Usable feature vectors as points ``(collection, point_id, v)``."""
    c = classify_vectors(feature_vectors, "vec_id", "v", ["collection"])
    return c.where(F.col("reason").isNull()).select(
        "collection", F.col("vec_id").alias("point_id"), F.col("v").cast("array<double>").alias("v"))


def invalid_feature_vectors(feature_vectors: DataFrame) -> DataFrame:
    """Feature vectors point jobs must skip: ``vec_id, collection, reason``."""
    c = classify_vectors(feature_vectors, "vec_id", "v", ["collection"])
    return c.where(F.col("reason").isNotNull()).select("vec_id", "collection", "reason")


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Usable embedding vectors as points ``(point_id, v)``, widened to double."""
    e = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    c = classify_vectors(e, "vec_id", "v")
    return c.where(F.col("reason").isNull()).select(F.col("vec_id").alias("point_id"), "v")


def center_set(center_sets: DataFrame, name: str, dim: int | None = None) -> DataFrame:
    """Centers ``(center_id, v)`` of one set; an empty set or a center of
    another dimension fails the query."""
    c = center_sets.where(F.col("center_set") == F.lit(name)).select(
        "center_id", F.col("v").cast("array<double>").alias("v"))
    if dim is not None:
        message = F.concat(F.lit("center "), F.col("center_id").cast("string"),
                           F.lit(f" of set '{name}' does not have dimension {dim}"))
        c = c.where(F.when(F.size("v") != F.lit(dim), F.raise_error(message)).otherwise(F.lit(True)))
    return c

