"""Documents from raw text lines.

A document is one line of text.  Raw rows may hold several lines (CR LF, CR
or LF), and a loader may deliver the same physical line more than once; both
are resolved here so every text job sees the same document set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispersa.functions.text import split_lines


def dedupe_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are copies.

    Copies agree in every column, so dropping repeated whole rows is the same
    as keeping one row per key.  Grouping on all columns plans as a hash
    aggregate (strings as keys, no sort), and its partial phase keeps one
    row per key in each task before the shuffle, so a line copied millions
    of times moves only once per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the input")
    return df.distinct()


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path``, with what :func:`number_lines` needs to tell their positions.

    Persist them in between where the files are many: numbering reads its input twice.
    """
    # Only LF ends a row here, so that the bytes of a file can be accounted for.
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"))
    return raw.select("file_path", "size", "block", F.octet_length("value").alias("bytes"),
                      F.posexplode(split_lines("value")).alias("sub", "line")) \
        .withColumn("line_id", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, file_path, line_no, line)`` for the result of :func:`text_file_lines`."""
    first = F.when(F.col("sub") == 0, F.col("bytes") + 1)
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("n"), F.sum(first).alias("bytes"), F.max("size").alias("size"))
    in_file = Window.partitionBy("file_path")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader skips a byte-order mark, so three bytes of the file are missing in its lines.
    blocks = blocks.select(
        F.col("file_path").alias("of_file"), F.col("block").alias("of_block"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id")).alias("shift"),
        (F.col("size") - F.sum("bytes").over(in_file) >= 2).alias("marked"))
    line_no = F.col("line_id") + F.col("shift")
    return lines.join(blocks, (F.col("file_path") == F.col("of_file")) & (F.col("block") == F.col("of_block"))).select(
        "line_id", "file_path", line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` (one file or a folder): ``(line_id, file_path, line_no, line)``.

    LF, CR LF and a lone CR end a line; a break at the end of a file adds no
    line.  ``line_no`` is the line's position in its file, from 0, however the
    file was split for reading: a split counts on from the lines before it.
    ``line_id`` is unique within one read.  A byte-order mark stays in its line.
    """
    return number_lines(text_file_lines(spark, path))


def explode_lines(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  position_col: str = "sub_line") -> DataFrame:
    """One row per line of ``text_col``; null texts give no rows."""
    keep = list(keep or [])
    return df.where(F.col(text_col).isNotNull()).select(
        *keep, F.posexplode(split_lines(text_col)).alias(position_col, text_col)
    )


def read_documents(text_lines: DataFrame, num_partitions: int | None = None,
                   id_col: str = "line_id", text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Documents ``(doc_id, sub_line, file_path, text)`` from raw text lines.

    Rows with the same ``id_col`` are copies of one line and count once; a
    null text gives nothing.  Each line of a text is one document, blank or
    all-space lines included, with the text unchanged.  ``num_partitions``
    spreads the documents round-robin over that many partitions, which
    changes no row.
    """
    if num_partitions is not None and num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    keep = ["file_path"] if keep is None else list(keep)
    lines = dedupe_by_key(text_lines.select(id_col, text_col, *keep), id_col)
    docs = explode_lines(lines.withColumnRenamed(id_col, "doc_id"), text_col,
                         ["doc_id", *keep]).withColumnRenamed(text_col, "text")
    docs = docs.select("doc_id", F.col("sub_line").cast("int").alias("sub_line"), *keep, "text")
    if num_partitions is not None:
        docs = docs.repartition(num_partitions)
    return docs


def documents_from_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents ``(doc_id, sub_line, text)`` from multi-line texts; every row is read."""
    return explode_lines(texts.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                         "text", ["doc_id"]).select(
        "doc_id", F.col("sub_line").cast("int").alias("sub_line"), "text")
