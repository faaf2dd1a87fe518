"""Word statistics over documents.

Input is a documents DataFrame with a ``text`` column, one document per row
(see :mod:`dispersa.sources.text`).  Words are cut at U+0020 only and compared
by exact code points (case, punctuation and Unicode form all matter).

Every count is a hash aggregate with a partial (map-side) phase, so a word
that makes up a large share of the corpus is summed inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispersa import storage
from dispersa.functions.text import split_words, utf16_length

STRATEGIES = ("direct", "salted", "partition")


def explode_words(docs: DataFrame, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``(*keep, word)``."""
    keep = list(keep or [])
    return docs.select(*keep, F.explode(split_words(text_col)).alias("word"))


def term_counts(docs: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Occurrences of each word within each document: ``(*id_cols, word, n)``."""
    id_cols = list(id_cols or ["doc_id", "sub_line"])
    return explode_words(docs, id_cols).groupBy(*id_cols, "word").agg(F.count("*").alias("n"))


def tf_idf(docs: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Weight of each word in each document: ``(*id_cols, word, n, n_documents, weight)``.

    ``weight`` is n times the logarithm of (documents + 1) / (n_documents + 1),
    so a word that stands in every document weighs nothing.  The numbers of
    documents are stored first; then Spark can split the rows of a frequent
    word over many tasks when it joins them.
    """
    counts = term_counts(docs, id_cols)
    spread = storage.checkpoint(counts.groupBy("word").agg(F.count("*").alias("n_documents")))
    total = docs.agg(F.count("*")).scalar()
    return counts.join(spread, "word").select(
        *[c for c in counts.columns], "n_documents",
        (F.col("n") * F.log((total + 1) / (F.col("n_documents") + 1))).alias("weight"))


def collocations(docs: DataFrame) -> DataFrame:
    """Every pair of adjacent words: ``(word, next_word, n, n_word, n_next, weight)``.

    ``n_word`` and ``n_next`` count the pairs that start with the one and end
    with the other word.  ``weight`` is n times the logarithm of how much more
    often the pair occurs than if both were independent.
    """
    pairs = F.transform(F.array(split_words("text")), lambda w: F.arrays_zip(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))).alias("word"),
        F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))).alias("next_word")))
    found = docs.select(F.explode(F.flatten(pairs)).alias("p")).select("p.word", "p.next_word")
    counts = storage.checkpoint(found.groupBy("word", "next_word").agg(F.count("*").alias("n")))
    starts = storage.checkpoint(counts.groupBy("word").agg(F.sum("n").alias("n_word")))
    ends = storage.checkpoint(counts.groupBy("next_word").agg(F.sum("n").alias("n_next")))
    total = starts.agg(F.sum("n_word").cast("double")).first()[0] or 0.0
    ratio = F.col("n") * F.lit(total) / (F.col("n_word").cast("double") * F.col("n_next"))
    return counts.join(starts, "word").join(ends, "next_word").select(
        "word", "next_word", "n", "n_word", "n_next", (F.col("n") * F.log(ratio)).alias("weight"))


# Precision of the stored vocabulary sketches: a standard error of 0.8%.
SKETCH_BITS = 14


def vocabulary_sketches(docs: DataFrame, day_col: str) -> DataFrame:
    """``(day, sketch)``: a mergeable distinct-count sketch of each day's words, also for days without any."""
    words = docs.select(F.col(day_col).alias("day"), F.explode_outer(split_words("text")).alias("word"))
    return words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))


def vocabulary_over_time(sketches: DataFrame) -> DataFrame:
    """``(day, vocabulary, vocabulary_7_days, vocabulary_to_date)`` from stored sketches alone.

    A day may have several sketches, also of the same words.  The spans are
    merged in day order, over one small row per day.
    """
    daily = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    by_day = Window.orderBy(F.unix_date("day"))

    def words(sketch):
        return F.hll_sketch_estimate(sketch).cast("double")

    return daily.select(
        "day", words(F.col("sketch")).alias("vocabulary"),
        words(F.hll_union_agg("sketch").over(by_day.rangeBetween(-6, 0))).alias("vocabulary_7_days"),
        words(F.hll_union_agg("sketch").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).alias("vocabulary_to_date"))


def word_count(docs: DataFrame, strategy: str = "direct", buckets: int = 4,
               id_cols: list[str] | None = None) -> DataFrame:
    """Corpus frequency of every word: ``(word, n)``.

    Three strategies give identical rows:

    * ``direct``: one aggregate; Spark adds the per-partition partial sums.
    * ``salted``: per-document counts are summed within ``buckets`` buckets,
      then per word.  The bucket is a hash of (document, word), so a retried
      task puts every count in the same bucket again.
    * ``partition``: the documents are spread round-robin over ``buckets``
      partitions and counted within each before the per-word total.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    if strategy == "direct":
        return explode_words(docs).groupBy("word").agg(F.count("*").alias("n"))
    if strategy == "partition":
        # The partial aggregate right after the round-robin exchange is the
        # per-partition count; the final aggregate adds the partial counts.
        spread = docs.select("text").repartition(buckets)
        return explode_words(spread).groupBy("word").agg(F.count("*").alias("n"))
    id_cols = list(id_cols or ["doc_id", "sub_line"])
    per_doc = term_counts(docs, id_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols], F.col("word")), F.lit(buckets))
    partial = per_doc.groupBy(bucket.alias("bucket"), "word").agg(F.sum("n").alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def count_documents(docs: DataFrame) -> DataFrame:
    """Number of documents: one row ``documents``."""
    return docs.agg(F.count("*").alias("documents"))


def count_distinct_words(docs: DataFrame) -> DataFrame:
    """Exact vocabulary size: one row ``vocabulary`` (0 when there are no words)."""
    return word_count(docs).agg(F.count("*").alias("vocabulary"))


def length_stats(counts: DataFrame) -> DataFrame:
    """From a ``(word, n)`` table: vocabulary, tokens and total UTF-16 length."""
    return counts.agg(
        F.count("*").alias("vocabulary"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
        F.sum(utf16_length("word")).cast("long").alias("total_length"),
    )


def _average_columns(stats: DataFrame) -> DataFrame:
    has_words = F.col("vocabulary") > 0
    return stats.select(
        F.when(has_words, F.expr("total_length div vocabulary")).cast("long").alias("average_word_length"),
        F.when(has_words, F.col("total_length") / F.col("vocabulary")).alias("average_exact"),
    )


def average_word_length(docs: DataFrame) -> DataFrame:
    """Mean UTF-16 length of the distinct words, truncated, and untruncated.

    One row ``(average_word_length bigint, average_exact double)``; each word
    counts once however often it occurs.  Both are null without words.
    """
    return _average_columns(length_stats(word_count(docs)))


def top_words(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words: ``(rank, word, n)``; ties by code point order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return rank_top(word_count(docs), "word", k)


def rank_top(counts: DataFrame, key: str, k: int, key_order=None) -> DataFrame:
    """The ``k`` rows with the largest ``n``, ties by ``key_order`` (default ``key``).

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its best k rows), so only k rows per task reach the final sort; the rank
    is then numbered over those k rows alone.
    """
    order_key = key_order if key_order is not None else F.col(key)
    top = counts.withColumn("_o", order_key).orderBy(F.desc("n"), F.asc("_o")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("_o"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "n")


def most_frequent_word(docs: DataFrame) -> DataFrame:
    """The most frequent word and its count; ties to the first in code point order."""
    return top_words(docs, 1).select("word", "n")


def term_counts_by_file(docs: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Word frequencies within each source file: ``(file_path, word, n)``."""
    return explode_words(docs, [file_col]).groupBy(file_col, "word").agg(F.count("*").alias("n"))


def approx_distinct_words(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size: one row ``vocabulary_estimate``.

    A HyperLogLog++ sketch per task is merged into one, so no word is
    shuffled.  Register maxima are order-free, so the estimate is the same
    on every run and for every partitioning; at ``rsd=0.01`` it is within 5%
    with a probability far above 0.95.
    """
    return explode_words(docs).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("vocabulary_estimate"))


def heavy_hitter_words(docs: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words making up at least a share ``phi`` of all word occurrences.

    Returns ``(word, n_estimate)`` with exact counts, which meets the
    ``n - eps N <= estimate <= n`` guarantee with no error at all.  The total
    ``N`` is a scalar subquery over the same counts, so the counting exchange
    is computed once and reused.
    """
    if not (0 < phi <= 1):
        raise ValueError("phi must be in (0, 1]")
    if not (0 < eps < phi):
        raise ValueError("eps must be in (0, phi)")
    counts = word_count(docs)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(phi) * total).select(
        "word", F.col("n").alias("n_estimate"))
