"""Benchmark decontamination through a positional inverted index of the corpus.

The index holds postings ``(term, document, position)`` of the words that the
benchmark's passages are looked up by: of every window of ten words the two
that are rarest in the whole corpus, and the rarest few of every item.  A posting minus the word's place in the
benchmark item says where in the document the item would begin.  Where the
lists of two rare words agree on that, the item's windows are compared word
by word with the document.  Where many of an item's rare words nearly agree,
the document holds an altered copy: a proximity match.

Only built-in column functions and joins are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.stored import stored
from dispersa.llm.words import word_array

WINDOW_WORDS = 10

# A proximity match: at least half of an item's rare words, and three of them,
# stand where the item would begin within a stretch of twice this many words.
NEAR_WORDS = 10
NEAR_TERMS = 3

# Rarest words looked up of every item, besides those of its windows, so that short items can match nearly too.
NEAR_PLACES = 5

# Benchmark text looked up in one pass over the documents.  Its rare words are
# sent to every task, so this bounds what is broadcast; a larger benchmark
# takes more passes.
BLOCK_BYTES = 32 * 1024 * 1024

END = ""  # The term of the posting that closes each document, at its word count.


def _windows(items: DataFrame) -> DataFrame:
    """``(item, start, place, term)``: every word of every window, with its place in the item."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    return items.select("item", "words", "width", F.explode(starts).alias("start")).select(
        "item", "start", F.posexplode(F.slice("words", F.col("start") + 1, F.col("width"))).alias("k", "term")) \
        .select("item", "start", (F.col("start") + F.col("k")).alias("place"), "term")


def _occurrences(texts: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, hits)`` for one block of benchmark items.

    Documents are ``(doc_id, text_hash, n_words)``; hits add the covered
    stretches ``(begin, stop)``, the ids of the items found and those of the
    items nearly found, for documents that have any.
    """
    windows = stored(_windows(items), "benchmark-windows")
    counts = stored(texts.select(F.explode(word_array("text")).alias("term")).groupBy("term").count()
                    .join(windows.select("term").distinct(), "term"), "term-counts")
    ranked = F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("terms")
    known = windows.join(counts, "term", "left")
    held = known.where(F.col("count").isNotNull())

    def rarest(terms: DataFrame, n: int, exact: bool) -> DataFrame:
        return terms.select("item", F.explode(F.slice("terms", 1, n)).alias("t")).select(
            "item", "t.place", "t.term", F.lit(exact).alias("exact"))

    # A window with a word that the corpus lacks cannot occur in it, but an altered copy may lack just that word.
    rare = rarest(known.groupBy("item", "start").agg(ranked).where(F.col("terms")[0]["count"].isNotNull()), 2, True) \
        .union(rarest(held.groupBy("item", "start").agg(ranked), 2, False)) \
        .union(rarest(held.drop("start").distinct().groupBy("item").agg(ranked), NEAR_PLACES, False))
    rare = stored(rare.groupBy("item", "place", "term").agg(F.max("exact").alias("exact")), "rare-places")
    terms = rare.select("term").union(texts.sparkSession.range(1).select(F.lit(END))).distinct()

    tokens = texts.select("doc_id", "text_hash",
                          F.posexplode(F.concat(word_array("text"), F.array(F.lit(END)))).alias("position", "term"))
    postings = stored(tokens.join(F.broadcast(terms), "term"), "postings")
    documents = postings.where(F.col("term") == END).select(
        "doc_id", "text_hash", F.col("position").cast("long").alias("n_words")).distinct()

    item = items.select("item", "item_id", "words", "width")
    met = postings.join(rare, "term").select(
        "doc_id", "text_hash", "item", "place", "exact", (F.col("position") - F.col("place")).alias("offset"))
    aligned = met.where("exact").groupBy("doc_id", "text_hash", "item", "offset").agg(F.count_distinct("place").alias("agreeing")) \
        .join(item, "item").where(F.col("agreeing") >= F.least(F.lit(2), F.col("width")))
    places = stored(aligned.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("offset", "item_id", "words", "width")).alias("places")), "aligned-places")

    # Merged at every size: what a task holds does not depend on how many documents have places.
    found = texts.alias("t").join(places.alias("p").hint("merge"), F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (
        F.col("t.text_hash") == F.col("p.text_hash"))).select("t.doc_id", "t.text_hash", "places", "text")

    def stretches(words):
        return F.filter(F.transform("places", lambda p: F.struct(p["item_id"].alias("item_id"), F.transform(
            F.filter(F.sequence(F.lit(0), F.size(p["words"]) - p["width"]), lambda s: (p["offset"] + s >= 0) & (
                F.slice(words, F.greatest(p["offset"] + s, F.lit(0)) + 1, p["width"])
                == F.slice(p["words"], s + 1, p["width"]))),
            lambda s: F.struct((p["offset"] + s).alias("begin"), (p["offset"] + s + p["width"]).alias("stop"))
        ).alias("stretches"))), lambda h: F.size(h["stretches"]) > 0)

    # As a lambda's argument the words are cut once per text, not once per comparison.
    hit = F.explode_outer(F.transform(F.array(word_array("text")), stretches)[0])
    hits = found.select("doc_id", "text_hash", hit.alias("hit")).where("hit is not null").select(
        "doc_id", "text_hash", "hit.stretches", F.array("hit.item_id").alias("item_ids"))

    # Each offset counts in two overlapping stretches, so no cluster is cut in two.
    stretch = F.floor(F.col("offset") / NEAR_WORDS)
    enough = rare.groupBy("item").agg(F.greatest(F.lit(NEAR_TERMS), F.count_distinct("place") / 2).alias("enough"))
    near = met.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))) \
        .groupBy("doc_id", "text_hash", "item", "stretch").agg(F.count_distinct("place").alias("agreeing")) \
        .where(F.col("agreeing") >= NEAR_TERMS).join(enough, "item").where("agreeing >= enough") \
        .join(item.select("item", "item_id"), "item") \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("item_id").alias("near_ids"))
    return documents, stored(hits.unionByName(near, allowMissingColumns=True), "benchmark-hits")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated, near_item_ids)``, one row per document.

    A window is ten consecutive words of a benchmark item; an item of fewer
    words is one window.  ``n_hit`` counts the document's words inside any
    occurrence of a window and ``item_ids`` lists the items with one, each
    once, sorted as text.  ``near_item_ids`` lists the proximity matches in the
    same way, exact ones included; items with fewer than three words that the
    corpus holds have none, and they do not make a document contaminated.  Null and wordless texts have no words, and items
    without words are never found.  An item without an id counts for
    ``n_hit`` only.  Equal rows (id and text) give one row; other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select("item_id", word_array("text").alias("words")).where(F.size("words") > 0).distinct() \
        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
                F.least(F.lit(WINDOW_WORDS), F.size("words")).alias("width"))
    items = stored(items, "benchmark-items")
    size = items.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    results = [_occurrences(texts, items.where(F.pmod("item", F.lit(blocks)) == b)) for b in range(blocks)]
    rows, hits = results[0]
    for _, more in results[1:]:
        hits = hits.unionByName(more)
    key = ["doc_id", "text_hash"]
    hits = hits.groupBy(*key).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("stretches", "item_ids", "near_ids")])
    # Stretches in order; each adds what lies beyond the end reached so far.
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))
    covered = F.aggregate(F.array_sort("stretches"), start, lambda done, s: F.struct(
        (done["covered"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["begin"], done["reached"]))).alias("covered"),
        F.greatest(done["reached"], s["stop"]).alias("reached")))["covered"]

    def listed(ids: str):
        return F.array_sort(F.array_distinct(F.transform(F.array_compact(ids), lambda i: i.cast("string"))))

    counted = hits.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), covered.cast("long").alias("n_hit"),
                          listed("item_ids").alias("item_ids"), listed("near_ids").alias("near_item_ids"))
    none = F.array().cast("array<string>")
    return rows.join(counted, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_hash").eqNullSafe(F.col("hash")), "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"),
                (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
                F.coalesce("near_item_ids", none).alias("near_item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark, all columns kept.

    Each text is judged by itself, so rows that repeat an id or have none are
    treated like any other.  Null and empty texts stay.
    """
    digest = F.xxhash64(F.col("text").cast("string"))
    texts = documents.select(digest.alias("doc_id"), "text")
    found = find_benchmark_passages(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("digest")).distinct()
    return documents.join(found, digest == found["digest"], "left_anti").select(*documents.columns)
