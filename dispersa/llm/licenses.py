"""Licence scan by a positional index of rare licence words.

The words of all licence templates are weighted by how rare they are among
the documents (inverse document frequency).  A template counts only where its
mandatory key phrase stands word for word, so the rarest word of that phrase
is posted as ``(template, place)``.  Its position in a document minus its
place in the template is where the template would begin, and the template is
compared there.  Every template is looked up, however many a document holds.

Only built-in column functions are used, and a document never leaves its row.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa.llm.license_texts import TEMPLATES, Template
from dispersa.llm.words import LOWER, UPPER, word_array

# Share of a template's word weight that must stand in place.
LEAST_SCORE = 0.8

# Phrases that give their label wherever they stand.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]


def _words(text: str) -> list[str]:
    lower = text.translate(str.maketrans(UPPER, LOWER))
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower) if w]


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _place(words: list[str], phrase: list[str]) -> int:
    """Where ``phrase`` first stands in ``words``."""
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def _stands(words: Column, at: Column, phrase: list[str]) -> Column:
    """Whether ``phrase`` stands in ``words`` from position ``at`` on."""
    return reduce(lambda a, b: a & b, [F.get(words, at + k) == F.lit(w) for k, w in enumerate(phrase)])


def word_weights(documents: DataFrame, templates: list[Template]) -> dict[str, float]:
    """The inverse document frequency of every template word, from one pass over all documents."""
    terms = sorted({w for t in templates for w in _words(t.text)} | {w for _, p in PHRASES for w in _words(p)})
    present = documents.select(F.array_intersect(_literal(terms), word_array("text")).alias("terms"))
    # The empty term counts the documents themselves.
    counts = {r["term"]: r["n"] for r in present.select(F.explode(F.concat("terms", F.array(F.lit("")))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("n")).collect()}
    return {t: math.log((counts.get("", 0) + 1) / (counts.get(t, 0) + 0.5)) for t in terms}


def scan_licenses(documents: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Licence phrases and templates of every document.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score)``.  ``n_base`` counts the places where one of the fixed
    phrases stands, ``first_word`` and ``last_word`` are the smallest and
    largest of them (null without any), ``base_labels`` their labels.
    ``labels`` adds those of the templates found.  ``score`` is the largest
    share of a template's word weight found in place, 1 for a fixed phrase.
    Null and empty texts have no words and no labels.  Every input row gives
    one row; other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    weights = word_weights(documents, templates)
    rarest = sorted(weights, key=lambda w: (-weights[w], w))
    nothing = F.array().cast("array<int>")
    words = F.col("words")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), word_array("text").alias("words"))
    rows = rows.withColumn("own", F.array_intersect(_literal(rarest), words))

    def places(phrase: list[str]) -> Column:
        rare = min(phrase, key=rarest.index)
        found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _stands(words, i, phrase))
        return F.when(F.array_contains("own", rare), found).otherwise(nothing)

    for k, (_, phrase) in enumerate(PHRASES):
        rows = rows.withColumn(f"base_{k}", places(_words(phrase)))

    texts = [(t, _words(t.text), _words(t.key_phrase)) for t in templates]
    known = F.array(*[F.struct(
        F.lit(t.label).alias("label"), _literal(w).alias("words"),
        F.array(*[F.lit(weights[x] / sum(weights[y] for y in w)) for x in w]).alias("weights"), _literal(key).alias("key"),
        F.lit(_place(w, key)).alias("key_place")) for t, w, key in texts])
    posted: dict[str, list[Column]] = {}
    for n, (_, w, key) in enumerate(texts):
        rare = min(key, key=rarest.index)
        posted.setdefault(rare, []).append(F.struct(
            F.lit(n).alias("template"), F.lit(_place(w, key) + key.index(rare)).alias("place")))
    postings = F.create_map(*[x for term, places in posted.items() for x in (F.lit(term), F.array(*places))])

    rows = rows.withColumn("looked_up", F.array_intersect("own", _literal(list(posted))))
    hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains("looked_up", F.get(words, i)))
    begins = F.flatten(F.transform(hits, lambda i: F.transform(
        F.element_at(postings, F.get(words, i)),
        lambda p: F.struct(p["template"].alias("template"), (i - p["place"]).alias("begin")))))
    rows = rows.withColumn("begins", F.when(F.size("looked_up") > 0, begins))

    def compare(b: Column) -> Column:
        t = F.get(known, b["template"])
        share = F.aggregate(F.sequence(F.lit(0), F.size(t["words"]) - 1), F.lit(0.0), lambda done, k: done + F.when(
            F.get(words, b["begin"] + k) == F.get(t["words"], k), F.get(t["weights"], k)).otherwise(0.0))
        at = b["begin"] + t["key_place"]
        key = (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(t["key"])) == t["key"])
        return F.struct(t["label"].alias("label"), F.when(key, F.least(share, F.lit(1.0))).otherwise(0.0).alias("score"))

    rows = rows.withColumn("matches", F.filter(F.transform("begins", compare), lambda m: m["score"] >= LEAST_SCORE))
    base = F.concat(*[f"base_{k}" for k in range(len(PHRASES))])
    base_labels = F.array_compact(F.array(*[
        F.when(F.size(f"base_{k}") > 0, F.lit(label)) for k, (label, _) in enumerate(PHRASES)]))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), base.alias("base"),
                       F.array_sort(F.array_distinct(base_labels)).alias("base_labels"),
                       F.coalesce("matches", F.array().cast("array<struct<label:string,score:double>>")).alias("matches"))
    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"), F.array_max("base").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.col("matches.label"))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("matches.score")), F.lit(0.0))).alias("score"))
