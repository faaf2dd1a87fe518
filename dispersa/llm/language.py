"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is bound into
one vector by multiplying its letters' vectors, each shifted by its place; a
text is the sum of its triples' vectors.  A language's prototype is the sum
over its training texts, and a text gets the language whose prototype has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.word_pieces import text_slices

DIMENSIONS = 512
UNKNOWN = "und"

# Cells of the text-by-triple count matrix held at a time.
MATRIX_CELLS = 4_000_000


class TripleVectors:
    """Sums of triple vectors for batches of texts."""

    def __init__(self):
        self.letters: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)
        return self.letters[code]

    def sums(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """``(first row, vectors)``: one vector per text, all zero for a text without letters."""
        # Everything but letters is a word border (code 0); each text ends with one.
        joined = "\0".join(t.lower().replace("\0", " ") for t in texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        text_of = np.cumsum(codes == 0) - (codes == 0)
        place, found = pd.factorize(codes)
        values = np.array([c if chr(c).isalpha() else 0 for c in found.tolist()], np.int64)
        codes = np.concatenate([[0], values[place]])
        middle = np.flatnonzero(codes)
        triples = (codes[middle - 1] << 42) | (codes[middle] << 21) | codes[middle + 1]
        text_of = text_of[middle - 1]
        column, distinct = pd.factorize(triples)
        mask = (1 << 21) - 1
        vectors = np.ones((len(distinct), DIMENSIONS), np.float32)
        for shift, step in ((42, 2), (21, 1), (0, 0)):
            used, row = np.unique((distinct >> shift) & mask, return_inverse=True)
            if len(used):
                vectors *= np.stack([np.roll(self._letter(c), step) for c in used.tolist()])[row]
        rows = max(1, MATRIX_CELLS // max(1, len(distinct)))
        for first in range(0, len(texts), rows):
            n = min(rows, len(texts) - first)
            a, b = np.searchsorted(text_of, [first, first + n])
            cells = (text_of[a:b] - first) * len(distinct) + column[a:b]
            counts = np.bincount(cells, minlength=n * len(distinct)).reshape(n, len(distinct))
            yield first, counts.astype(np.float32) @ vectors


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    triples, sums = TripleVectors(), {}
    for batch in batches:
        for part, texts in text_slices(batch):
            langs = np.array(part.column("lang").to_pylist(), object)
            for first, vectors in triples.sums(texts):
                for lang in set(langs[first:first + len(vectors)]):
                    own = vectors[langs[first:first + len(vectors)] == lang].sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + own
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                      pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                     ["lang", "profile"])


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The unit prototype of every language in ``(text, lang)``, from all rows with both.

    Tasks add up their own texts first; what reaches the driver is one vector
    per language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    cells = rows.mapInArrow(_profiles, "lang string, profile array<double>") \
        .select("lang", F.posexplode("profile").alias("place", "value"))
    sums = cells.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells")).select("lang", "cells.value")
    found = {r["lang"]: np.array(r["value"]) for r in sums.orderBy("lang").collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in found.items() if v.any()}


def _predictor(prototypes: dict[str, np.ndarray]):
    names = [*prototypes, UNKNOWN]
    table = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = TripleVectors()
        for batch in batches:
            for part, texts in text_slices(batch):
                best, scores = [], []
                for _, vectors in triples.sums(texts):
                    lengths = np.linalg.norm(vectors, axis=1)
                    cosines = (vectors @ table) / np.where(lengths > 0, lengths, 1)[:, None]
                    cosines[:, -1] = np.where(lengths > 0, -2, 2)
                    if len(names) == 1:
                        cosines[:] = 2
                    top = cosines.argmax(axis=1)
                    best += [names[k] for k in top]
                    scores.append(np.where(top == len(names) - 1, 0, np.clip(cosines.max(axis=1), 0, 1)))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(best, pa.string()), pa.array(np.concatenate(scores).astype(float))],
                    ["doc_id", "lang_pred", "score"])

    return predict


def identify_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every input row, from its whole text alone.

    ``score`` is the cosine with the chosen prototype, at least 0.  A text
    that is null or has no letter is ``und`` with score 0, and so is every
    text when there are no prototypes.  Ties go to the first language by name.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predictor(prototypes), "doc_id long, lang_pred string, score double")
