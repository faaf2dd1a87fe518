"""Text quality without labels: a weak-label model and a hashed linear scorer.

Simple labellers look at the surface of a text (capitals, marks, repeats) and
vote for or against it, or abstain.  Expectation-maximisation finds from all
documents' votes how often each labeller is right and how likely each vote
pattern means a bad text.  These posteriors train a logistic scorer on hashed
word features, which judges every whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.llm.shingles import mix, text_chunks, word_borders, word_hashes

# Documents that the scorer is trained on; the votes of all documents are used.
TRAINING_DOCUMENTS = 8_000
FEATURES = 1024

# Texts of fewer words get no votes, and so the benefit of the doubt.
LEAST_WORDS = 5

CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
SMALL = np.isin(np.arange(256), np.arange(97, 123))
MARK = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
PLAIN = CAPITAL | SMALL | (np.arange(256) > 127) | np.isin(np.arange(256), np.arange(48, 58))


def _shares(data: np.ndarray, offsets: np.ndarray):
    """Per text the measures that the labellers judge, its number of words, and the word features."""
    starts, stops, border = word_borders(data, offsets)
    words = word_hashes(data, starts, stops)
    sizes = np.diff(border)
    many = np.maximum(sizes, 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[at[1:]] - total[at[:-1]]

    last = data[stops - 1]
    before = np.where(stops - starts > 1, data[np.maximum(stops - 2, 0)], 0)
    text_of = np.repeat(np.arange(len(sizes)), sizes)

    def like(back: int) -> np.ndarray:
        """Words equal to the one so many words before them in their text."""
        same = np.zeros(len(words), bool)
        same[back:] = (words[back:] == words[:-back]) & (text_of[back:] == text_of[:-back])
        return same

    repeated, again = like(1), like(2)
    plain = np.concatenate([[0], np.cumsum(PLAIN[data])])
    bare = plain[stops] == plain[starts]
    capitals, small = per_text(CAPITAL[data], offsets), per_text(SMALL[data], offsets)
    shares = np.stack([
        capitals / np.maximum(capitals + small, 1), per_text(MARK[data], offsets) / many,
        per_text(MARK[last] & (before == last), border) / many, per_text(bare, border) / many,
        per_text(repeated, border) / many, per_text(again, border) / many], axis=1)
    first = data[starts]
    features = np.stack([
        mix(last.astype(np.uint64) * np.uint64(256) + before), mix(first.astype(np.uint64) + np.uint64(1 << 20)),
        mix(repeated.astype(np.uint64) + np.uint64(1 << 21)), mix(bare.astype(np.uint64) + np.uint64(1 << 22))], axis=1)
    return shares, sizes, border, (features % np.uint64(FEATURES)).astype(np.int64)


# Above these the labellers call a text bad: the share of capitals among
# letters; marks per word; words ending in a doubled mark; words without any
# letter or digit; words equal to the one before; words equal to the last but one.
LIMITS = np.array([0.3, 0.3, 0.2, 0.15, 0.15, 0.15])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            shares, sizes, _, _ = _shares(data, offsets)
            votes = np.where(sizes[:, None] < LEAST_WORDS, -1, shares > LIMITS)
            found, counts = np.unique(votes, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(counts)],
                                             ["votes", "n"])


class VoteModel:
    """How likely a bad and a good text are to get each labeller's vote."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 100):
        bad = np.where((votes == 1).any(axis=1), 0.9, 0.05)
        for _ in range(rounds):
            weights = np.stack([bad * counts, (1 - bad) * counts])
            self.share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            voted = weights @ (votes >= 0)
            # One vote of each kind is assumed beforehand, so no rate is 0 or 1.
            self.rates = (weights @ (votes == 1) + 1) / (voted + 2)
            bad = self.bad(votes)

    def bad(self, votes: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are bad."""
        yes, no = (votes == 1).astype(float), (votes == 0).astype(float)
        odds = np.log(self.share)[:, None] + np.log(self.rates) @ yes.T + np.log(1 - self.rates) @ no.T
        return 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -500, 500)))


def _counts(border: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Root of each feature's share of a text's words."""
    sizes = np.diff(border)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    cells = (text_of[:, None] * FEATURES + features).ravel()
    counts = np.bincount(cells, minlength=len(sizes) * FEATURES).reshape(len(sizes), FEATURES)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None]).astype(np.float32)


def _blocks(border: np.ndarray, features: np.ndarray, rows: int = 2000) -> Iterator[np.ndarray]:
    for at in range(0, len(border) - 1, rows):
        part = border[at:at + rows + 1]
        yield _counts(part - part[0], features[part[0]:part[-1]])


def _trainer(model: VoteModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                shares, sizes, border, features = _shares(data, offsets)
                bad = model.bad(np.where(sizes[:, None] < LEAST_WORDS, -1, shares > LIMITS))
                table = np.concatenate([*_blocks(border, features)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(bad), pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), FEATURES).cast(
                        pa.list_(pa.float32()))], ["bad", "features"])

    return rows


def fit_scorer(features: np.ndarray, bad: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression on soft labels."""
    table = np.concatenate([features, np.ones((len(features), 1), np.float32)], axis=1)
    weights, speed = np.zeros(table.shape[1]), np.zeros(table.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(table @ weights.astype(np.float32), -50, 50))) - bad
        speed = 0.9 * speed - 0.5 * (table.T @ error.astype(np.float32) / len(table) + decay * weights)
        weights = weights + speed
    return weights


def learn_quality(documents: DataFrame) -> np.ndarray:
    """The scorer's weights, learned from the votes on all documents.

    The votes come to the driver as one count per pattern.  The scorer sees
    about ``TRAINING_DOCUMENTS`` distinct texts, never over twice as many,
    chosen by a hash of the text.
    Without documents all weights are 0.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    patterns = texts.mapInArrow(_votes, "votes array<int>, n long") \
        .groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not patterns:
        return np.zeros(FEATURES + 1)
    counts = np.array([r["n"] for r in patterns], float)
    model = VoteModel(np.array([r["votes"] for r in patterns]), counts)
    every = math.ceil(counts.sum() / TRAINING_DOCUMENTS)
    # Copies count once, so a text that fills a large part of the corpus cannot fill the sample.
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct().limit(2 * TRAINING_DOCUMENTS)
    rows = chosen.mapInArrow(_trainer(model), "bad double, features array<float>").toArrow()
    if not rows.num_rows:
        return np.zeros(FEATURES + 1)
    table = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return fit_scorer(table, rows["bad"].to_numpy())


def _scorer(weights: np.ndarray, keep_text: bool = True):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                _, sizes, border, features = _shares(data, offsets)
                sums = np.concatenate([t @ weights[:-1] for t in _blocks(border, features)]) + weights[-1]
                quality = np.where(sizes < LEAST_WORDS, 0.5, 1 / (1 + np.exp(np.clip(sums, -50, 50))))
                names = [c for c in batch.schema.names if keep_text or c != "text"]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(first, len(sizes)) for c in names), pa.array(quality)], [*names, "quality"])

    return score


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, quality, kept)`` for every input row.

    ``quality`` is the probability that the text is good; texts from 0.5 on are
    kept.  Texts of fewer than five words, null and empty ones included, cannot
    be judged: they get 0.5 and are kept.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_scorer(weights, keep_text=False), "doc_id long, quality double")
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """``documents`` without the texts that the scorer, learned from them, rejects.

    All columns are kept.  Null, empty and very short texts stay, and rows that
    repeat a text share its fate.
    """
    weights = learn_quality(documents)
    others = [c for c in documents.columns if c != "text"]
    row = documents.select(F.struct(*others).alias("others"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([*row.schema.fields, T.StructField("quality", T.DoubleType())])
    return row.mapInArrow(_scorer(weights), schema).where("quality >= 0.5").select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns])
