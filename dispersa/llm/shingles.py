"""Vectorized hashing of the words and word shingles of whole texts.

A batch of texts is read as one byte array.  Word borders, word hashes and
shingle hashes are found with array operations, a few megabytes of text at a
time, so the memory of a task does not depend on its batch size (a single
longer text is a piece of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 2_000_000

# Bytes that end a word: the space and U+0009 to U+000D.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` repeatable random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = random_words(11, 256)
SHINGLE_FACTORS = random_words(23, SHINGLE_WORDS)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces ``(first row, bytes, offsets)`` of a string array; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_borders(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """``(starts, stops, border)``: the bytes of every word, and where each text's
    words begin (``border[i]`` to ``border[i + 1]``)."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words never run on from one text into the next.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """The hash of every word; ``letters`` maps its bytes, by default A-Z to lower case."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    factors = random_words(37, int(lengths.max()))
    values = BYTE_VALUES[letters[data[place + np.repeat(starts, lengths)]]]
    return mix(np.add.reduceat(values * factors[place], at) + lengths.astype(np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each piece its first row and the sorted distinct shingle hashes of every text.

    A text of fewer than five words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for first, data, offsets in text_chunks(texts):
        starts, stops, border = word_borders(data, offsets)
        words = word_hashes(data, starts, stops)
        n = len(words)
        runs = np.zeros(max(n - SHINGLE_WORDS + 1, 0), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += words[k:k + len(runs)] * SHINGLE_FACTORS[k]
        runs = mix(runs)
        sets = []
        for a, b in zip(border[:-1].tolist(), border[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
            elif b > a:
                short = (words[a:b] * SHINGLE_FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, sets
