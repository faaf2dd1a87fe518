"""Periodic runs of words, found once per rule of a grammar.

Re-Pair gives every pair of neighbouring symbols that occurs twice a symbol of
its own, most frequent pairs first, until no pair repeats.  Texts that share a
passage share its symbols.  A run lies across the border of the two halves of
exactly one symbol, or across a border between the symbols that a text ends up
as.  So the runs across each border are computed once and then translated to
all places that the symbol stands for.  Of the intervals found, only those
that no other one of the same period contains are runs of the text.

One grammar covers a few megabytes of text; all steps are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.shingles import mix, text_chunks, word_borders, word_hashes

LEAST_WORDS = 24
LEAST_REPEATS = 3

# Equal words that a run of the shortest length has on one side of any border inside it.
SHORTEST_STRETCH = 4

_RUNS = "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"

BASE = 0x9E3779B97F4A7C15
SAME = np.arange(256, dtype=np.uint8)


class Grammar(NamedTuple):
    """Symbols below ``first_rule`` are words.  Rule ``r`` is symbol ``first_rule + r``: its halves
    ``left`` and ``right``, and one place where it stands, ``begin`` to ``stop`` with its border at ``middle``."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    begin: np.ndarray
    middle: np.ndarray
    stop: np.ndarray
    rounds: list[int]  # Number of rules after each round; the halves of a rule are from earlier rounds.
    symbols: np.ndarray  # What the texts end up as, one after another,
    starts: np.ndarray  # and the word at which each symbol begins.


def re_pair(words: np.ndarray, text_of: np.ndarray) -> Grammar:
    """The grammar of numbered words; ``text_of`` names the text of each word, and no pair crosses texts.

    A round replaces every pair that is more frequent than the pairs
    overlapping it, so many frequent pairs get their symbols at once.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    first_rule = next_symbol = int(words.max()) + 1 if len(words) else 0
    open_pairs = text_of[1:] == text_of[:-1]
    rules, rounds = [], []
    while True:
        at = np.flatnonzero(open_pairs)
        _, kind, count = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        often = count[kind] > 1
        at, kind = at[often], kind[often]
        if not len(at):
            break
        order = np.empty(len(count), np.int64)
        order[np.argsort(count, kind="stable")] = np.arange(len(count))
        rank = order[kind]
        # Neighbouring pairs of one kind (a a a) form a stretch, of which every other pair is replaced.
        touching = at[1:] == at[:-1] + 1
        first = np.flatnonzero(np.concatenate([[True], ~touching | (rank[1:] != rank[:-1])]))
        before = np.concatenate([[-1], np.where(touching, rank[:-1], -1)])[first]
        after = np.concatenate([np.where(touching, rank[1:], -1), [-1]])[np.concatenate([first[1:], [len(at)]]) - 1]
        stretch = np.repeat(np.arange(len(first)), np.diff(np.concatenate([first, [len(at)]])))
        wins = (rank[first] > before) & (rank[first] > after)
        chosen = wins[stretch] & ((np.arange(len(at)) - first[stretch]) % 2 == 0)
        places = at[chosen]
        _, example, new = np.unique(kind[chosen], return_index=True, return_inverse=True)
        ends = np.concatenate([starts[1:], [len(words)]])
        shown = places[example]
        rules.append(np.stack([symbols[shown], symbols[shown + 1], starts[shown], starts[shown + 1], ends[shown + 1]]))
        rounds.append((rounds[-1] if rounds else 0) + len(shown))

        repeated, replaced, kept = (np.zeros(len(symbols), bool) for _ in range(3))
        repeated[at] = replaced[places] = True
        kept[:] = True
        kept[places + 1] = False
        symbols[places] = next_symbol + new
        next_symbol += len(shown)
        left = np.flatnonzero(kept)
        symbols, starts = symbols[left], starts[left]
        # A pair that occurs once stays single; only pairs with a new symbol have to be counted.
        changed = replaced[left]
        open_pairs = (text_of[starts[1:]] == text_of[starts[:-1]]) & (repeated[left[:-1]] | changed[:-1] | changed[1:])
    table = np.concatenate(rules, axis=1) if rules else np.zeros((5, 0), np.int64)
    return Grammar(first_rule, *table, rounds, symbols, starts)


class Stretches:
    """Compares stretches of words by one product and one subtraction each."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.ones(n + 1, np.uint64)
        powers[1:] = BASE
        inverse = np.ones(n + 1, np.uint64)
        inverse[1:] = pow(BASE, -1, 1 << 64)
        powers, self.inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes) * powers[:n], dtype=np.uint64)])

    def value(self, start: np.ndarray, words) -> np.ndarray:
        return (self.sums[start + words] - self.sums[start]) * self.inverse[start]

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words, ``most`` at the most, agree from ``a`` and ``b`` on (or before them)."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            back = half if backwards else 0
            same = self.value(a - back, half) == self.value(b - back, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, value)`` for every value from ``first`` up to ``stop`` of each row."""
    many = np.maximum(stop - first, 0)
    rows = np.repeat(np.arange(len(first)), many)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many) + first[rows]


def _repeating(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which ``(value, text)`` may occur twice: no repeated one is missed, few single ones are kept."""
    bits = max(len(values), 2).bit_length() + 2
    cells = ((values + text.astype(np.uint64)) * np.uint64(BASE)) >> np.uint64(64 - bits)
    cells = cells.astype(np.int64)
    return np.bincount(cells, minlength=1 << bits)[cells] > 1


def runs_across(stretches: Stretches, text_of: np.ndarray, text_stop: np.ndarray,
                low: np.ndarray, border: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``(row, start, stop, period)``: the runs that lie across ``border`` within ``low`` to ``high``.

    ``text_stop`` is where the text of each word ends.  On one side of the
    border a run has half of its words or more, so a stretch of half a period
    stands there and again one period further.  Periods are tried by size, and
    only where a stretch of that length does repeat in its text.
    """
    n, found = len(text_of), []
    at, rows = np.arange(n), np.flatnonzero(high - low >= LEAST_WORDS)
    width, least, most = SHORTEST_STRETCH, 1, 4 * SHORTEST_STRETCH - 1
    while len(rows) and len(at):
        at = at[at + width <= text_stop[at]]
        values = stretches.value(at, width)
        again = _repeating(values, text_of[at])
        at, values = at[again], values[again]
        order = np.lexsort((values, text_of[at]))
        at, values = at[order], values[order]
        same = (values[1:] == values[:-1]) & (text_of[at[1:]] == text_of[at[:-1]])
        again = np.append(same, False) | np.append(False, same)[:len(at)]
        at, group = at[again], np.cumsum(np.append(True, ~same)[:len(at)])[again]
        keys, group_of = group * n + at, np.full(n + 1, -1)
        group_of[at] = group
        for after in (True, False):
            begin = border[rows] - (0 if after else width)
            fits = group_of[begin] >= 0
            row, begin = rows[fits], begin[fits]
            fits = (begin >= low[row]) & (begin + width <= high[row])
            row, begin = row[fits], begin[fits]
            base = group_of[begin] * n
            if after:
                first, last = begin + least, np.minimum(begin + most, high[row] - width)
            else:
                first, last = np.maximum(begin - most, low[row]), begin - least
            which, place = _ranges(np.searchsorted(keys, base + first), np.searchsorted(keys, base + last, "right"))
            other = keys[place] - base[which]
            row, a, b = row[which], np.minimum(begin[which], other), np.maximum(begin[which], other)
            start = a - stretches.shared(a, b, a - low[row], backwards=True)
            stop = b + stretches.shared(a, b, high[row] - b)
            long = stop - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * (b - a))
            found.append(np.stack([row, start, stop, b - a])[:, long])
        width, least, most = 2 * width, most + 1, 2 * most + 1
        rows = rows[high[rows] - low[rows] >= LEAST_REPEATS * least]
        # A longer stretch repeats only where its beginning does.
        at = np.sort(at)
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def _derived(grammar: Grammar, row: np.ndarray, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs ``row, start, stop, period`` of rules at all places that their symbols stand for."""
    order = np.argsort(row, kind="stable")
    row, start, stop, period = row[order], start[order], stop[order], period[order]
    holds = np.zeros(grammar.first_rule + len(grammar.left), bool)
    holds[grammar.first_rule + row] = True
    before = 0
    for after in grammar.rounds:
        own = slice(grammar.first_rule + before, grammar.first_rule + after)
        holds[own] |= holds[grammar.left[before:after]] | holds[grammar.right[before:after]]
        before = after
    symbols, places, found = grammar.symbols, grammar.starts, [np.zeros((3, 0), np.int64)]
    while True:
        here = holds[symbols]
        rule, places = symbols[here] - grammar.first_rule, places[here]
        if not len(rule):
            return np.concatenate(found, axis=1)
        which, run = _ranges(np.searchsorted(row, rule), np.searchsorted(row, rule, "right"))
        moved = places[which] - grammar.begin[rule[which]]
        found.append(np.stack([start[run] + moved, stop[run] + moved, period[run]]))
        symbols = np.concatenate([grammar.left[rule], grammar.right[rule]])
        places = np.concatenate([places, places + grammar.middle[rule] - grammar.begin[rule]])


def word_runs(hashes: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, stop, period)`` of all runs, by start and period.

    ``hashes`` stand for the words of several texts; text ``i`` has the words
    ``border[i]`` to ``border[i + 1]``.
    """
    n, sizes = len(hashes), np.diff(border)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    grammar = re_pair(np.unique(hashes, return_inverse=True)[1], text_of)
    inner = grammar.starts[grammar.starts > border[text_of[grammar.starts]]]
    rules = len(grammar.left)
    row, start, stop, period = runs_across(
        Stretches(hashes), text_of, border[text_of + 1], np.concatenate([grammar.begin, border[text_of[inner]]]),
        np.concatenate([grammar.middle, inner]), np.concatenate([grammar.stop, border[text_of[inner] + 1]]))
    ruled = row < rules
    start, stop, period = np.concatenate([
        np.stack([start, stop, period])[:, ~ruled],
        _derived(grammar, row[ruled], start[ruled], stop[ruled], period[ruled])], axis=1)

    # Of intervals with one period, those inside another one are parts of a longer run.
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reached = period * (n + 1) + stop
    new = np.ones(len(start), bool)
    new[1:] = reached[1:] > np.maximum.accumulate(reached)[:-1]
    start, stop, period = start[new], stop[new], period[new]
    # A long run also repeats after two periods, three and so on.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            starts, stops, border = word_borders(data, offsets)
            start, stop, period = word_runs(word_hashes(data, starts, stops, SAME), border)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            kept = np.cumsum(change)[:-1] == 0
            at = np.searchsorted(start, border)
            texts = []
            for i in range(len(offsets) - 1):
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                if at[i] < at[i + 1]:
                    words = [w for w, k in zip(words, kept[border[i]:border[i + 1]].tolist()) if k]
                texts.append(b" ".join(words))
            begin = start - np.repeat(border[:-1], np.diff(at))
            runs = pa.StructArray.from_arrays([pa.array(begin), pa.array(stop - start), pa.array(period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(border)),
                pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), runs), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def find_word_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``, one row per input row.

    Words are what stands between white space (U+0020 and U+0009 to U+000D),
    letter case included.  A run ``(start, length, period)`` is a stretch of at
    least 24 words and three periods in which words one period apart are equal
    and which no neighbouring word continues; ``period`` is the smallest
    possible.  Runs are listed by start, then period.  ``collapsed`` has the
    words, joined by single spaces, without those that a run repeats after its
    first period.  A null or wordless text has no runs and an empty
    ``collapsed``.  Repeated and null ids are kept; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_find, _RUNS)
