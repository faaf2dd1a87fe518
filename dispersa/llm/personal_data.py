"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  The random field reads the stretches of text around digits and @
signs, scores whole candidate spans of up to five words by their shape,
checks and context, and picks the best segmentation by dynamic programming.
It learns from the spans that the patterns (and quoted hexadecimal keys) mark
in a bounded sample of each kind, and adds what the patterns' strict forms miss.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.llm.stored import stored
from dispersa.llm.word_pieces import text_slices

KINDS = ["email", "ip", "card", "phone", "secret"]
LONGEST_SPAN = 5  # words
REACH = 40  # characters read around each digit or @
TRAINING_STRETCHES = 1500  # half of them without any entity, a tenth for each kind
LEAST_SHOWN = 50  # A rarer kind's stretches are repeated, or plain text would outweigh them.

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, and saying so keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SECRET = re.compile(r"(?<=\")[0-9a-fA-F]{32,}(?=\")")
DIGIT = re.compile(r"[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")
MARKED = re.compile(r"[0-9@]+")

_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("stop", T.IntegerType()), T.StructField("base", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                                   ("base", pa.bool_())]))


def passes_luhn(digits: str) -> bool:
    """The check that card numbers pass: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, stop)`` of every pattern match that holds up, in order."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        m = EMAIL.match(text, start) if start < at else None
        if m:
            end = m.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := NO_DIGITS.sub("", m[0])) <= 19 and passes_luhn(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= len(NO_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """``(start, part)`` of the text around digits and @ signs; parts that touch are one."""
    begin, stop = 0, -1
    for m in MARKED.finditer(text):
        if m.start() - REACH > stop:
            if stop >= 0:
                yield begin, text[begin:stop]
            begin = max(0, m.start() - REACH)
        stop = m.end() + REACH
    if stop >= 0:
        yield begin, text[begin:stop]


def _words(part: str) -> list[tuple[int, int]]:
    """Borders of the words, without the punctuation around them."""
    out = []
    for m in re.finditer(r"\S+", part):
        left = len(m[0]) - len(m[0].lstrip("\"'<[{,;:"))
        right = len(m[0].rstrip("\"'>]},;:.!?"))
        if right > left:
            out.append((m.start() + left, m.start() + right))
    return out


class SemiMarkovField:
    """Scores of whole spans; a segmentation's score is the sum over its spans.

    Kind 0 is plain text, one word at a time; kind k is ``KINDS[k - 1]``.
    """

    def __init__(self):
        self.weights: dict[tuple[str, int], float] = defaultdict(float)
        self.known: dict[str, tuple[str, ...]] = {}

    def _features(self, part: str, words: list[tuple[int, int]], i: int, j: int) -> tuple[str, ...]:
        span = part[words[i][0]:words[j - 1][1]]
        if span not in self.known:
            digits = NO_DIGITS.sub("", span[:200])
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span[:200]))[:24]
            checks = f"luhn {len(digits) > 12 and passes_luhn(digits)} hex {bool(re.fullmatch('[0-9a-fA-F]{32,}', span))}"
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[span] = (f"shape {shape}", f"digits {len(digits)} in {j - i}", f"{checks} {len(digits)}",
                                f"marks {''.join(sorted(set(re.sub('[0-9a-zA-Z]', '', shape))))} {j - i}")
        before = part[words[i - 1][0]:words[i - 1][1]].lower()[-12:] if i else ""
        return (*self.known[span], f"after {before}")

    def spans(self, part: str, words: list[tuple[int, int]]):
        """``(i, j, features, kinds)`` of every candidate: any run of words for an entity, one for plain text."""
        for j in range(1, len(words) + 1):
            for i in range(max(0, j - LONGEST_SPAN), j):
                marked = MARKED.search(part, words[i][0], words[j - 1][1])
                kinds = ([0] if j - i == 1 else []) + ([*range(1, len(KINDS) + 1)] if marked else [])
                if kinds:
                    yield i, j, self._features(part, words, i, j), kinds

    def score(self, features: tuple[str, ...], kind: int) -> float:
        get = self.weights.get
        return sum([get((f, kind), 0.0) for f in features])

    def best(self, part: str) -> list[tuple[int, int, int]]:
        """``(start, kind, stop)`` of the entities in the best segmentation."""
        words = _words(part)
        top = [(0.0, 0, 0)] + [(-math.inf, 0, 0)] * len(words)
        for i, j, features, kinds in self.spans(part, words):
            for kind in kinds:
                total = top[i][0] + self.score(features, kind)
                if total > top[j][0]:
                    top[j] = (total, i, kind)
        found, j = [], len(words)
        while j:
            _, i, kind = top[j]
            if kind:
                found.append((words[i][0], kind - 1, words[j - 1][1]))
            j = i
        return found[::-1]

    def learn(self, part: str, gold: set[tuple[int, int, int]], speed: float, squares: dict) -> None:
        """One gradient step towards the segmentation with just the entities ``gold`` (first word, last, kind)."""
        words = _words(part)
        scored = [(i, j, fs, k, self.score(fs, k)) for i, j, fs, kinds in self.spans(part, words) for k in kinds]
        n = len(words)

        def total(spans, at: int, towards: int, start: int) -> list[float]:
            sums = [-math.inf] * (n + 1)
            sums[start] = 0.0
            for s in spans:
                x, y = sums[s[at]] + s[4], sums[s[towards]]
                if x > -math.inf:
                    sums[s[towards]] = max(x, y) + math.log1p(math.exp(-abs(x - y)))
            return sums

        ahead = total(scored, 0, 1, 0)
        back = total(sorted(scored, key=lambda s: -s[0]), 1, 0, n)
        inside = {w for i, j, _ in gold for w in range(i, j)}
        for i, j, features, kind, score in scored:
            expected = math.exp(min(0.0, ahead[i] + score + back[j] - ahead[n]))
            wanted = (i, j, kind) in gold if kind else i not in inside
            step = wanted - expected
            if abs(step) > 1e-3:
                for f in features:
                    squares[f, kind] += step * step
                    self.weights[f, kind] += speed * step / math.sqrt(squares[f, kind])


def _marked(part: str) -> set[tuple[int, int, int]] | None:
    """The entities ``(first word, last, kind)`` that the patterns mark; None if the field cannot learn from them."""
    words = _words(part)
    starts, stops = {a: i for i, (a, _) in enumerate(words)}, {b: i + 1 for i, (_, b) in enumerate(words)}
    marked = pattern_spans(part) + [(m.start(), 4, m.end()) for m in SECRET.finditer(part)]
    gold = {(starts.get(a), stops.get(b), kind + 1) for a, kind, b in marked}
    return gold if words and len(words) < 200 and all(None not in g for g in gold) else None


def train_field(parts: list[str], rounds: int = 4) -> SemiMarkovField:
    """A field learned from what the patterns mark in the given stretches of text."""
    field, squares = SemiMarkovField(), defaultdict(lambda: 1e-6)
    examples = [(part, gold) for part in parts if (gold := _marked(part)) is not None]
    for _ in range(rounds):
        for part, gold in examples:
            field.learn(part, gold, 0.5, squares)
    return field


def _places(kind: int) -> int:
    """How many stretches with this kind (0: without any) the field learns from."""
    return TRAINING_STRETCHES // (10 if kind else 2)


def _stretch_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct stretches of each kind that come first by a hash of their text."""
    chosen: list[dict[str, int]] = [{} for _ in range(len(KINDS) + 1)]
    last = [2 ** 32] * len(chosen)

    def keep_first(kind: int) -> None:
        first = sorted(chosen[kind].items(), key=lambda c: (c[1], c[0]))[:_places(kind)]
        chosen[kind] = dict(first)
        if len(first) == _places(kind):
            last[kind] = first[-1][1]

    for batch in batches:
        for _, texts in text_slices(batch):
            for part in (p for t in texts for _, p in stretches(t) if len(p) < 2000):
                place = zlib.crc32(part.encode())
                if place > max(last) or (gold := _marked(part)) is None:
                    continue
                for kind in {k for _, _, k in gold} or {0}:
                    if place <= last[kind]:
                        chosen[kind][part] = place
                        if len(chosen[kind]) >= 2 * _places(kind):
                            keep_first(kind)
    for kind in range(len(chosen)):
        keep_first(kind)
        yield pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(chosen[kind]), pa.int32()), pa.array(chosen[kind].values(), pa.int64()),
             pa.array(chosen[kind], pa.string())], ["kind", "place", "part"])


def learn_field(documents: DataFrame) -> SemiMarkovField:
    """A field learned from a bounded number of distinct stretches of every kind and of some without any.

    They are chosen by a hash of their text, so a kind that is rare in the corpus is learned as well.
    """
    parts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _stretch_sample, "kind int, place long, part string")
    parts = stored(parts.distinct(), "training-stretches")
    examples = []
    for kind in range(len(KINDS) + 1):
        rows = parts.where(F.col("kind") == kind).orderBy("place", "part").limit(_places(kind)).collect()
        times = math.ceil(LEAST_SHOWN / len(rows)) if kind and rows else 1
        examples += [(zlib.crc32(b"%d " % k + r["part"].encode()), r["part"]) for r in rows for k in range(times)]
    return train_field([part for _, part in sorted(set(examples))])


def _all_spans(text: str, field: SemiMarkovField) -> list[tuple[int, int, int, bool]]:
    """``(start, kind, stop, base)`` in order; the field's spans give way to the patterns' and to quoted keys."""
    found = [(a, k, b, True) for a, k, b in pattern_spans(text)]
    if '"' in text:
        found += [(m.start(), 4, m.end(), False) for m in SECRET.finditer(text)]
    at = 0
    reached = sorted((a, b) for a, _, b, _ in found)
    for begin, part in stretches(text):
        for a, kind, b in field.best(part):
            a, b = a + begin, b + begin
            while at < len(reached) and reached[at][1] <= a:
                at += 1
            if at == len(reached) or reached[at][0] >= b:
                found.append((a, kind, b, False))
    return sorted(found)


def _finder(weights: dict, masked: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SemiMarkovField()
        field.weights.update(weights)
        for batch in batches:
            for part, texts in text_slices(batch):
                spans = [_all_spans(t, field) if MARKED.search(t) else [] for t in texts]
                names = part.schema.names
                if masked:
                    columns = [pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
                               if c == "text" else part.column(c) for c in names]
                else:
                    columns = [part.column("doc_id"), pa.array([[
                        {"kind": KINDS[k], "start": a, "stop": b, "base": base} for a, k, b, base in s]
                        for s in spans], _ARROW_SPANS)]
                    names = ["doc_id", "spans"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return find


def mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind; spans that overlap become one."""
    out, end = [], 0
    for start, kind, stop, _ in spans:
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def find_personal_data(documents: DataFrame, field: SemiMarkovField) -> DataFrame:
    """``(doc_id, spans)`` for every input row.

    Spans are ``(kind, start, stop, base)`` in code points, ordered by start and
    then by kind; ``base`` marks those of the fixed patterns.  A null or empty
    text has none.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("spans", _SPANS)])
    return texts.mapInArrow(_finder(dict(field.weights), masked=False), schema)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind, such as ``<email>``.

    Every input row gives one row with all its columns; null texts become empty.
    """
    field = learn_field(documents)
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("others"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_finder(dict(field.weights), masked=True), rows.schema).select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns])
