"""BPE encoding and decoding by a traversal of the trie of distinct words.

For every prefix of a word there is exactly one token its encoding ends with:
the one that fits both the text and the last token of the shorter prefix
before it.  Two tokens fit when no merge would have crossed their border.
The sorted distinct words are the trie in depth-first order, so the states of
a shared prefix are computed once and kept for all words below it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.word_pieces import REMEMBERED_CHARACTERS, WordTable, id_lists, kept_while_broadcast, read_tokenizer, text_slices

_ENCODED = "doc_id long, ids array<int>, decoded string"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself when it is
    printable in Latin-1, else the next letter from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes many words at once from a vocabulary and its ordered merges."""

    def __init__(self, model: dict):
        self.end = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.letters = byte_letters()
        self.names = {i: t for t, i in vocab.items()}
        # Of each merged token its two halves and when it is made; others were there from the start.
        self.halves: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.halves[whole], self.made[whole], self.merges[pair] = pair, rank, rank
        # Tokens that their own text is encoded as; no encoding holds another.
        self.usable = {t: i for t, i in vocab.items() if i not in self.halves or self._stays_apart(
            *self.halves[i], self.made[i])}
        self.longest = max(map(len, self.usable))
        self.fits: dict[tuple[int, int], bool] = {}

    def _stays_apart(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether no merge before ``until`` crosses the border between tokens a and b.

        Goes back in time: the token made last is taken apart first, and a merge
        of the two pieces at the border counts if it came before that moment.
        Of equal merges the left one is made first.
        """
        limit = (until, 0)
        while True:
            crossing = self.merges.get((a, b))
            if crossing is not None and (crossing, 1) < limit:
                return False
            left, right = self.made.get(a, -1), self.made.get(b, -1)
            if left < 0 and right < 0:
                return True
            if left > right:
                limit, a = (left, 1), self.halves[a][1]
            else:
                limit, b = (right, 2), self.halves[b][0]

    def _last(self, word: str, stop: int, states: list[int], begins: list[int], end: str) -> tuple[int, int]:
        """The last token of the encoding of ``word[:stop]`` and where it begins.

        Only one candidate fits, so the likeliest come first: the last token of
        the shorter prefix grown by a letter, then the letter alone.
        """
        usable, fits = self.usable, self.fits
        likely = begins[-1]
        for start in (likely, stop - 1, *range(likely + 1, stop - 1),
                      *range(likely - 1, max(-1, stop - self.longest - 1), -1)):
            token = usable.get(word[start:stop] + end)
            if token is None:
                continue
            if start == 0:
                return token, 0
            pair = states[start] << 32 | token
            fit = fits.get(pair)
            if fit is None:
                fit = fits[pair] = self._stays_apart(states[start], token)
            if fit:
                return token, start
        raise ValueError(f"the vocabulary has no token for the end of {word[:stop]!r}")

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of every word, in the order given."""
        spelled = {w: w if w.isascii() and w.isprintable() else "".join([self.letters[b] for b in w.encode()])
                   for w in words}
        found: dict[str, list[int]] = {}
        before, states, begins = "", [-1], [0]
        for word in sorted(set(spelled.values())):
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del states[shared + 1:], begins[shared + 1:]
            for stop in range(shared + 1, len(word)):
                token, start = self._last(word, stop, states, begins, "")
                states.append(token)
                begins.append(start)
            token, at = self._last(word, len(word), states, begins, self.end)
            ids = [token]
            while at:
                ids.append(states[at])
                at = begins[at]
            ids.reverse()
            found[word], before = ids, word
        return [found[spelled[w]] for w in words]


def _word_table(tokenizer: str) -> tuple[WordTable, dict[int, str], dict[str, str]]:
    """The table of a tokenizer file's text, the tokens' names and the decoded pieces."""
    spec = json.loads(tokenizer)
    trie = TrieEncoder(spec["model"])
    # Half as many words as usual, because their decoded text is remembered too.
    table = WordTable(spec, trie.encode, REMEMBERED_CHARACTERS // 2)
    return table, trie.names | {i: t for t, i in table.special.items()}, {}


def _encoder(tokenizer):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names, decoded = kept_while_broadcast(tokenizer.value, "trie", _word_table)
        for batch in batches:
            for part, texts in text_slices(batch):
                rows = table.ids(texts)
                if len(decoded) > len(table.known):
                    decoded.clear()
                for w in set().union(*(pieces for pieces, _ in rows)).difference(decoded):
                    ids = memoryview(table.known[w]).cast("i")
                    decoded[w] = " ".join([names[i] for i in ids])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), id_lists([ids for _, ids in rows]),
                    pa.array([" ".join(filter(None, map(decoded.__getitem__, pieces))) for pieces, _ in rows], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return encode


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every whole text and the text they stand for.

    Ids and decoded text equal those of the ``tokenizers`` library for the file
    at ``tokenizer_path``, without added special tokens; decoding joins the
    tokens by single spaces.  A null or empty text has no ids.  Every input row
    gives one row, repeated and null ids included; other columns are ignored.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encoder(tokenizer), _ENCODED)
