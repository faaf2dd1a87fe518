"""Cutting texts into the words of a word-level BPE tokenizer.

The tokenizer file (the JSON format of the ``tokenizers`` library) must
normalize by NFC and lower-casing and cut texts by a pattern whose matches
are the words; then a text's ids are those of its words, one after another.
So every distinct word is encoded once per Python process and then looked up.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from dispersa.llm.shingles import CHUNK_BYTES, text_chunks

# Characters of distinct words that a Python process remembers before it starts over.
REMEMBERED_CHARACTERS = 8_000_000

# Bytes of pieces and their ids that a table of Arrow arrays holds before it starts over.
REMEMBERED_BYTES = 100_000_000

# A word of Latin letters, maybe with one mark after it: the tokenizer's pattern cuts it just there.
SIMPLE = re.compile("([a-z\u00df-\u00f6\u00f8-\u024f]+)([.,;:!?]?)").fullmatch


def read_tokenizer(path: str) -> dict[str, str]:
    """``{"text": ...}``, the tokenizer file's text, checked to be of the kind described above."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
    if spec["model"]["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec.get("decoder"):
        raise ValueError(f"{path} is not a lower-casing word-level BPE tokenizer")
    return {"text": text}


class WordTable:
    """The ids of whole texts, through a table of the pieces met so far.

    A piece is what stands between two spaces, mostly one word with its
    punctuation; no word holds a space, so only new pieces are cut by the
    tokenizer's pattern.  ``encode`` gives the id lists of a list of words.
    """

    def __init__(self, spec: dict, encode: Callable[[list[str]], Iterable[list[int]]], remembered: int = REMEMBERED_CHARACTERS):
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.encode, self.remembered = encode, remembered
        self._start_over()

    def _start_over(self) -> None:
        # A special token's key begins with a space, unlike any piece of text.
        self.known = {" " + t: array("i", [i]).tobytes() for t, i in self.special.items()}
        self.characters = 0

    def cut(self, text: str) -> str:
        """The pieces of a text, one a line; the names of special tokens are pieces of their own."""
        if self.borders and "<" in text:
            parts = self.borders.split(text)
            if len(parts) > 1:
                return "\n".join([" " + p if p in self.special else self._cut(p) for p in parts])
        return self._cut(text)

    @staticmethod
    def _cut(text: str) -> str:
        if not text.isascii():
            # Each letter is lower-cased by itself, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace(" ", "\n")

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not known yet."""
        known = self.known
        words, marked, others = [], [], {}
        for piece in pieces:
            simple = SIMPLE(piece)
            if simple is None:
                others[piece] = self.words(piece)
            elif simple[2]:
                marked.append(simple.groups())
            else:
                words.append(piece)
        parts = {p for pair in marked for p in pair}.union(*others.values())
        words += parts.difference(known, words)
        for w, ids in zip(words, self.encode(words)):
            known[w] = array("i", ids).tobytes()
        for word, mark in marked:
            known[word + mark] = known[word] + known[mark]
        for piece, parts in others.items():
            known[piece] = b"".join([known[w] for w in parts])
        self.characters += sum(map(len, words)) + sum(len(w) + 1 for w, _ in marked) + sum(map(len, others))

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of every piece as 32-bit integers."""
        if self.characters > self.remembered:
            self._start_over()
        self._learn({p for p in pieces if p not in self.known})
        return list(map(self.known.__getitem__, pieces))

    def ids(self, texts: list[str]) -> list[tuple[list[str], bytes]]:
        """For every text its pieces and its ids as 32-bit integers."""
        if self.characters > self.remembered:
            self._start_over()
        cut = [self.cut(t).split("\n") for t in texts]
        self._learn(set().union(*cut).difference(self.known))
        return [(pieces, b"".join(map(self.known.__getitem__, pieces))) for pieces in cut]


class PieceTable:
    """The ids of many pieces as Arrow arrays, which take far less memory than a table of Python's strings.

    Only pieces that are not in there go through ``words``.
    """

    def __init__(self, words: WordTable):
        self.words = words
        self._start_over()

    def _start_over(self) -> None:
        self.pieces, self.lists = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids begin and the last one's end."""
        if self.pieces.nbytes + self.lists.nbytes > REMEMBERED_BYTES:
            self._start_over()
        cut = pc.split_pattern(pa.array([self.words.cut(t) for t in texts], pa.string()), "\n")
        pieces = cut.values.dictionary_encode()
        at = pc.index_in(pieces.dictionary, self.pieces)
        new = pieces.dictionary.filter(at.is_null())
        place = at.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.pieces) + np.arange(len(new))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.lists = pa.concat_arrays([self.lists, id_lists(self.words.piece_ids(new.to_pylist()))])
        found = self.lists.take(pa.array(place[pieces.indices.to_numpy()]))
        return found.values.to_numpy(), found.offsets.to_numpy()[cut.offsets.to_numpy()]


def kept_while_broadcast(tokenizer: dict, name: str, make: Callable[[str], object]):
    """``make(text)`` for a broadcast ``{"text": ...}`` tokenizer file, made once per Python process.

    The result is kept in the broadcast value itself, so the tasks of a stage
    share it and the process lets go of it once it works for another stage.
    """
    if name not in tokenizer:
        tokenizer[name] = make(tokenizer["text"])
    return tokenizer[name]


def text_slices(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Pieces of a batch with about ``size`` bytes of text each, with their texts (null: empty)."""
    for first, _, offsets in text_chunks(batch.column("text"), size):
        part = batch.slice(first, len(offsets) - 1)
        yield part, part.column("text").fill_null("").to_pylist()


def id_lists(encoded: list[bytes]) -> pa.Array:
    """A list column from ids held as 32-bit integers."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
