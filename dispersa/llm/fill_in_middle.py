"""Fill-in-the-middle rearrangement of texts held as seekable compressed frames.

A text is stored as zstandard frames that decompress on their own, each with
the number of units (lines) and characters before it.  To cut a text after
some unit, only the frame that holds the cut is searched; the parts are then
read frame by frame in their new order, and so is the digest of the result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_CHARS = 65_536
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_FRAMED = "doc_id long, n_units long, plain boolean, frames array<struct<units:long, chars:long, data:binary>>"
_REARRANGED = ("doc_id long, n_units long, form string, prefix_chars long, middle_chars long, "
               "output string, output_sha256 string")


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=3).compress
    schema = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
    for batch in batches:
        units, plain, framed = [], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            frames, before = [], 0
            for at in range(0, len(text), FRAME_CHARS):
                part = text[at:at + FRAME_CHARS]
                frames.append({"units": before, "chars": at, "data": compress(part.encode())})
                before += part.count("\n")
            units.append(before + (text != "" and text[-1] != "\n"))
            plain.append(not text or PREFIX in text or SUFFIX in text or MIDDLE in text)
            framed.append(frames)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(plain, pa.bool_()),
                                          pa.array(framed, schema)], ["doc_id", "n_units", "plain", "frames"])


def frame_texts(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_units, plain, frames)``: every text as compressed frames, one row per input row.

    A unit is a line with its line feed; the last one may lack it.  A frame
    ``(units, chars, data)`` tells how many units end and how many characters
    stand before it.  ``plain`` marks texts that cannot be rearranged: empty
    and null ones, and those that hold one of the markers.  Other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_frames, _FRAMED)


class FramedText:
    """Reads parts of one text from its frames, by character."""

    def __init__(self, frames: list[dict], n_units: int):
        self.frames, self.n_units = frames, n_units
        self.units, self.chars = [f["units"] for f in frames], [f["chars"] for f in frames]
        self.opened: dict[int, str] = {}

    def frame(self, i: int) -> str:
        """The text of frame ``i``; the frames last opened for a cut stay open."""
        return self.opened.get(i) or zstandard.decompress(self.frames[i]["data"]).decode()

    def end_of_unit(self, unit: int) -> int | None:
        """The character after the first ``unit`` units; None is the end of the text."""
        if unit == 0:
            return 0
        if unit == self.n_units:
            return None
        i = bisect_left(self.units, unit) - 1
        text = self.opened[i] = self.frame(i)
        at = 0
        for _ in range(unit - self.units[i]):
            at = text.index("\n", at) + 1
        return self.chars[i] + at

    def read(self, start: int, stop: int | None) -> Iterator[str]:
        """The characters from ``start`` up to ``stop`` (None: the end), a frame at a time."""
        for i in range(max(bisect_left(self.chars, start + 1) - 1, 0), len(self.frames)):
            if stop is not None and self.chars[i] >= stop:
                break
            first = self.chars[i]
            yield self.frame(i)[max(start - first, 0):None if stop is None else stop - first]


def _rearranger(seed: int, share: int, suffix_first: int):
    def one(doc_id, n_units, plain, frames):
        text = FramedText(frames, n_units)
        digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
        if plain or draws[2] % 100 >= share:
            form, order, prefix, middle = "plain", [("", text.read(0, None))], None, None
        else:
            a, b = (text.end_of_unit(u) for u in sorted((draws[0] % (n_units + 1), draws[1] % (n_units + 1))))
            parts = {PREFIX: (0, a), SUFFIX: (b, None), MIDDLE: (a, b)}
            form, names = ("spm", (SUFFIX, PREFIX, MIDDLE)) if draws[3] % 100 < suffix_first else (
                "psm", (PREFIX, SUFFIX, MIDDLE))
            # A part that begins at the end of the text is empty.
            order = [(m, text.read(*parts[m]) if parts[m][0] is not None else ()) for m in names]
            prefix = middle = 0
        digest, output = hashlib.sha256(), []
        for marker, pieces in order:
            size = 0
            for piece in (marker, *pieces) if marker else pieces:
                digest.update(piece.encode())
                output.append(piece)
                size += len(piece)
            if marker == PREFIX:
                prefix = size - len(marker)
            elif marker == MIDDLE:
                middle = size - len(marker)
        return form, prefix, middle, "".join(output), digest.hexdigest()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "n_units", "plain", "frames")]
            rows = [one(*row) for row in zip(*columns)]
            form, prefix, middle, output, digest = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_units"), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                pa.array(middle, pa.int64()), pa.array(output, pa.string()), pa.array(digest, pa.string())],
                ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return rearrange


def fill_in_middle(framed: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """``(doc_id, n_units, form, prefix_chars, middle_chars, output, output_sha256)`` of framed texts.

    ``share`` percent of the texts are cut at two unit borders into prefix,
    middle and suffix.  ``suffix_first`` percent of those take the form ``spm``
    (suffix, prefix, middle), the others ``psm``, each part after its marker;
    the remaining texts are ``plain`` and unchanged, with null part sizes.
    Cuts and forms depend on ``seed`` and the document's id alone (rows
    without an id all draw the same).  Sizes count characters.
    """
    return framed.mapInArrow(_rearranger(seed, share, suffix_first), _REARRANGED)


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged into ``output`` of this ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
