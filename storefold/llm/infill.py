"""Fill-in-the-middle training texts from a piece table.

A document is never copied about while it is rearranged. It stays one immutable
buffer beside a second one with the sentinels, and a short list of pieces (buffer,
start, end) says what the result consists of. Cutting a document splits its piece in
three, and an arrangement puts the pieces in another order between sentinels. The
way back cuts a finished text at its sentinels and puts the pieces in their first
order again. Digests run over the pieces one after the other.

Where a document is cut, and how it is arranged, follows from its id alone, so that
every run gives the same texts.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storefold.llm.common import free_name, table

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
SENTINEL_TEXT = b"".join(SENTINELS)
# In percent: documents that are rearranged, and those of them that begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
SEED = 1
# Order of the parts prefix (0), middle (1) and suffix (2) in each form of text.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_SENTINEL_OF_PART = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """A stretch of one of the buffers."""
    buffer: bytes
    start: int
    end: int

    def split(self, *places: int) -> list[Piece]:
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start:self.end]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that the pieces make up."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.view())
    return found.hexdigest()


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def sentinel(mark: bytes) -> Piece:
    start = SENTINEL_TEXT.index(mark)
    return Piece(SENTINEL_TEXT, start, start + len(mark))


def _char_starts(text: bytes) -> np.ndarray | range:
    """Byte offset of every code point, and the end."""
    if text.isascii():
        return range(len(text) + 1)
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.r_[starts, len(text)]


class Infill(NamedTuple):
    """A document as arranged pieces; part lengths in code points, None if left plain."""
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def arrange(doc_id, text: bytes | None, seed: int = SEED) -> Infill:
    """Cut one document at places drawn from its id, and arrange the parts.

    Documents without text, or with a sentinel in it, stay plain.
    """
    text = text or b""
    spots = _char_starts(text)
    n, whole = len(spots) - 1, Piece(text, 0, len(text))
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= REARRANGED or any(mark in text for mark in SENTINELS):
        return Infill(n, "plain", None, None, [whole])
    begin, end = sorted((first % (n + 1), second % (n + 1)))
    parts = whole.split(int(spots[begin]), int(spots[end]))
    form = "spm" if which % 100 < SUFFIX_FIRST else "psm"
    pieces = [piece for part in ORDERS[form]
              for piece in (sentinel(_SENTINEL_OF_PART[part]), parts[part])]
    return Infill(n, form, begin, end - begin, pieces)


def restore(text: bytes, form: str) -> list[Piece]:
    """The pieces of the first text, from an arranged one and its form."""
    if form == "plain":
        return [Piece(text, 0, len(text))]
    marks = [_SENTINEL_OF_PART[part] for part in ORDERS[form]]
    starts = [text.index(mark) for mark in marks]
    ends = [*starts[1:], len(text)]
    parts = {part: Piece(text, start + len(mark), end)
             for part, mark, start, end in zip(ORDERS[form], marks, starts, ends)}
    return [parts[part] for part in sorted(parts)]


FIELDS = [("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"),
          ("output_sha256", "string")]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = SEED) -> DataFrame:
    """``docs`` with arranged texts, and five columns on how each was made.

    They are the length ``n`` in code points, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output_sha256``; underscores are added to names that
    ``docs`` already has. A null text counts as empty. Rows without id all draw
    the same places. Repeated rows give repeated results.
    """
    names = [free_name(docs, name) for name, _ in FIELDS]
    spot, kept = docs.columns.index(text_col), docs.columns
    ids = kept.index(id_col)
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in kept]
                       + [f"`{name}` {kind}" for name, (_, kind) in zip(names, FIELDS)])

    def run(batches):
        for batch in batches:
            made = [arrange(doc_id, text, seed) for doc_id, text in zip(
                batch.column(ids).to_pylist(), batch.column(spot).cast(pa.binary()).to_pylist())]
            columns = batch.columns
            columns[spot] = pa.array([joined(m.pieces) for m in made], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                *columns, pa.array([m.n for m in made], pa.int64()), pa.array([m.form for m in made], pa.string()),
                pa.array([m.prefix_chars for m in made], pa.int64()),
                pa.array([m.middle_chars for m in made], pa.int64()),
                pa.array([digest(m.pieces) for m in made], pa.string())], names=[*kept, *names])

    return docs.mapInArrow(run, schema)


def restored(arranged: DataFrame, text_col: str = "text", form_col: str = "form") -> DataFrame:
    """Arranged texts put back in their first order, with ``restored_sha256``."""
    spot, form_spot = arranged.columns.index(text_col), arranged.columns.index(form_col)
    name, kept = free_name(arranged, "restored_sha256"), arranged.columns
    schema = ", ".join([*(f"`{c}` {t}" for c, t in arranged.dtypes), f"`{name}` string"])

    def run(batches):
        for batch in batches:
            made = [restore(text or b"", form) for text, form in zip(
                batch.column(spot).cast(pa.binary()).to_pylist(), batch.column(form_spot).to_pylist())]
            columns = batch.columns
            columns[spot] = pa.array([joined(m) for m in made], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([digest(m) for m in made], pa.string())], names=[*kept, name])

    return arranged.mapInArrow(run, schema)


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is arranged, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return restored(arranged).select("doc_id", *[name for name, _ in FIELDS], "restored_sha256")
