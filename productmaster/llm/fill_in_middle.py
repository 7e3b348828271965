"""Rearrange documents for fill-in-the-middle training with piece tables.

A document becomes descriptors over two buffers that never change: its text and the
sentinels. Cutting a text into prefix, middle and suffix splits a descriptor, and an
arrangement is a permutation of the descriptors, so no text is copied until the output is
written. Digests are taken piece by piece. The inverse permutation, applied to a piece
table over the output, gives the text back.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, row_and

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
PLAIN = "plain"
#: Places of prefix 0, middle 1, suffix 2 and of the sentinels 3 <P>, 4 <S>, 5 <M> in each form's output.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Of 100 documents so many stay plain, and of 100 others so many start with their suffix.
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` (exclusive) of a buffer."""

    buffer: bytes
    start: int
    end: int


class PieceTable(NamedTuple):
    """A text as a sequence of pieces; all changes give a new table over the same buffers."""

    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, buffer: bytes) -> PieceTable:
        return cls((Piece(buffer, 0, len(buffer)),))

    def cut(self, place: int) -> PieceTable:
        """With the first piece split at byte ``place`` of its buffer; either part may be empty."""
        buffer, start, end = self.pieces[0]
        return PieceTable((Piece(buffer, start, place), Piece(buffer, place, end), *self.pieces[1:]))

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(tuple(self.pieces[n] for n in order))

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """The table that ``arranged(order)`` was applied to."""
        return self.arranged(tuple(order.index(n) for n in range(len(order))))

    def joined(self) -> bytes:
        return b"".join(memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for buffer, start, end in self.pieces:
            digest.update(memoryview(buffer)[start:end])
        return digest.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """Byte places where the units of a UTF-8 text start: runs of letters A-Z, and single other characters."""
    codes = np.frombuffer(text, np.uint8)
    letter = (codes | 0x20) - np.uint8(97) < 26
    inside = codes & 0xC0 == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def characters(piece: Piece) -> int:
    codes = np.frombuffer(piece.buffer, np.uint8)[piece.start : piece.end]
    return int(np.count_nonzero(codes & 0xC0 != 0x80))


class Arranged(NamedTuple):
    """An arranged document; ``prefix_chars`` and ``middle_chars`` are None where it stays plain."""

    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes
    sha256: str


def arrange(text: bytes | None, key: str | None, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT, seed: int = SEED) -> Arranged:
    """Cut a text at two places drawn from its key's digest and arrange the parts in a form drawn likewise.

    Null texts are empty. Empty texts and those that hold a sentinel stay plain. A null key
    draws as an empty one does.
    """
    text = text or b""
    draws = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, plain, suffix_first = (int(draws[n : n + 8], 16) for n in range(0, 32, 8))
    starts = unit_starts(text)
    n = len(starts)
    table = PieceTable.of(text)
    if not text or plain % 100 >= 100 - plain_percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return Arranged(n, PLAIN, None, None, text, table.sha256())
    ends = [int(starts[k]) if k < n else len(text) for k in sorted((first % (n + 1), second % (n + 1)))]
    table = table.cut(ends[1]).cut(ends[0])
    prefix_chars, middle_chars = characters(table.pieces[0]), characters(table.pieces[1])
    marks = tuple(Piece(SENTINELS, at, at + 3) for at in range(0, 9, 3))
    form = "spm" if suffix_first % 100 < spm_percent else "psm"
    table = PieceTable(table.pieces + marks).arranged(ARRANGEMENTS[form])
    return Arranged(n, form, prefix_chars, middle_chars, table.joined(), table.sha256())


def restore(output: bytes | None, form: str) -> PieceTable:
    """The text that ``arrange`` gave ``output`` and ``form`` for, as pieces of the output."""
    output = output or b""
    table = PieceTable.of(output)
    if form == PLAIN:
        return table
    # Every sentinel occurs once: the texts hold none, and none can arise where pieces meet.
    marks = sorted(output.index(s) for s in (PREFIX, SUFFIX, MIDDLE))
    # From the last place to the first; the output starts with a sentinel, so nothing is cut there.
    for place in [place for m in reversed(marks) for place in (m + 3, m)][:-1]:
        table = table.cut(place)
    return PieceTable(table.restored(ARRANGEMENTS[form]).pieces[:3])


def arranged_text(text: Column, key: Column, **rates) -> Column:
    """A struct with the fields of ``Arranged`` for each text; ``rates`` are those of ``arrange``."""

    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary, sha256 string")
    def arrangement(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        done = pd.DataFrame([arrange(t, k, **rates) for t, k in zip(texts, keys)], columns=Arranged._fields)
        return done.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return arrangement(text.cast("binary"), key.cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """A struct of text and sha256: what each output was arranged from."""

    @F.pandas_udf("text binary, sha256 string")
    def restoration(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        tables = [restore(o, f) for o, f in zip(outputs, forms)]
        return pd.DataFrame({"text": [t.joined() for t in tables], "sha256": [t.sha256() for t in tables]})

    return restoration(output.cast("binary"), form)


def with_middles_last(docs: DataFrame, key: str = "doc_id", text: str = "text", **rates) -> DataFrame:
    """``docs`` with each text arranged for training; all other columns stay as they are."""
    done = row_and(docs, output=arranged_text(F.col(text), F.col(key), **rates)["output"].cast("string"))
    return done.select(*((F.col("output") if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's arrangement, with the digests of its output and of the text restored from that."""
    docs = read_table(spark, root, "documents").select("doc_id", arranged_text(F.col("text"), F.col("doc_id")).alias("done"))
    both = docs.select("doc_id", "done", restored_text(F.col("done.output"), F.col("done.form")).alias("back"))
    return both.select(
        "doc_id",
        F.col("done.n_units").alias("n"),
        "done.form",
        "done.prefix_chars",
        "done.middle_chars",
        F.col("done.sha256").alias("output_sha256"),
        F.col("back.sha256").alias("restored_sha256"),
    )
