"""Texts rearranged so that a model learns to fill in their middle, and put back in order.

A document is a piece table: a list of descriptors, each a range of a buffer that never changes.
Cutting splits a descriptor, arranging permutes them, and sentinels are descriptors over a buffer of
their own.  Nothing is copied until a text is written out, and a digest reads the ranges one after
another.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import read_corpus
from nestflow.llm.words import raw_texts

#: Sentinels before the prefix, the suffix and the middle, in one buffer.
SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (0, 3), (3, 6), (6, 9)
#: In which order each form writes prefix (0), middle (1) and suffix (2), and the sentinel before each.
ARRANGEMENTS = {"psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}


@dataclass
class PieceTable:
    """A text as descriptors ``(buffer, start, end)``."""

    buffers: tuple[bytes, ...]
    pieces: list[tuple[int, int, int]]

    def cut(self, piece: int, *places: int) -> PieceTable:
        """Split one descriptor at ascending places of its buffer."""
        buffer, start, end = self.pieces[piece]
        bounds = [start, *places, end]
        parts = [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]
        return PieceTable(self.buffers, self.pieces[:piece] + parts + self.pieces[piece + 1 :])

    def views(self):
        return (memoryview(self.buffers[buffer])[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.views())

    def digest(self) -> str:
        state = sha256()
        for view in self.views():
            state.update(view)
        return state.hexdigest()

    def characters(self, piece: int) -> int:
        """Code points of a descriptor: all UTF-8 bytes but those that continue one."""
        buffer, start, end = self.pieces[piece]
        return int(np.count_nonzero(np.frombuffer(self.buffers[buffer], np.uint8, end - start, start) & 0xC0 != 0x80)) if end > start else 0


def has_sentinel(text: bytes) -> bool:
    return any(SENTINELS[a:b] in text for a, b in (PREFIX, SUFFIX, MIDDLE))


def line_ends(text: bytes) -> list[int]:
    """Where each line ends; a line holds its line feed, and the last one may lack it."""
    ends = (np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1).tolist()
    return ends if not text or text.endswith(b"\n") else [*ends, len(text)]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: bytes, doc_id: int | None, seed: int, rate: int, spm_rate: int) -> tuple[int, str, PieceTable, tuple[int | None, int | None]]:
    """Number of lines, form, the new text, and the code points of its prefix and middle."""
    ends, (first, second, turn, order) = line_ends(text), draws(doc_id, seed)
    whole = PieceTable((text, SENTINELS), [(0, 0, len(text))])
    if not text or has_sentinel(text) or turn % 100 >= rate:
        return len(ends), "plain", whole, (None, None)
    bounds = [0, *ends]
    cut = whole.cut(0, *sorted((bounds[first % len(bounds)], bounds[second % len(bounds)])))
    form = "spm" if order % 100 < spm_rate else "psm"
    pieces = [piece for part, sentinel in ARRANGEMENTS[form] for piece in ((1, *sentinel), cut.pieces[part])]
    return len(ends), form, PieceTable(cut.buffers, pieces), (cut.characters(0), cut.characters(1))


def restore(output: bytes, form: str) -> PieceTable:
    """The original text from a rearranged one; sentinels are cut out and the parts permuted back.

    A sentinel can't begin inside a part, as its first byte comes once in it, so the first one found is the right one.
    """
    whole = PieceTable((output,), [(0, 0, len(output))])
    if form == "plain":
        return whole
    places = []
    for _, (a, b) in ARRANGEMENTS[form]:
        at = output.index(SENTINELS[a:b], places[-1] if places else 0)
        places += [at, at + b - a]
    parts = whole.cut(0, *places).pieces[2::2]
    order = [part for part, _ in ARRANGEMENTS[form]]
    return PieceTable(whole.buffers, [parts[order.index(part)] for part in range(3)])


def fill_middle(text: str | Column, doc_id: str | Column, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> Column:
    """A struct per text: its lines ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and ``output_sha256``.

    Two places between lines, drawn from ``seed`` and the id, cut a text into prefix, middle and suffix.
    Of 100 texts about ``rate`` are rearranged, ``spm_rate`` of 100 of these with the suffix first.  A null
    text counts as empty.  Empty texts and those that hold a sentinel stay plain, without lengths.
    """

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string")
    def run(texts: pa.Array, ids: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(6)]
        for raw, number in zip(raw_texts(texts), ids.to_pylist()):
            lines, form, table, (prefix, middle) = rearrange(raw, number, seed, rate, spm_rate)
            for column, value in zip(columns, (lines, form, prefix, middle, table.text(), table.digest())):
                column.append(value)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        arrays[4] = arrays[4].cast(pa.string())
        return pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return run(text, doc_id)


def restore_text(output: str | Column, form: str | Column) -> Column:
    """A struct with the original ``text`` of what ``fill_middle`` wrote, and its ``sha256``."""

    @F.arrow_udf("text string, sha256 string")
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        tables = [restore(raw, form) for raw, form in zip(raw_texts(outputs), forms.to_pylist())]
        texts = pa.array([t.text() for t in tables], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([texts, pa.array([t.digest() for t in tables], pa.string())], ["text", "sha256"])

    return run(output, form)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document and put it back, with digests that show both directions are right."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", fill_middle("text", "doc_id").alias("t"))
    return docs.select(
        "doc_id", "t.n", "t.form", "t.prefix_chars", "t.middle_chars", "t.output_sha256",
        restore_text("t.output", "t.form")["sha256"].alias("restored_sha256"),
    )
