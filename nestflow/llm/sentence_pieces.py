"""SentencePiece encoding and decoding by a table of distinct chunks.

The white-space marker only ever begins a piece of the vocabulary, so no piece reaches from one word
into the next.  A text is cut before each run of markers; each distinct chunk is segmented once, and the
ids are joined back by the chunks' positions.  Words repeat, so few chunks of a corpus are segmented.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nestflow.llm.tables import read_corpus

MARKER = "\u2581"
CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")


class ChunkTable(dict):
    """Chunk -> its ids.  Holds up to ``limit`` chunks of up to 64 characters, then starts anew."""

    def __init__(self, model: bytes, limit: int = 300_000):
        super().__init__()
        self.processor, self.limit = SentencePieceProcessor(model_proto=model), limit
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("pieces of this model cross white-space markers")
        if self.processor.decode(self.processor.encode(" a  b ")) != " a  b ":
            raise ValueError("this model changes white space")
        self.marker = self.processor.piece_to_id(MARKER)

    def __missing__(self, chunk: str) -> list[int]:
        # The library puts a marker before each text, and gives an empty text no ids.
        ids = self.processor.encode(chunk[1:]) if len(chunk) > 1 else [self.marker]
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        chunks = CHUNK.findall(MARKER + text.replace(" ", MARKER))
        return list(chain.from_iterable(map(self.__getitem__, chunks)))

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(maxsize=1)
def task_table(model: bytes) -> ChunkTable:
    """The table of this Python worker, which later tasks of the same job find filled."""
    return ChunkTable(model)


def read_model(name: str, folder: str | None = None) -> bytes:
    """The content of a model file, read where the job is planned and sent along with its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table_column(column: str | Column, model: bytes, kind: str, convert) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        return convert(task_table(shared.value), values)

    return run(column)


def encode_pieces(text: str | Column, model: bytes) -> Column:
    """The ids of each text as ``array<int>``, without begin or end; a null or empty text has none."""
    return _table_column(text, model, "array<int>", lambda table, values: pa.array(
        [table.encode(t or "") for t in values.to_pylist()], pa.list_(pa.int32())))


def decode_pieces(ids: str | Column, model: bytes) -> Column:
    """The text of each array of ids; null stays null."""
    return _table_column(ids, model, "string", lambda table, values: pa.array(
        [None if v is None else table.decode(v) for v in values.to_pylist()], pa.string()))


def piece_digests(text: str | Column, model: bytes) -> Column:
    """A struct per text: ``n_tokens``, and the SHA-256 of its comma-joined ids and of the text decoded from them."""

    def convert(table: ChunkTable, values: pa.Array) -> pa.Array:
        rows = []
        for value in values.to_pylist():
            ids = table.encode(value or "")
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(table.decode(ids).encode()).hexdigest()))
        sizes, coded, decoded = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return _table_column(text, model, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", convert)


def digest_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests that show both directions are right."""
    docs = read_corpus(spark, tables_dir, "documents")
    return docs.select("doc_id", piece_digests("text", read_model("piece_bpe_32k.model")).alias("t")).select("doc_id", "t.*")
