"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A text is first cut into pieces (words with their leading space, numbers, runs of marks).  Within a
piece the merge of lowest rank comes first: candidate pairs wait in a priority queue over a doubly
linked list of symbols, and entries whose symbols have merged meanwhile are skipped.  That takes
n log n steps for a piece of n bytes, however long it is.  Pieces repeat, so their ids are remembered.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import read_corpus

#: How byte-level vocabularies cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """What a tokenizer file holds: the bytes of each id, ids of single bytes, merges and special strings."""

    strings: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        config = json.loads(tokenizer_json)
        ids, byte_of = config["model"]["vocab"], byte_characters()
        strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in ids.items() if all(c in byte_of for c in s)}
        byte_ids = [0] * 256
        for character, byte in byte_of.items():
            byte_ids[byte] = ids[character]
        merges = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[left], ids[right]] = rank, ids[left + right]
        special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        return cls(strings | {i: s.encode() for s, i in special.items()}, byte_ids, merges, special)


def merge_piece(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """The ids of one piece."""
    symbols = [vocabulary.byte_ids[b] for b in piece]
    merges, n = vocabulary.merges, len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [
        (*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges
    ]
    queue = [(rank, i, merged, pair) for rank, merged, i, pair in queue]
    heapify(queue)
    while queue:
        _, i, merged, pair = heappop(queue)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one of the two symbols has merged since
        symbols[i], symbols[j] = merged, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (new := (symbols[left], symbols[right])) in merges:
                heappush(queue, (merges[new][0], left, merges[new][1], new))
    return [s for s in symbols if s >= 0]


class Codec(dict):
    """Encodes and decodes texts; as a dict it remembers the ids of up to ``limit`` short pieces."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 200_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.pieces = regex.compile(PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def __missing__(self, piece: str) -> list[int]:
        ids = merge_piece(piece.encode(), self.vocabulary)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text.  Special strings of the vocabulary stand for their own id."""
        ids: list[int] = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                ids += chain.from_iterable(map(self.__getitem__, self.pieces.findall(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.vocabulary.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def task_codec(tokenizer_json: str) -> Codec:
    """The codec of this Python worker, which later batches and tasks of the same job find filled."""
    return Codec(Vocabulary.parse(tokenizer_json))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read where the job is planned and sent along with its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _codec_column(column: str | Column, tokenizer_json: str, kind: str, convert) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        return convert(task_codec(shared.value), values)

    return run(column)


def encode_texts(text: str | Column, tokenizer_json: str) -> Column:
    """The ids of each text as ``array<int>``; a null or empty text has none."""
    return _codec_column(text, tokenizer_json, "array<int>", lambda codec, values: pa.array(
        [codec.encode(t or "") for t in values.to_pylist()], pa.list_(pa.int32())))


def decode_ids(ids: str | Column, tokenizer_json: str) -> Column:
    """The text of each array of ids; null stays null."""
    return _codec_column(ids, tokenizer_json, "string", lambda codec, values: pa.array(
        [None if v is None else codec.decode(v) for v in values.to_pylist()], pa.string()))


def round_trip(text: str | Column, tokenizer_json: str, with_ids: bool = False) -> Column:
    """A struct per text: ``n_tokens``, and the SHA-256 of its comma-joined ids and of the text decoded from them.

    Encoding and decoding in one pass spares sending every id to and from the JVM twice.  The ids
    themselves come along as ``token_ids`` if asked for.
    """
    kind = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids

    def convert(codec: Codec, values: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], []]
        for value in values.to_pylist():
            ids = codec.encode(value or "")
            columns[0].append(len(ids))
            columns[1].append(sha256(",".join(map(str, ids)).encode()).hexdigest())
            columns[2].append(sha256(codec.decode(ids).encode()).hexdigest())
            if with_ids:
                columns[3].append(pa.array(ids, pa.int32()))
        arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())]
        if with_ids:
            ends = np.cumsum([0, *map(len, columns[3])], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(columns[3]) if columns[3] else pa.array([], pa.int32())))
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][: len(arrays)])

    return _codec_column(text, tokenizer_json, kind, convert)


def digest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests that show both directions are right."""
    docs = read_corpus(spark, tables_dir, "documents")
    coded = docs.select("doc_id", round_trip("text", read_tokenizer("byte_bpe_50k.json")).alias("t"))
    return coded.select("doc_id", "t.*")
