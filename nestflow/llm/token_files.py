"""Token ids of a corpus in flat binary files that readers map into memory.

A corpus is a folder of shards in ascending document order.  Each shard has three flat files of
little-endian unsigned integers without headers:

* ``<name>.bin``: the ids of its documents one after another, 16 bits each, or 32 if the vocabulary needs it;
* ``<name>.off``: 64-bit offsets, in ids from the shard's start: one per document and the end;
* ``<name>.doc``: the 64-bit id of each document; the smallest number stands for a missing id.

``manifest.parquet`` lists the shards with their ``base``, the number of ids in all shards before,
so base plus offset is a document's place in the whole corpus.  A task writes under a fresh name and
the manifest names only files of tasks that succeeded, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.byte_pairs import read_tokenizer
from nestflow.llm.tables import read_corpus
from nestflow.session import scratch_path

MANIFEST = "shard int, name string, n_docs bigint, n_ids bigint"
ROWS_PER_BATCH = 1000
NO_ID = -(1 << 63)
#: ``str.split`` also cuts at these four control characters, which tokenizers do not count as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class ChunkIds(dict):
    """Chunk between white space -> its ids as bytes, for tokenizers that drop white space.

    No id spans white space there, so the ids of a text are those of its chunks, and most chunks
    have been seen before.  Forgets everything once ``limit`` chunks are held, about 150 MB.
    """

    def __init__(self, tokenizer_json: str, dtype: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype, self.limit = dtype, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        value = self[chunk] = np.array(ids, self.dtype).tobytes()
        return value

    def encode(self, text: str) -> bytes:
        chunks = filter(None, WHITE_SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def task_codec(tokenizer_json: str, dtype: str) -> ChunkIds:
    """The codec of this Python worker, which later tasks of the same job find filled."""
    # Spark runs one task per core; threads of the tokenizer's own would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkIds(tokenizer_json, dtype)


def _write(folder: str, name: str, parts: dict[str, list[bytes]]) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    for suffix, chunks in parts.items():
        with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
            for chunk in chunks:
                out.write(chunk)


def _map(folder: str, name: str, suffix: str, dtype: str) -> np.ndarray:
    """A shard's file: mapped into memory on a mounted folder, read whole from an object store."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}.{suffix}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def _uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``doc_id, text`` into a new ``folder`` and return its manifest with the shards' bases.

    ``folder`` must be visible to every executor.  Each document ends with ``end_id``, so a null or
    empty text has that id alone.  Documents with equal ids follow each other, those without one come first.
    """
    spark, folder = docs.sparkSession, _uri(folder)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
    dtype = "<u2" if largest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end = task_codec(shared.value, dtype), np.array([end_id], dtype).tobytes()
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        doc_ids, ends = [], [0]
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{path}/{name}.bin") as out:
            for batch in batches:
                for start in range(0, len(batch), ROWS_PER_BATCH):
                    part = batch.slice(start, ROWS_PER_BATCH)
                    doc_ids += part["doc_id"].fill_null(NO_ID).to_pylist()
                    for text in part["text"].to_pylist():
                        ids = codec.encode(text or "") + end
                        ends.append(ends[-1] + len(ids) // len(end))
                        out.write(ids)
        if doc_ids:
            _write(folder, name, {"off": [np.array(ends, "<u8").tobytes()], "doc": [np.array(doc_ids, "<i8").tobytes()]})
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "name": [name],
                "n_docs": pa.array([len(doc_ids)], pa.int64()), "n_ids": pa.array([ends[-1]], pa.int64()),
            })

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/shards.parquet")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = (
        spark.read.schema(MANIFEST).parquet(f"{folder}/shards.parquet")
        .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        .withColumn("dtype", F.lit(dtype))
    )
    based.write.parquet(f"{folder}/manifest.parquet")
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold per document: ``doc_id, start, n_tokens, ids_crc32`` (of the ids as 32-bit integers)."""
    folder = _uri(folder)
    shards = spark.read.parquet(f"{folder}/manifest.parquet").select("name", "base", "dtype")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _map(folder, shard["name"], "bin", shard["dtype"])
                offsets = _map(folder, shard["name"], "off", "<u8").astype(np.int64)
                doc_ids = _map(folder, shard["name"], "doc", "<i8")
                for i in range(0, len(doc_ids), ROWS_PER_BATCH):
                    ends = offsets[i : i + ROWS_PER_BATCH + 1]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(np.array(doc_ids[i : i + ROWS_PER_BATCH])),
                        "start": pa.array(ends[:-1] + shard["base"]),
                        "n_tokens": pa.array(np.diff(ends)),
                        "ids_crc32": pa.array([crc32(ids[a:b].astype("<u4")) for a, b in zip(ends, ends[1:])], pa.int64()),
                    })

    spread = shards.repartition(max(1, shards.count()), "name")
    found = spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files in the shared scratch folder, and read them back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), folder, read_tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder)
