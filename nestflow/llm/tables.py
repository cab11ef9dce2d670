"""Readers for the corpus tables and for bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.session import cut_lineage, table_path

#: Ids up to which a list of them is sent to every executor: 8 bytes each, and about as much for the hash table.
SENT_IDS = 4_000_000


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def select_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose ``doc_id`` is among ``ids`` (``left_semi``) or isn't (``left_anti``).

    The ids are stored and counted first.  Few enough go to every executor, so no text is shuffled; more of
    them are joined by a shuffle.
    """
    ids = cut_lineage(ids.select("doc_id").where("doc_id is not null").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", how)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    The labels, not the documents, are sent to every executor: ``rows`` pairs of numbers, a few
    hundred kilobytes.  So a sample costs one scan of the documents and no shuffle of text.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where("label in (0, 1) and _id is not null")
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(chosen), "_id").orderBy(F.xxhash64("_id"), "_id").select("text", "label")
