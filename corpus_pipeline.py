"""Turns raw documents into clean, distinct, tokenized training text.

Each stage takes what the stage before kept.  Stages that filter return the columns of ``documents``
unchanged; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.byte_pairs import read_tokenizer, round_trip
from nestflow.llm.decontamination import find_benchmark_passages
from nestflow.llm.group_join import join_similar
from nestflow.llm.quality_trees import fit_quality_trees, quality_verdict
from nestflow.llm.tables import read_corpus, select_by_ids
from nestflow.llm.toxicity import fit_toxicity, toxic_severity
from nestflow.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = fit_quality_trees(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(quality_verdict(trees, "text")["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic language."""
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(~toxic_severity(model, "text")["toxic"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies have four in five of their runs of five words in common.  Documents without an id are all kept.
    """
    found = join_similar(docs, percent=80, length=5).groupBy("doc_id").agg(F.bool_and(F.expr("doc_id <> component_id")).alias("copy"))
    return select_by_ids(docs, found.where("copy"), "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a notable share of benchmark text."""
    found = find_benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark"))
    return select_by_ids(docs, found.where("contaminated"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    coded = docs.select("doc_id", round_trip(F.col("text"), read_tokenizer("byte_bpe_50k.json"), with_ids=True).alias("t"))
    return coded.select("doc_id", "t.*")


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared scratch folder before the next reads it."""
    folder = scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
