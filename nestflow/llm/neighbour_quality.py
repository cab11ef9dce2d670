"""Document quality by the vote of similar labelled documents.

A document is described by how it is written: the shapes of its words (capitals, letters, digits,
marks), which shapes follow each other, and how often words come again.  A singular value
decomposition of labelled examples turns these counts into latent-semantic vectors.  The labelled
vectors are a bounded table sent to every task, which computes exact cosine products block by
block; the nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import in_fold, labelled_sample, read_corpus
from nestflow.llm.words import raw_texts

TERMS = 2048
_RUNS = re.compile(rb"(.)\1+", re.S)
_SHAPES = bytes(
    65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b >= 128 else 48 if 48 <= b < 58 else b for b in range(256)
)


class WordShapes(dict):
    """Word -> the number of its shape: ``Don't!!`` is ``Aa'a!``.  Shapes share ``TERMS // 2`` numbers by hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = crc32(_RUNS.sub(rb"\1", word.translate(_SHAPES))) % (TERMS // 2 - 8)
        return value


def term_counts(texts: Iterable[bytes]) -> np.ndarray:
    """One row of term counts per text: shapes, pairs of shapes, and eight steps of word repetition."""
    shapes, rows = WordShapes(), []
    for text in texts:
        words = text.split()
        ids = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
        row = np.bincount(ids, minlength=TERMS).astype(np.float32)
        pairs = TERMS // 2 + (ids[:-1] * 31 + ids[1:]) % (TERMS // 2)
        row += np.bincount(pairs, minlength=TERMS)
        same = sum(c for c in Counter(zip(words, words[1:], words[2:])).values() if c > 1)
        row[TERMS // 2 - 8 + min(7, 8 * same // max(len(words), 1))] += len(words) / 2
        rows.append(row)
    return np.array(rows, dtype=np.float32).reshape(-1, TERMS)


@dataclass
class Neighbours:
    """Labelled examples in the latent space, with what is needed to bring other texts there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.weights
        x = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, nearest: int = 15, block: int = 1024) -> np.ndarray:
        """The share of label 1 among the nearest examples, each weighted by its similarity."""
        nearest = min(nearest, len(self.labels))
        scores = np.full(len(counts), self.prior)
        if not nearest:
            return scores
        for start in range(0, len(counts), block):
            alike = self.project(counts[start : start + block]) @ self.vectors.T
            top = np.argpartition(-alike, nearest - 1, axis=1)[:, :nearest]
            weight = np.maximum(np.take_along_axis(alike, top, 1), 0) ** 8
            total = weight.sum(1)
            share = (weight * self.labels[top]).sum(1) / np.maximum(total, 1e-9)
            scores[start : start + block] = np.where(total > 0, share, self.prior)
        return scores


def fit_neighbours(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> Neighbours:
    """Weigh terms by rarity, keep the strongest ``dimensions`` axes, and place the examples on them."""
    seen = (counts > 0).sum(0)
    weights = (np.log((1 + len(counts)) / (1 + seen)) + 0.3).astype(np.float32)
    x = np.log1p(counts) * weights
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    _, axes = np.linalg.eigh((x.T @ x).astype(np.float64))
    model = Neighbours(weights, axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, dimensions), np.float32),
                       labels.astype(np.float32), float(labels.mean()) if len(labels) else 0.5)
    model.vectors = model.project(counts)
    return model


def fit_quality_neighbours(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> Neighbours:
    """Examples from at most ``sample`` labelled documents; their term counts, not texts, reach the driver."""

    @F.arrow_udf("binary")
    def counts(column: pa.Array) -> pa.Array:
        return pa.array([term_counts([t])[0].tobytes() for t in raw_texts(column)], pa.binary())

    rows = labelled_sample(docs, labels, "quality", sample).select(counts("text").alias("x"), "label").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, TERMS)
    return fit_neighbours(x, rows["label"].to_numpy())


def neighbour_score(model: Neighbours, text: str | Column) -> Column:
    """Likelihood of good quality between 0 and 1; a null or empty text resembles nothing and gets the prior."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.large_binary())
        return pa.array(np.concatenate([np.zeros(0), *(
            model.vote(term_counts(raw_texts(texts[i : i + 512]))) for i in range(0, len(texts), 512)
        )]), pa.float64())

    return score(text)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in four is held out from learning."""
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels").where(~in_fold("doc_id", 4, 2))
    score = neighbour_score(fit_quality_neighbours(docs, labels), "text")
    scored = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
