"""Severity of toxic language by cumulative-link ordinal regression.

Severity comes in ordered grades: 0 (not toxic), 1 (toxic) and 2 (toxic in many ways).  One weight per
text feature is shared by all thresholds between grades; P(grade > k) is the logistic function of
the text's weighted sum minus threshold k.  The sum of these probabilities is the expected severity.

Features are sparse: which words a text has, and which beginnings of words, so that inflected
and compound insults count too.  Both are hashed into a fixed number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import labelled_sample, read_corpus
from nestflow.llm.words import raw_texts

COLUMNS = 1 << 18
GRADES = 3
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


def word_columns(word: bytes) -> tuple[int, ...]:
    """The columns of a word: itself, and its first five, six and seven characters if it is longer."""
    starts = [word.decode("utf-8", "replace")[:n].encode() for n in (5, 6, 7)] if len(word) > 5 else []
    return tuple({crc32(word + b"$") % COLUMNS, *(crc32(s) % COLUMNS for s in starts if s != word)})


class WordColumns(dict):
    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = word_columns(word)
        return value


def text_columns(text: bytes, known: WordColumns) -> np.ndarray:
    """The distinct columns of a text, as ``int32``."""
    return np.array(sorted({c for w in set(WORD.findall(text.lower())) for c in known[w]}), dtype=np.int32)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -30, 30)))


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades for texts that are only labelled toxic or not.

    Columns at least ten times likelier in toxic texts mark toxic language.  Toxic texts with more
    different marks than the median toxic text are graded 2, the others 1.
    """
    if not toxic.any():
        return toxic.astype(int)
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int32), *(r for r, t in zip(rows, toxic) if t == side)]), minlength=COLUMNS) for side in (0, 1)]
    likelier = (counts[1] + 0.5) / (toxic.sum() + 1) > 10 * (counts[0] + 0.5) / ((1 - toxic).sum() + 1)
    marks = likelier & (counts[1] >= max(3, 0.01 * toxic.sum()))
    found = np.array([marks[r].sum() for r in rows])
    return np.where(toxic == 1, 1 + (found > np.median(found[toxic == 1])), 0)


def telling_columns(entries: np.ndarray, owner: np.ndarray, grades: np.ndarray, least: float = 16.0) -> np.ndarray:
    """Columns whose presence goes with being toxic or not beyond chance: a likelihood ratio of ``least`` or more.

    At 16, about one in 16,000 unrelated columns passes, so rare words do not blur the score.
    """
    toxic = grades > 0
    seen = np.bincount(entries, minlength=COLUMNS).astype(float)
    hits = np.bincount(entries, toxic[owner], COLUMNS)
    ratio = np.zeros(COLUMNS)
    for found, total, size in ((hits, toxic.sum(), seen), (seen - hits, (~toxic).sum(), seen)):
        for part, whole, of in ((found, total, size), (total - found, total, len(grades) - size)):
            expected = whole * of / len(grades)
            ratio += 2 * np.where(part > 0, part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return ratio >= least


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.05, ridge: float = 5e-5) -> OrdinalModel:
    """Maximum likelihood with a small ridge penalty, by Adam over all rows at once.

    Only telling columns take part; all others keep weight zero.
    """
    cuts = np.arange(GRADES - 1)
    shares = np.clip([(grades > k).mean() if len(grades) else 0.1 for k in cuts], 1e-3, 1 - 1e-3)
    thresholds = -np.log(shares / (1 - shares))
    weights = np.zeros(COLUMNS)
    if not len(rows):
        return OrdinalModel(weights, thresholds)
    entries = np.concatenate(rows).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    useful = telling_columns(entries, owner, grades)
    used = np.flatnonzero(useful)
    place = np.cumsum(useful) - 1
    owner, entries = owner[useful[entries]], place[entries[useful[entries]]]
    point = np.concatenate([np.zeros(len(used)), thresholds])
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        sums = np.bincount(owner, point[entries], len(rows))
        above = OrdinalModel(weights, point[len(used):]).above(sums)
        # The grade's probability is the difference of two neighbouring columns of `edge`.
        edge = np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))])
        slope = edge * (1 - edge)
        each = np.arange(len(rows))
        chance = np.maximum(edge[each, grades] - edge[each, grades + 1], 1e-12)
        by_sum = (slope[each, grades] - slope[each, grades + 1]) / chance
        by_cut = [((grades == k) * slope[:, k + 1] - (grades == k + 1) * slope[:, k + 1]) / chance for k in cuts]
        gradient = np.concatenate([
            -np.bincount(entries, by_sum[owner], len(used)) / len(rows) + ridge * point[: len(used)],
            [-c.mean() for c in by_cut],
        ])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        point = point - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        point[len(used):] = np.maximum.accumulate(point[len(used):])
    weights[used] = point[: len(used)]
    return OrdinalModel(weights, point[len(used):])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> OrdinalModel:
    """Train on at most ``sample`` labelled documents; their column numbers, not texts, reach the driver."""

    @F.arrow_udf("binary")
    def columns(texts: pa.Array) -> pa.Array:
        known = WordColumns()
        return pa.array([text_columns(t, known).tobytes() for t in raw_texts(texts)], pa.binary())

    found = labelled_sample(docs, labels, "toxic", sample).select(columns("text").alias("x"), "label").toPandas()
    rows = [np.frombuffer(x, np.int32) for x in found["x"]]
    return fit_ordinal(rows, severity_grades(rows, found["label"].to_numpy(dtype=int)))


class WordWeights(dict):
    """Word -> the columns that carry weight, so most words cost one look-up."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = tuple(c for c in word_columns(word) if self.weights[c])
        return value


def toxic_severity(model: OrdinalModel, text: str | Column, least: float = 0.2) -> Column:
    """A struct per text: ``severity`` (expected grade, 0 to 2), ``score`` (P(grade > 0)) and ``toxic``.

    A text is toxic from a score of ``least``: most texts score a few hundredths, so a fifth is a clear sign.

    A null or empty text, or one without known words, has the severity that the thresholds alone give.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("severity double, score double, toxic boolean")
    def severity(texts: pa.Array) -> pa.Array:
        known, weights = WordWeights(shared.value.weights), shared.value.weights
        sums = np.array([
            weights[list({c for w in set(WORD.findall(t.lower())) for c in known[w]})].sum() if t else 0.0
            for t in raw_texts(texts)
        ], dtype=float)
        above = shared.value.above(sums)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= least)], ["severity", "score", "toxic"]
        )

    return severity(text)


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.select("doc_id", toxic_severity(model, "text").alias("t")).select("doc_id", "t.*")
