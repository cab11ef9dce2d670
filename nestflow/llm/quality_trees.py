"""Quality rules learned as gradient-boosted trees over document statistics.

The statistics are counts any reader can check (words, symbols, repeated lines, repeated
phrases).  Trees are trained on a bounded sample of labelled documents and flattened into arrays
of nodes, so scoring a batch of documents is a handful of numpy look-ups per tree level.  More
symbols or more repetition never raise a score: those features are constrained to be monotonic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import labelled_sample, read_corpus
from nestflow.llm.words import WordHashes, raw_texts, shingle_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Feature names with their constraint: -1 if the score may only fall as the feature grows, else 0.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_phrase_share": -1,
    "distinct_word_share": 0,
    "capital_share": 0,
    "digit_share": 0,
    "punctuation_share": 0,
}

_KINDS = np.zeros((256, 6), dtype=np.int64)  # code points, white space, symbols, capitals, digits, punctuation
_KINDS[[b for b in range(256) if not 0x80 <= b < 0xC0], 0] = 1
for _kind, _bytes in enumerate((b" \t\n\v\f\r", b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"'(),-./:;?[]_{}"), 1):
    _KINDS[list(_bytes), _kind] = 1


def text_statistics(text: bytes, hashes: WordHashes) -> tuple[list[int], list[float]]:
    """The counts (in the order of ``COUNTS``) and the features of one text."""
    words = text.split()
    n = len(words)
    points, spaces, symbols, capitals, digits, marks = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS
    ).tolist()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    duplicates = len(lines) - len(set(lines))
    repeated, distinct = 0, n
    if n:
        ids = hashes.array(words)
        distinct = len(set(words))
    if n > 3:
        _, place, count = np.unique(shingle_hashes(ids), return_inverse=True, return_counts=True)
        twice = np.zeros(n + 2, dtype=bool)
        twice[2:-2] = count[place] > 1
        repeated = int((twice[2:] | twice[1:-1] | twice[:-2]).sum())
    chars = points - spaces
    return [n, chars, symbols, duplicates, repeated], [
        np.log1p(n), chars / max(n, 1), symbols / max(n, 1), duplicates / max(len(lines), 1), repeated / max(n, 1),
        distinct / max(n, 1), capitals / max(chars, 1), digits / max(chars, 1), marks / max(chars, 1),
    ]


@dataclass
class Trees:
    """Nodes of all trees, one row per tree; a leaf is its own child and compares with infinity."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, threshold, left, value in zip(self.feature, self.threshold, self.left, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = left[node] + (rows[each, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def train_trees(
    rows: np.ndarray, labels: np.ndarray, constraints: list[int],
    trees: int = 60, depth: int = 4, rate: float = 0.2, smallest: float = 2.0, bins: int = 64,
) -> Trees:
    """Boosted trees for 0/1 labels by Newton steps over binned features.

    A split on a constrained feature is taken only if its sides are in order, and both sides are
    then kept on their own side of the midpoint further down, so the whole ensemble is monotonic.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    n_nodes = 2 ** (depth + 1) - 1
    shape = (trees, n_nodes)
    # Children of node i are 2i+1 and 2i+2.  A leaf above the last level sends every row left.
    out = Trees(np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape, int), np.zeros(shape), start, depth)
    out.left[:] = np.minimum(2 * np.arange(n_nodes) + 1, n_nodes - 1)
    if not len(rows):
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], 1)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        low, high = np.full(n_nodes, -np.inf), np.full(n_nodes, np.inf)
        for i in range(n_nodes):
            mine = np.flatnonzero(node == i)
            g, h = gradient[mine], hessian[mine]
            value = np.clip(g.sum() / (h.sum() + 1), low[i], high[i]) if len(mine) else out.value[t, i]
            out.value[t, i] = value
            if 2 * i + 2 >= n_nodes:
                continue
            out.value[t, 2 * i + 1] = out.value[t, 2 * i + 2] = value
            best = (1e-6, None)
            for f, sign in enumerate(constraints):
                if not len(edges[f]) or not len(mine):
                    continue
                size = len(edges[f]) + 1
                gl = np.bincount(binned[mine, f], g, size).cumsum()[:-1]
                hl = np.bincount(binned[mine, f], h, size).cumsum()[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                vl, vr = np.clip(gl / (hl + 1), low[i], high[i]), np.clip(gr / (hr + 1), low[i], high[i])
                gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
                gain[(hl < smallest) | (hr < smallest) | (sign * (vr - vl) < 0)] = 0
                cut = int(gain.argmax())
                if gain[cut] > best[0]:
                    best = (gain[cut], f, cut, (vl[cut] + vr[cut]) / 2, sign)
            if best[1] is None:
                node[mine] = 2 * i + 1
                low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
                continue
            _, f, cut, middle, sign = best
            out.feature[t, i], out.threshold[t, i] = f, edges[f][cut]
            node[mine] = 2 * i + 1 + (binned[mine, f] > cut)
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            if sign:
                upper, lower = (2 * i + 2, 2 * i + 1) if sign > 0 else (2 * i + 1, 2 * i + 2)
                low[upper], high[lower] = max(low[i], middle), min(high[i], middle)
        out.value[t] *= rate
        total += out.value[t, node]
    return out


def features_of(text: str | Column) -> Column:
    """The feature values of each text, as an array in the order of ``FEATURES``."""

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([text_statistics(t, hashes)[1] for t in raw_texts(column)], pa.list_(pa.float64()))

    return features(text)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Train on at most ``sample`` labelled documents; only their features reach the driver."""
    rows = labelled_sample(docs, labels, "quality", sample).select(features_of("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return train_trees(x, rows["label"].to_numpy(dtype=float), list(FEATURES.values()))


def quality_verdict(trees: Trees, text: str | Column, threshold: float = 0.5) -> Column:
    """A struct per text: its counts, ``base_failed``, the trees' ``score`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words, or if over half of the words lie in three-word
    phrases found twice or more.  Such texts, and a null or empty text among them, are never kept.
    """

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, score double, kept boolean")
    def verdict(column: pa.Array) -> pa.Array:
        hashes = WordHashes()
        found = [text_statistics(t, hashes) for t in raw_texts(column)]
        counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(COUNTS))
        score = trees.score(np.array([x for _, x in found]).reshape(-1, len(FEATURES)))
        failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
        columns = [*counts.T, failed, score, ~failed & (score >= threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "score", "kept"])

    return verdict(text)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_corpus(spark, tables_dir, "documents")
    trees = fit_quality_trees(docs, read_corpus(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", quality_verdict(trees, "text").alias("q"))
    return judged.select("doc_id", *[f"q.{c}" for c in COUNTS], "q.base_failed", "q.kept", "q.score")


#: The counts that plain SQL can state, by direct evaluation over the text.
WORD_COUNTS_SQL = r"""
select doc_id,
    len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as n_words,
    length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) as word_chars,
    length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) as n_symbols
from documents
"""
