"""Code length of documents under prediction by partial matching (PPM).

A token is predicted from the longest context that knows it; each context that does not costs an
escape.  The three words before it come first, as they occurred earlier in the same document (adaptive).
Every other word, known or new, is predicted byte by byte by a trie of byte contexts inside the word,
trained on all words as often as they occur.  Symbols known to a longer byte context are excluded from
the shorter ones.  That prediction is blended with the frequency of the whole word in training.

What a word costs without its document is the same everywhere.  So training and spelling work on
the distinct words of the corpus, and a document adds up the costs of its words.  Words that make up
one in ``COMMON`` tokens or more are at most ``COMMON`` words whatever the corpus, and are sent to
every task; all others meet their costs in a join.  Byte sequences are all kept: the short ones, which
are few in any text, are sent to every task, and the symbols of all words are dealt to the long ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import in_fold, read_corpus
from nestflow.llm.words import MIX, raw_texts, shingle_hashes
from nestflow.session import scratch_path

ORDER = 5
#: Bytes of the longest sequences that every task holds; longer ones are dealt by as many bytes before their last.
SHORT = 3
#: Rows of long sequences that a task looks at together.
CHUNK = 1_000_000
COMMON = 100_000
#: Bytes of text whose words are looked up together.
TEXT_BYTES = 8 << 20
FOUND = ["word", "uses", "doc"]
#: The token after the last word; white space cannot be part of a word.
END = b"\n"


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: occurrences in the rows with ``train``; a word of other rows alone has 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text, train in zip(raw_texts(batch["text"]), batch["train"].to_pylist()):
                words = text.lower().split() + [END]
                seen.update(words if train else dict.fromkeys(words, 0))
                if len(seen) > 500_000:
                    yield result()
                    seen.clear()
        yield result()

    return docs.select("text", "train").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_symbols(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols of the words, the word of each, and how many symbols of its word stand before it.

    A word starts with a space, which is context only, and ends with one; the end symbol stands alone.
    """
    padded = [b" " + w if w == END else b" " + w + b" " for w in words]
    lengths = np.array([len(p) for p in padded], dtype=np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64), np.repeat(np.arange(len(words)), lengths), place


def byte_sequences(symbols: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` symbols up to each position in one number; positions before ``length`` are meaningless."""
    keys = np.zeros(len(symbols), np.uint64)
    for back in range(min(length, len(symbols))):
        keys[back:] |= symbols[: len(symbols) - back] << np.uint64(8 * back)
    return keys


def symbol_windows(symbols: np.ndarray, place: np.ndarray, before: int = ORDER) -> np.ndarray:
    """Each symbol with up to ``before`` symbols of its word before it in one number, and their count above bit 48."""
    held = np.minimum(place, before).astype(np.uint64)
    kept = (np.uint64(1) << (held + np.uint64(1)) * np.uint64(8)) - np.uint64(1)
    return byte_sequences(symbols, before + 1) & kept | held << np.uint64(48)


def count_sequences(words: DataFrame, lengths: range) -> DataFrame:
    """``key, n`` of the byte sequences in all training words, as often as they occur; a key can have several rows to add up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []

        def result() -> pa.RecordBatch:
            keys, counts = summed(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]))
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

        for batch in batches:
            symbols, owner, place = word_symbols(batch["word"].to_pylist())
            times = batch["n"].to_numpy()[owner]
            for length in lengths:
                usable = place >= max(length - 1, 1)
                found.append(summed(symbol_windows(symbols, place, length - 1)[usable], times[usable]))
            if sum(len(keys) for keys, _ in found) > 4_000_000:
                yield result()
                found = []
        if found:
            yield result()

    return words.where("n > 0").select("word", "n").mapInArrow(count, "key bigint, n bigint")


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the counts of each."""
    unique, where = np.unique(keys, return_inverse=True)
    return unique, np.bincount(where, counts, len(unique)).astype(float)


@dataclass
class ContextTrie:
    """Sorted tables per order: sequences with counts, and their contexts with totals."""

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)
    distinct: list[np.ndarray] = field(default_factory=list)
    #: What the symbols of a context count for in the next shorter context.
    excluded: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        for order in range(len(self.contexts), len(self.grams)):
            grams, counts = self.grams[order], self.counts[order]
            contexts, where = np.unique(grams >> np.uint64(8), return_inverse=True)
            below = np.zeros(len(grams))
            if order:
                at, _ = find(self.grams[order - 1], grams & np.uint64((1 << 8 * order) - 1))
                below = self.counts[order - 1][at] if len(self.grams[order - 1]) else below
            self.contexts.append(contexts)
            self.totals.append(np.bincount(where, counts, len(contexts)))
            self.distinct.append(np.bincount(where, minlength=len(contexts)).astype(float))
            self.excluded.append(np.bincount(where, below, len(contexts)))

    def with_sequences(self, keys: np.ndarray, counts: np.ndarray, lengths: range) -> ContextTrie:
        """This trie and longer sequences, given as in ``count_sequences``."""
        keys, counts = summed(keys, counts)
        ends = np.searchsorted(keys, np.array([length - 1 for length in (*lengths, lengths.stop)], np.uint64) << np.uint64(48))
        parts = [slice(a, b) for a, b in zip(ends, ends[1:])]
        return ContextTrie(
            self.grams + [keys[p] & np.uint64((1 << 48) - 1) for p in parts], self.counts + [counts[p] for p in parts],
            [*self.contexts], [*self.totals], [*self.distinct], [*self.excluded],
        )

    def symbol_scores(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol after those before it in its word."""
        return self.window_scores(symbol_windows(symbols, place))

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        """The log10 probability of the last symbol of each window."""
        place = (windows >> np.uint64(48)).astype(np.int64)
        score = np.zeros(len(windows))
        left = np.flatnonzero(place >= 1)
        lost_total, lost_distinct = np.zeros(len(windows)), np.zeros(len(windows))
        for order in range(len(self.grams) - 1, -1, -1):
            keys = windows & np.uint64((1 << 8 * (order + 1)) - 1)
            ready = left[place[left] >= max(order, 1)]
            at, known = find(self.contexts[order], keys[ready] >> np.uint64(8))
            ready, at = ready[known], at[known]
            total = np.maximum(self.totals[order][at] - lost_total[ready], 0)
            distinct = np.maximum(self.distinct[order][at] - lost_distinct[ready], 0)
            gram, seen = find(self.grams[order], keys[ready])
            room = np.maximum(total + distinct, 1)
            share = np.where(seen, self.counts[order][gram] if len(self.counts[order]) else 1, np.maximum(distinct, distinct == 0))
            score[ready] += np.where(seen | (distinct > 0), np.log10(np.maximum(share, 1e-300) / room), 0)
            lost_total[ready], lost_distinct[ready] = self.excluded[order][at], self.distinct[order][at]
            left = np.setdiff1d(left, ready[seen], assume_unique=True)
        score[left] -= np.log10(256 - np.minimum(lost_distinct[left], 255))
        return score


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def spell_words(words: DataFrame) -> DataFrame:
    """``word, n, score`` of ``word_id, word, n``: the log10 probability of each word, known or new, from all byte sequences of training.

    What a symbol costs depends on sequences that end like its context.  So both are dealt by the
    ``SHORT`` bytes before their last one, and a task holds the sequences of a few such endings at a time.
    """
    lengths = range(1, SHORT + 1), range(SHORT + 1, ORDER + 2)
    rows = count_sequences(words, lengths[0]).groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    trie = ContextTrie([], []).with_sequences(rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy(), lengths[0])
    short = words.sparkSession.sparkContext.broadcast(trie)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, owner, place = word_symbols(batch["word"].to_pylist())
            near = place < SHORT
            scores = short.value.symbol_scores(symbols[near], place[near])
            sums = pa.array(np.bincount(owner[near], scores, len(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, sums], [*batch.schema.names, "score"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, owner, place = word_symbols(batch["word"].to_pylist())
            far = place >= SHORT
            keys = symbol_windows(symbols, place)[far].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(batch["word_id"].to_numpy()[owner[far]])], ["key", "word_id"])

    def answer(rows: pa.Table) -> pa.RecordBatch:
        key, n = rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        asked, scores = n == 0, np.zeros(0)
        if asked.any():
            scores = short.value.with_sequences(key[~asked], n[~asked], lengths[1]).window_scores(key[asked])
        asking = rows["word_id"].filter(pa.array(asked)).combine_chunks()
        return pa.RecordBatch.from_arrays([asking, pa.array(scores)], ["word_id", "score"])

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, CHUNK
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= enough:
                rows = pa.Table.from_batches(held)
                ending = rows["ending"].to_numpy()
                whole = int(np.searchsorted(ending, ending[-1]))  # the last ending may go on in the next batch
                if whole:
                    yield answer(rows.slice(0, whole))
                held, size = rows.slice(whole).to_batches(), size - whole
                enough = max(CHUNK, 2 * size)
        if held:
            yield answer(pa.Table.from_batches(held))

    asked = words.select("word_id", "word").mapInArrow(ask, "key bigint, word_id bigint").select("key", F.lit(0).cast("long").alias("n"), "word_id")
    both = count_sequences(words, lengths[1]).select("key", "n", F.lit(None).cast("long").alias("word_id")).unionAll(asked)
    both = both.withColumn("ending", F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1)))
    rest = both.repartition("ending").sortWithinPartitions("ending").mapInArrow(go_on, "word_id bigint, score double")
    rest = rest.groupBy("word_id").agg(F.sum("score").alias("rest"))
    begun = words.select("word_id", "word", "n").mapInArrow(begin, "word_id bigint, word binary, n bigint, score double")
    return begun.join(rest, "word_id", "left").select("word", "n", (F.col("score") + F.coalesce("rest", F.lit(0))).alias("score"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score ``doc_id, text, train`` with a model learnt from the rows with ``train``.

    Returns per row its ``doc_id``, which may be null or repeated, the tokens, those known from training, ``train_tokens``, ``base_score`` (the
    log10 probability under word frequencies with one added to each count) and ``score`` (under the context
    model).  A null or empty text is one end token.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "word-scores")
    count_words(docs).withColumn("word_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tokens, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # The two predictions of a word, by its bytes and as a whole, count half each.
    whole = F.col("n") / F.lit(tokens + known)
    blended = F.when(F.col("n") > 0, F.log10(F.pow(F.lit(10.0), "score") + whole)).otherwise(F.col("score")) - float(np.log10(2))
    spell_words(words).withColumn("score", blended).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    frequent = scored.where((F.col("n") > 0) & (F.col("n") >= tokens / COMMON)).toArrow()
    common = spark.sparkContext.broadcast({
        w: i for i, w in enumerate(frequent["word"].to_pylist())
    }), spark.sparkContext.broadcast(np.stack([np.log10(frequent["n"].to_numpy() + 1.0), frequent["score"].to_numpy()], 1))

    # A document has one row with sums, under a key of its own that no word can equal.  Other words have one for many documents.
    rows = "word binary, uses array<struct<row: bigint, times: bigint, priced: bigint>>, doc struct<doc_id: bigint, n_tokens: bigint, n_known: bigint, base: double, score: double>"
    # Documents are told apart by the number of their row, as ids may be missing or repeated.
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(partial(_common_words, *common), rows)
    costs = scored.select("word", (F.col("n") > 0).alias("known"), F.log10(F.col("n") + 1).alias("word_base"), F.col("score").alias("word_score"))
    part = lambda own, rest: F.sum(own) + F.coalesce(F.sum(rest), F.lit(0))
    used = found.join(costs, "word", "left").select("doc", "known", "word_base", "word_score", F.inline("uses"))
    return used.groupBy("row").agg(
        F.max("doc.doc_id").alias("doc_id"),
        F.max("doc.n_tokens").alias("n_tokens"),
        part("doc.n_known", F.when(F.col("known"), F.col("times"))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (part("doc.base", F.col("times") * F.col("word_base")) - F.max("doc.n_tokens") * float(np.log10(tokens + known + 1))).alias("base_score"),
        part("doc.score", F.col("priced") * F.col("word_score")).alias("score"),
    ).drop("row")


class WordNumbers(dict):
    """Word -> number, in order of appearance after the common words, which keep theirs."""

    def __init__(self, common: dict[bytes, int]):
        super().__init__(common)
        self.words = list(common)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number


def repeated_context(numbers: np.ndarray, owner: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens the three words before them predict from earlier in their document, and the log10 cost per document.

    ``numbers`` stand for the tokens of ``docs`` documents, one after another, and ``owner`` for the document of each.
    The cost covers predicted tokens and the escapes of tokens that followed such a context for the first time.
    """
    told, cost = np.zeros(len(numbers), bool), np.zeros(docs)
    hashes = (numbers.astype(np.uint64) + np.uint64(1)) * MIX[3]
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIX[1]
    hashes ^= hashes >> np.uint64(29)
    inside = np.flatnonzero(owner[:-3] == owner[3:])
    contexts = (shingle_hashes(hashes[:-1]) + owner[3:].astype(np.uint64) * MIX[4])[inside] if len(inside) else np.zeros(0, np.uint64)
    order = np.argsort(contexts, kind="stable")
    same = contexts[order[1:]] == contexts[order[:-1]]
    if not same.any():
        return told, cost
    order = order[np.r_[same, False] | np.r_[False, same]]  # only contexts found twice or more
    place = np.arange(len(order))
    context, after = contexts[order], inside[order] + 3

    def first_place(new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(new, place, 0))

    start = first_place(np.r_[True, context[1:] != context[:-1]])
    pairs = context * MIX[0] + hashes[after]
    by_pair = np.argsort(pairs, kind="stable")
    seen = np.empty(len(order), np.int64)
    seen[by_pair] = place - first_place(np.r_[True, pairs[by_pair][1:] != pairs[by_pair][:-1]])
    before = place - start
    new = np.cumsum(seen == 0) - (seen == 0)
    distinct = new - new[start]
    later = before > 0
    share = np.where(seen > 0, seen, distinct)[later] / (before + distinct)[later]
    told[after[seen > 0]] = True
    return told, np.bincount(owner[after[later]], np.log10(share), docs)


def word_uses(starts: np.ndarray, *columns: np.ndarray) -> pa.ListArray:
    """Lists of ``row, times, priced``, each from one of the ``starts`` to the next."""
    uses = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "times", "priced"])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), uses)


def _common_words(places, values, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the common words of each document, and its other words with their counts."""
    value, numbers = values.value, WordNumbers(places.value)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if len(numbers) > len(value) + 500_000:
                numbers = WordNumbers(places.value)
            part, docs = batch.slice(start, stop - start), stop - start
            texts = [text.lower().split() + [END] for text in raw_texts(part["text"])]
            lengths = np.fromiter(map(len, texts), np.int64, docs)
            token = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
            owner = np.repeat(np.arange(docs), lengths)
            told, cost = repeated_context(token, owner, docs)
            common = token < len(value)
            priced = common & ~told
            sums = {
                "doc_id": part["doc_id"], "n_tokens": lengths, "n_known": np.bincount(owner[common], minlength=docs),
                "base": np.bincount(owner[common], value[token[common], 0], docs),
                "score": np.bincount(owner[priced], value[token[priced], 1], docs) + cost,
            }
            doc = pa.StructArray.from_arrays([pa.array(v) for v in sums.values()], list(sums))
            row = part["row"].to_numpy()
            own = pa.array([b" %d" % r for r in row.tolist()])
            yield pa.RecordBatch.from_arrays([own, word_uses(np.arange(docs + 1), row, np.zeros(docs, int), np.zeros(docs, int)), doc], FOUND)

            pairs, where = np.unique(token[~common] * docs + owner[~common], return_inverse=True)
            times, priced = np.bincount(where, minlength=len(pairs)), np.bincount(where[~told[~common]], minlength=len(pairs))
            others, first = np.unique(pairs // docs, return_index=True)
            words = pa.array([numbers.words[i] for i in others.tolist()], pa.binary())
            uses = word_uses(np.append(first, len(pairs)), row[pairs % docs], times, priced)
            yield pa.RecordBatch.from_arrays([words, uses, pa.nulls(len(words), doc.type)], FOUND)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in seven is held out from learning."""
    held_out = F.coalesce(in_fold("doc_id", 7, 2), F.lit(False))
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    scored = score_documents(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
