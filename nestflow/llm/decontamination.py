"""Benchmark passages in a corpus, found by winnowed fingerprints.

Both sides are cut into words.  Of every six neighbouring 8-word hashes the smallest is kept as a
fingerprint, once for as long as it stays the smallest.  Two texts that share a window of 13 words
always share its fingerprint.  Documents meet the benchmark's fingerprints first; only those that hit
are extended to their whole windows, and the windows found are merged into the words they cover.

Everything is a column expression over arrays or a join with the benchmark's tables.  Each array step
is a column of its own, because an expression used twice would be computed twice.  Arrays are exploded
with their empty ones for the same reason: the optimizer would test before whether they are empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import SENT_IDS, read_corpus, select_by_ids
from nestflow.llm.url_rules import LOWER, UPPER
from nestflow.session import scratch_path

WINDOW = 13
#: Words of a fingerprint; the smallest of all that a window holds is kept.
GRAM = 8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z; null has none.

    ``lower`` would change letters beyond ASCII too, so it only serves texts without any.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def _pairwise(array: str, step: int, merge) -> Column:
    """Merge each element with the one ``step`` places on."""
    rest = F.greatest(F.size(array) - step, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), rest), F.slice(array, F.lit(step + 1), rest), merge)


def gram_hashes(texts: DataFrame, name: str, length: int) -> DataFrame:
    """Add the column ``name``: a hash for each run of ``length`` of the ``words``."""
    size, grams = 1, texts.withColumn(name, F.transform("words", lambda w: F.xxhash64(w, F.lit(length))))
    while 2 * size <= length:
        grams = grams.withColumn(name, _pairwise(name, size, lambda a, b: F.xxhash64(a, b)))
        size *= 2
    # Two overlapping runs of `size` words are equal exactly if the whole run is.
    return grams.withColumn(name, _pairwise(name, length - size, lambda a, b: F.xxhash64(a, b))) if length > size else grams


def fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by ``prints``: what a text shares with any other that has a window of one of ``lengths`` words in common.

    Windows of ``WINDOW`` words are winnowed.  Shorter ones can't be without losing matches, so each is its own fingerprint.
    """
    columns = []
    for length in lengths:
        columns.append(f"prints{length}")
        texts = gram_hashes(texts, columns[-1], GRAM if length == WINDOW else length)
        if length == WINDOW:
            covered = 1
            while covered <= WINDOW - GRAM:
                step = min(covered, WINDOW - GRAM + 1 - covered)
                texts, covered = texts.withColumn(columns[-1], _pairwise(columns[-1], step, lambda a, b: F.least(a, b))), covered + step
    every = F.array_distinct(F.concat(F.array().cast("array<bigint>"), *columns))
    return texts.withColumn("prints", every).drop("words", *columns)


def window_rows(texts: DataFrame, length: int) -> DataFrame:
    """A row per window of ``length`` words: its ``position`` from 0 and its hash, ``window``."""
    kept = [c for c in texts.columns if c != "words"]
    rows = gram_hashes(texts, "windows", length).select(*kept, F.posexplode_outer("windows").alias("position", "window"))
    return rows.where("position is not null")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, length`` of the items with words; one of fewer than ``WINDOW`` words is a window as a whole."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words"))
    return items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")


def covered_words(spans: Column) -> Column:
    """How many positions a set of ``(first, after)`` spans covers together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(span["after"] - F.greatest(span["first"], done["reach"]), F.lit(0))).alias("n"),
        F.greatest(done["reach"], span["after"]).alias("reach"),
    )
    return F.aggregate(F.array_sort(spans), start, step, lambda done: done["n"].cast("long"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per ``doc_id``: its words, those inside any benchmark window, and the items found.

    A document is contaminated if at least a twentieth of its words are hit.  Null and empty texts
    have no words and are clean.  Rows that repeat a ``doc_id`` count as one document, with the words of
    the longest and the items of all, and so do all rows without one.  A benchmark item without an id
    marks words as hit but isn't listed.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "benchmark-passages")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = stored(benchmark_items(benchmark), "items")
    lengths = [row[0] for row in items.select("length").distinct().orderBy("length").collect()] or [WINDOW]
    prints, windows = [], []
    for n in lengths:
        mine = items.where(F.col("length") == n).drop("length")
        prints.append(fingerprints(mine, [n]).select(F.explode_outer("prints").alias("print")).where("print is not null"))
        windows.append(window_rows(mine, n).select("window", "item_id", F.lit(n).alias("length")))
    prints = stored(reduce(DataFrame.unionByName, prints).distinct().withColumn("hit", F.lit(True)), "prints")
    windows = stored(reduce(DataFrame.unionByName, windows).groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids")), "windows")

    texts = docs.select("doc_id", text_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words").cast("long"))
    marked = fingerprints(texts, lengths).select("doc_id", "n_words", F.posexplode_outer("prints").alias("place", "print"))
    # The first row of a text stays in any case, to bring its word count along.
    small = prints.count() <= SENT_IDS
    met = marked.join(F.broadcast(prints) if small else prints, "print", "left").where("hit or coalesce(place, 0) = 0")
    seen = stored(met.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("hit"), F.lit(False)).alias("hit")), "seen")

    hits = select_by_ids(docs, seen.where("hit"), "left_semi").unionByName(docs.where("doc_id is null"))
    extended = hits.select("doc_id", text_words(F.col("text")).alias("words"))
    spans = [
        window_rows(extended, n).join(windows.where(F.col("length") == n), "window")
        .select("doc_id", "item_ids", F.struct(F.col("position").alias("first"), (F.col("position") + n).alias("after")).alias("span"))
        for n in lengths
    ]
    found = reduce(DataFrame.unionByName, spans).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return (
        seen.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select("doc_id", "n_words", F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), none).alias("items"))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "items",
        )
    )


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    return find_benchmark_passages(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
