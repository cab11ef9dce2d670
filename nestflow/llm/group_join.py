"""Documents linked by the Jaccard similarity of their word shingles, joined group by group.

Texts with equal shingle sets become one set first.  Sets that could be similar are then found by
exact signatures: the shingles are dealt into so many parts that two similar sets must agree on a
whole part.  Similar sets are gathered into groups of bounded size, and each group keeps the union of
its members' shingles.  A query set is held against the union first; the group is opened only if
enough of the query's shingles occur in it at all.

A task holds one group and reads its queries as a stream.  It returns link counts and the few links
that connect what was not connected yet, never all pairs, so thousands of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import read_corpus
from nestflow.llm.words import MIX, WordHashes, raw_texts, shingle_hashes
from nestflow.session import cut_lineage, scratch_path

#: Shingles that the members of one group have together, on average: 16 MB of hashes.
GROUP_SHINGLES = 2_000_000
#: Query sets that one task holds against a group.
GROUP_QUERIES = 20_000
#: Pairs of an asking set and a member that one task compares.
GROUP_PAIRS = 10_000_000
#: Parts that two similar sets have the same beyond the one that they must, at least.
SPARE_PARTS = 2
#: Size classes told apart by the lowest bits of a mark; more than a set can sign for.
CLASS_PLACES = 16
#: Bits of a mark besides its class.  Few enough to be stored in six bytes; strangers would have to agree by chance more than once.
MARK_BITS = 44
#: Places of the filter that marks documents with possible partners: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26


def shingle_set(text: bytes, hashes: WordHashes, length: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``length`` words; fewer words are one shingle, none are none."""
    words = hashes.array(text.lower().split())
    if len(words) >= length:
        return np.unique(shingle_hashes(words, length))
    return np.array([np.sum(words * MIX[: len(words)]) + np.uint64(len(words))], np.uint64) if len(words) else words


@lru_cache(maxsize=None)
def size_class(size: int) -> tuple[int, int, int]:
    """The number of the class that ``size`` is in, its first size and that of the next class; classes grow by half."""
    number, low = 0, 1
    while (high := max(low + 1, low * 3 // 2)) <= size:
        number, low = number + 1, high
    return number, low, high


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Marks of a set, and for each size class how many of them it shares with any similar set at least.

    Sets of s and t shingles with a similarity of ``percent`` or more differ in at most
    (s+t)(100-percent)/(100+percent) of them.  Dealt into more parts than that, all parts without a
    differing shingle are the same in both.  A set signs its parts for its own size class and for each
    larger one that a similar set could be in.  A part without shingles would make strangers meet, so
    such parts sign only if there are so many that the others needn't agree.

    The lowest bits of a mark are the place of its class in the second result.
    """
    size, found, needed = len(shingles), [], [0] * CLASS_PLACES
    number, low, high = size_class(size)
    while True:
        largest = min(high - 1, 100 * size // percent)
        differing = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if differing:  # otherwise only equal sets are that similar
            parts = differing + 1 + SPARE_PARTS + differing * (100 - percent) ** 3 // 40000
            part = ((shingles >> np.uint64(17)) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, (shingles ^ (shingles >> np.uint64(31))) * MIX[1])
            marks = (sums ^ (sums >> np.uint64(29))) * MIX[0] + (np.arange(parts, dtype=np.uint64) + np.uint64(low << 32)) * MIX[2]
            filled = np.bincount(part, minlength=parts) > 0
            agreeing = parts - (size + largest) * (100 - percent) // (100 + percent) - int((~filled).sum())
            marks = marks[filled] if agreeing > 0 else marks
            place = number % CLASS_PLACES
            found.append((marks >> np.uint64(64 - MARK_BITS)) * np.uint64(CLASS_PLACES) + np.uint64(place))
            needed[place] = max(agreeing, 1)
        if 100 * size < percent * high:
            return np.concatenate(found) if found else np.zeros(0, np.uint64), needed
        number, low, high = size_class(high)


SIGNED = "doc_id bigint, n_shingles bigint, digest binary, needed array<int>, signatures array<bigint>"


def set_digest(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sign_sets(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """``doc_id, n_shingles, digest, needed, signatures`` of every text; the digest of an empty set is null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sizes, digests, needed, signed = [], [], [], []
                for text in raw_texts(part["text"]):
                    shingles = shingle_set(text, hashes, length)
                    marks, least = signatures(shingles, percent) if len(shingles) else (shingles, [])
                    sizes.append(len(shingles))
                    digests.append(set_digest(shingles))
                    needed.append(least)
                    signed.append(marks.astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(needed, pa.list_(pa.int32())), pa.array(signed, pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "digest", "needed", "signatures"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


class Group:
    """The members of a group, the union of their shingles, and what is connected so far."""

    def __init__(self, members: list[dict], percent: int):
        self.percent = percent
        self.ids = [m["id"] for m in members]
        self.places = {i: place for place, i in enumerate(self.ids)}
        self.copies = np.array([m["copies"] for m in members])
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.starts = np.unique(every[order], return_index=True)
        self.starts = np.append(self.starts, len(every))
        self.roots = list(range(len(sets)))
        self.links = np.zeros(len(sets), np.int64)

    def root(self, place: int) -> int:
        while self.roots[place] != place:
            self.roots[place] = self.roots[self.roots[place]]
            place = self.roots[place]
        return place

    def link(self, query: dict) -> tuple[int, list[int]]:
        """How many documents outside the query's own set it links to, and ids that it newly connects."""
        shingles = np.frombuffer(query["shingles"], np.uint64)
        at = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        at = at[self.union[at] == shingles]
        if 100 * len(at) < self.percent * len(shingles):
            return 0, []  # the whole group has too few of the query's shingles
        first, count = self.starts[at], self.starts[at + 1] - self.starts[at]
        entries = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        shared = np.bincount(self.owners[entries], minlength=len(self.ids))
        similar = 100 * shared >= self.percent * (len(shingles) + self.sizes - shared)
        own = self.places.get(query["id"])
        if own is not None:
            similar[own:] = False  # each pair of members once
        linked = np.flatnonzero(similar)
        self.links[linked] += query["copies"]
        roots = {self.root(m) for m in linked.tolist()}
        total = int(self.copies[linked].sum())
        if own is not None:
            self.links[own] += total
            total, mine = 0, self.root(own)
            roots.discard(mine)
        else:
            mine = min(roots, default=0)
        for r in roots:
            self.roots[r] = mine
        return total, [self.ids[r] for r in roots]


def link_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links from rows of ``group, slice, is_query, asks, id, copies, shingles``.

    Members that ask are queries to their own group as well.  Returns ``id, other, links``: new
    connections with ``other``, or numbers of linked documents without.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, group, found = None, [], None, []

        def ask(query: dict) -> None:
            links, others = group.link(query)
            found.extend([(query["id"], None, links)] if links else [])
            found.extend((query["id"], other, 0) for other in others)

        def open_group() -> None:
            nonlocal group
            group = Group(members, percent)
            for member in members:
                if member["asks"]:
                    ask(member)

        def close_group() -> None:
            if members and not group:
                open_group()
            if group:
                found.extend((i, None, int(n)) for i, n in zip(group.ids, group.links) if n)

        def result() -> pa.RecordBatch:
            ids, others, links = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, others, links)], ["id", "other", "links"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                for row in batch.slice(start, 500).to_pylist():
                    if (row["group"], row["slice"]) != key:
                        close_group()
                        key, members, group = (row["group"], row["slice"]), [], None
                    if not row["is_query"]:
                        members.append(row)
                        continue
                    if not group:
                        open_group()
                    ask(row)
            yield result()
            found = []
        close_group()
        yield result()

    # Members must stand in the same order in every slice: of two that ask in different ones, the later counts the link.
    ordered = rows.repartition("group", "slice").sortWithinPartitions("group", "slice", "is_query", "id")
    return ordered.mapInArrow(join, "id bigint, other bigint, links bigint")


def connected_sets(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``id, other``, for every id that is not itself the smallest.

    Alternates two steps that hang neighbours onto the smallest one until nothing changes; long chains
    shrink by a constant factor each time.
    """
    links = edges.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        links = cut_lineage(near.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct())


def marked_places(docs: DataFrame) -> np.ndarray:
    """Bits at the hashed places of all ``doc_id``; others may share a place, but no id is missing."""
    place = docs.select(filter_place("doc_id").alias("place"))
    rows = (
        place.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    marks = np.zeros((FILTER_BITS // 32768 + 2, 4096), np.uint8)
    for row in rows:
        marks[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


def filter_place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def join_similar(docs: DataFrame, percent: int = 90, length: int = 3) -> DataFrame:
    """One row per row of ``doc_id, text``: ``n_shingles, component_id, n_links``.

    Two documents are linked if their shingles of ``length`` words have a similarity of ``percent`` or more.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included, and
    ``n_links`` the number of documents linked to it.  Null and empty texts link to nothing.  Each row is
    a document of its own, also if its ``doc_id`` is null or repeated; a null is never the smallest id.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "similar-documents")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Rows are numbered when stored, so the numbers stay the same for all that follows.
    signed = stored(sign_sets(docs, percent, length).withColumn("row", F.monotonically_increasing_id()), "signed")
    sets = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("id"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")), "sets")

    # Marks that at least two different sets have, of sets that have enough of them.
    marks = signed.join(sets.select(F.col("id").alias("row")), "row", "left_semi").select(F.col("row").alias("id"), F.explode("signatures").alias("mark"))
    place = F.pmod("mark", F.lit(CLASS_PLACES)).cast("int").alias("place")
    common = stored(marks.selectExpr("*", "count(*) over (partition by mark) as sharing").where("sharing > 1").select("*", place), "common")
    needed = signed.select(F.col("row").alias("id"), F.posexplode("needed").alias("place", "needed")).where("needed > 0")
    enough = common.groupBy("id", "place").count().join(needed, ["id", "place"]).where("count >= needed").select("id", "place", "needed")
    shared = stored(common.join(enough, ["id", "place"]), "shared")

    # A set joins the group of its most widely shared mark; large groups are split.
    chosen = shared.groupBy("id").agg(F.max_by("mark", F.struct("sharing", "mark")).alias("mark")).join(sets, "id")
    parts = chosen.groupBy("mark").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    group = F.xxhash64("mark", F.pmod(F.xxhash64("id"), "parts"))
    placed = stored(chosen.join(parts, "mark").select("id", "doc_id", "digest", "copies", group.alias("group")), "placed")

    # Queries: besides its own group, a set meets later groups that have enough of its marks.
    seen = shared.join(placed.select("id", "group"), "id")
    holders = seen.select("mark", F.col("group").alias("holder")).distinct()
    met = seen.join(holders, "mark").where("group < holder").groupBy("id", "holder", "place").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    queries = stored(met.where("n >= needed").select("id", F.col("holder").alias("group")).distinct(), "queries")

    # Shingles of the sets found so far.  The filter spares shuffling the text of all other documents.
    marks = spark.sparkContext.broadcast(marked_places(placed))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            # A bitmap has 32768 bits in 4096 bytes; the lowest bit of a byte comes first.
            bucket, bit = batch["bucket"].to_numpy(), batch["bit"].to_numpy()
            marked = marks.value[bucket * 4096 + bit // 8] >> (bit % 8) & 1 > 0
            chosen = batch.filter(pa.array(marked))
            for start in range(0, len(chosen), 500):
                found = [shingle_set(t, hashes, length) for t in raw_texts(chosen.slice(start, 500)["text"])]
                digests, shingles = pa.array(map(set_digest, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())
                yield pa.RecordBatch.from_arrays([digests, shingles], ["digest", "shingles"])

    place = filter_place("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").select(
        "text", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    shingles = texts.mapInArrow(shingled, "digest binary, shingles binary").groupBy("digest").agg(F.first("shingles").alias("shingles"))

    asking = placed.select("group", F.lit(1).alias("member")).unionAll(queries.select("group", F.lit(0)))
    slices = asking.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / GROUP_QUERIES), F.ceil(F.count("*") * F.sum("member") / GROUP_PAIRS)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), "slices").cast("int")
    members = placed.join(slices, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(False).alias("is_query"), own.alias("own"), "id"
    ).select("group", "slice", "is_query", F.expr("slice = own").alias("asks"), "id")
    asked = queries.join(slices, "group").select("group", own.alias("slice"), F.lit(True).alias("is_query"), F.lit(True).alias("asks"), "id")
    rows = members.unionByName(asked).join(placed.select("id", "copies", "digest"), "id").join(shingles, "digest").drop("digest")
    found = stored(link_groups(rows, percent), "found")

    # Components are known by their first row; what is asked for is their smallest doc_id.
    components = stored(connected_sets(found.where("other is not null")), "components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = sets.join(components, "id", "left").join(links, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled = labelled.join(names, "component").select("digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link every document of the corpus to its near copies."""
    return join_similar(read_corpus(spark, tables_dir, "documents"))
