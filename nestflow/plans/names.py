"""Forgiving name lookups: normal forms, word search and near-miss suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.names import name_key, name_tokens
from nestflow.operators import credits as C
from nestflow.operators.joins import join_split_hot
from nestflow.session import cut_lineage, scratch_path
from nestflow.sources.tables import read_credits, read_name_requests
from nestflow.versioned import write_version


def spelling_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(person_id, key)`` for every distinct non-null spelling of every non-null id."""
    edges = C.credit_edges(read_credits(spark, tables_dir))
    spellings = (
        edges.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull())
        .select("person_id", "person_name")
        .distinct()
    )
    return spellings.select("person_id", name_key("person_name").alias("key"))


def request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(request_id, key)`` for every request with a non-null name.

    The normal form is computed once per distinct name and joined back; a name
    asked for by a large share of requests is split off that join.
    """
    req = read_name_requests(spark, tables_dir).where(F.col("person_name").isNotNull())
    names = cut_lineage(req.select("person_name").distinct().withColumn("key", name_key("person_name")))
    asked = req.select("request_id", "person_name")
    return join_split_hot(asked, names, "person_name").select("request_id", "key")


def normalized_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests matched to person ids ignoring case, accents, spacing and encoded spaces."""
    spell = cut_lineage(spelling_keys(spark, tables_dir).where(F.col("key") != "").distinct())
    req = cut_lineage(request_keys(spark, tables_dir).where(F.col("key") != ""))
    return join_split_hot(req, spell, "key").select("request_id", "person_id").distinct()


def name_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of a normalized spelling with the sorted ids whose spellings contain it."""
    spell = spelling_keys(spark, tables_dir)
    tokens = spell.select(F.explode(name_tokens(F.col("key"))).alias("token"), "person_id").distinct()
    return tokens.groupBy("token").agg(F.sort_array(F.collect_list("person_id")).alias("person_ids"))


def _segments(keys: DataFrame) -> DataFrame:
    """Split each key of length >= 3 into three pieces: ``(key, klen, seg_no, seg)``."""
    n = F.length("key")
    third = F.floor(n / 3).cast("int")
    return (
        keys.where(n >= 3)
        .select("key", n.alias("klen"), third.alias("third"), F.explode(F.sequence(F.lit(0), F.lit(2))).alias("seg_no"))
        .select(
            "key",
            "klen",
            "seg_no",
            F.substring("key", F.col("seg_no") * F.col("third") + 1,
                        F.when(F.col("seg_no") == 2, F.col("klen") - 2 * F.col("third")).otherwise(F.col("third"))).alias("seg"),
        )
    )


def _probes(keys: DataFrame, max_edits: int) -> DataFrame:
    """For each query key, the substrings that must equal some piece of any key within ``max_edits``."""
    n = F.length("key")
    lens = keys.select("key", n.alias("qlen"), F.explode(F.sequence(n - max_edits, n + max_edits)).alias("klen"))
    lens = lens.where(F.col("klen") >= 3).withColumn("third", F.floor(F.col("klen") / 3).cast("int"))
    segs = lens.select("*", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("seg_no")).withColumn(
        "seg_len", F.when(F.col("seg_no") == 2, F.col("klen") - 2 * F.col("third")).otherwise(F.col("third"))
    )
    start = F.col("seg_no") * F.col("third")
    lo = F.greatest(start - max_edits, F.lit(0))
    hi = F.least(start + max_edits, F.col("qlen") - F.col("seg_len"))
    pos = segs.select("*", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).alias("p"))
    return pos.select(
        "key", "klen", "seg_no", F.substring("key", F.col("p") + 1, F.col("seg_len")).alias("seg")
    )


def near_keys(queries: DataFrame, targets: DataFrame, max_edits: int = 2) -> DataFrame:
    """All ``(qkey, tkey, distance)`` with edit distance at most ``max_edits`` (query keys >= 5 long).

    Exact without comparing all pairs: split each target into ``max_edits + 1``
    pieces; a target within ``max_edits`` edits of a query keeps at least one
    piece unchanged, found in the query within ``max_edits`` positions of where
    it sits in the target.  Candidates share such a piece and are verified with
    Spark's bounded Levenshtein distance.
    """
    if max_edits != 2:
        raise ValueError("pieces are laid out for at most two edits")
    q = queries.select(F.col("qkey").alias("key")).distinct()
    t = targets.select(F.col("tkey").alias("key")).distinct()
    probes = _probes(q, max_edits).withColumnRenamed("key", "qkey")
    pieces = _segments(t).withColumnRenamed("key", "tkey")
    cand = probes.join(pieces, ["klen", "seg_no", "seg"]).select("qkey", "tkey").distinct()
    dist = F.levenshtein("qkey", "tkey", max_edits)
    return cand.select("qkey", "tkey", dist.alias("distance")).where(F.col("distance") >= 0)


def fuzzy_name_lookup(spark: SparkSession, tables_dir: str, max_edits: int = 2, min_length: int = 5) -> DataFrame:
    """Close spellings (within two edits) for requests that match nobody even after normalizing."""
    spell = cut_lineage(spelling_keys(spark, tables_dir).distinct())
    req = request_keys(spark, tables_dir)
    matched = req.join(spell.where(F.col("key") != ""), "key", "left_semi")
    misses = req.join(matched.select("request_id"), "request_id", "left_anti").where(F.length("key") >= min_length)
    near = near_keys(
        misses.select(F.col("key").alias("qkey")),
        spell.select(F.col("key").alias("tkey")),
        max_edits,
    )
    hits = misses.join(near, misses["key"] == near["qkey"]).join(spell, near["tkey"] == spell["key"])
    return hits.groupBy("request_id", "person_id").agg(F.min("distance").cast("int").alias("distance"))


def suggest_people(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each beginning of a normalized spelling, the ``k`` people with most movies who have such a spelling.

    ``edges`` are distinct credit edges with an id.  A beginning that half of all names share is cut to its best
    ``k`` in every task before the shuffle, so no task receives all of its people.
    """
    # The edges are distinct already, so the movies of a spelling are counted within each task first.
    spelled = cut_lineage(edges.groupBy("person_id", "person_name").agg(F.count("movie_id").alias("movies")))
    names = spelled.groupBy("person_id").agg(F.max_by("person_name", F.struct("movies", "person_name")).alias("person_name"))
    people = names.join(C.movie_counts(edges, "person_id"), "person_id")
    spellings = spelled.where("person_name is not null")
    keys = spellings.select("person_id", name_key("person_name").alias("key")).groupBy("person_id").agg(
        F.array_remove(F.collect_set("key"), "").alias("keys")
    )
    keyed = people.join(keys, "person_id").select("*", F.posexplode("keys").alias("no", "key"))
    begun = keyed.select("*", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).withColumn("typed", F.expr("left(key, n)"))
    # A beginning shared by several spellings of one person counts with the first of them.
    repeated = F.exists(F.slice("keys", F.lit(1), F.col("no")), lambda key: key.startswith(F.col("typed")))
    found = begun.where(~F.col("typed").endswith(" ") & ~repeated).select("typed", "person_id", "person_name", "movies")
    best = Window.partitionBy("typed").orderBy(F.desc("movies"), "person_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    rows = F.array_sort(F.collect_list(F.struct("rank", "person_id", "person_name", "movies")))
    suggestions = F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in ("person_id", "person_name", "movies")]))
    return ranked.groupBy("typed").agg(suggestions.alias("suggestions"))


def name_suggestions(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The index behind a search box: for all that may have been typed so far, the ``k`` most credited people.

    It is written under ``out_dir``, or a fresh folder in the session's checkpoint folder, and sorted by ``typed``
    within its files, so that a lookup skips most of each.
    """
    edges = cut_lineage(C.credit_edges(read_credits(spark, tables_dir)).where("person_id is not null").distinct())
    index = suggest_people(edges, k).sortWithinPartitions("typed")
    return spark.read.parquet(write_version(index, f"{out_dir or scratch_path(spark, 'suggestions')}/suggestions"))
