"""The credits model: raw movie records -> person-movie edges -> person indexes.

The stages mirror what a lookup service needs at start-up:

* ``credit_edges``: one row per record and distinct person (id, name) in the
  union of its cast and crew.  A narrow projection plus one generator; no shuffle.
* ``filmography``: edges grouped by (id, name) with the sorted set of movies.
* ``person_names``, ``name_index``, ``person_movies``: three key-unique index
  tables derived from the filmography (one shuffle each, on its own key).
* ``lookup_people``: a batch of names answered by joining the indexes.

Indexes stay tables (one row per key) rather than maps collected to one place,
so each is partitioned across the cluster and can be written, joined or cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.text import clean_literal, drop_unusable_numbers, escape_tabs, regular_literal, translate_long_escapes
from nestflow.operators.aggregates import sorted_set
from nestflow.operators.nested import read_json

PARSE_PARTS = "spark.nestflow.parseParts"

# Numbers among the fields of a credit dict; every other field is text.
NUMBER_FIELDS = {"id", "gender", "cast_id", "order"}


def repaired(col: Column) -> Column:
    """A raw cast or crew cell as text that Spark's JSON reader accepts."""
    return clean_literal(escape_tabs(translate_long_escapes(col)))


def read_people(col: Column, extra: Sequence[str] = ()) -> Column:
    """Parse one raw cast or crew cell into an array of structs: ``id``, ``name`` and the ``extra`` fields.

    The cell is repaired (tabs, escapes, apostrophes, ``None``) and parsed in the
    JVM.  A number that is quoted, fractional or beyond 32 bits becomes null, and
    so does a name or other text field that holds no text, while the rest of the
    record survives.  Null, junk, truncated text, text after the list and ``True``
    or ``False`` literals make the whole cell null: that is what "unreadable" means.
    Regular cells, which are most, need none of these checks and are read directly, as are those that are
    regular but for such numbers.
    """
    fields = list(dict.fromkeys(["id", "name", *extra]))
    # Spark would turn a number into text for a string field; a variant keeps the difference.
    schema = ",".join(f"`{f}`:{'int' if f in NUMBER_FIELDS else 'variant'}" for f in fields)
    people = read_json(repaired(col), f"array<struct<{schema}>>")

    def field(person: Column, name: str) -> Column:
        value = person[name]
        if name not in NUMBER_FIELDS:
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return value.alias(name)

    checked = F.transform(people, lambda p: F.when(p.isNotNull(), F.struct(*[field(p, f) for f in fields])))
    plain = ",".join(f"`{f}`:{'int' if f in NUMBER_FIELDS else 'string'}" for f in fields)
    direct = [F.from_json(regular_literal(c), f"array<struct<{plain}>>") for c in (col, drop_unusable_numbers(col))]
    return F.coalesce(*direct, checked)


def spread_for_parse(df: DataFrame) -> DataFrame:
    """Deal rows to as many tasks as the session setting ``spark.nestflow.parseParts`` says; unset, leave them as read.

    Set it where a scan has fewer splits than the cluster has cores, such as one big row group or a handful
    of files: parsing the text takes longer than shuffling it.
    """
    parts = df.sparkSession.conf.get(PARSE_PARTS, None)
    return df.repartition(int(parts)) if parts else df


def parsed_credits(
    credits: DataFrame,
    extra: Sequence[str] = (),
    keep: Sequence[str] = ("movie_id",),
    spread: bool = True,
) -> DataFrame:
    """Project ``keep`` plus ``cast_people`` and ``crew_people`` parsed from the raw cells."""
    src = credits.select(*dict.fromkeys([*keep, "cast", "crew"]))
    if spread:
        src = spread_for_parse(src)
    return src.select(
        *keep,
        read_people(F.col("cast"), extra).alias("cast_people"),
        read_people(F.col("crew"), extra).alias("crew_people"),
    )


def keep_where(df: DataFrame, predicate: Column, columns: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``predicate`` holds, projected to ``columns``.

    Written as a generator that emits zero or one row per input row.  A plain
    filter on columns computed by an expensive expression (such as the cell
    parse) would be pushed below that projection, and the optimizer would then
    evaluate the expression once for the filter and again for the output.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    one = F.when(predicate, F.array(F.struct(*cols)))
    return df.select(F.explode(one).alias("__kept")).select("__kept.*")


def record_people(credits: DataFrame, keep: Sequence[str] = ("movie_id",)) -> DataFrame:
    """``keep`` and ``person_ids`` of each record: the distinct non-null ids in its cast and crew.

    A record with an unreadable cell has null instead of a list.
    """
    ids = F.transform(F.concat("cast_people", "crew_people"), lambda p: p["id"])
    return parsed_credits(credits, keep=keep).select(*keep, F.array_compact(F.array_distinct(ids)).alias("person_ids"))


def edges_from_parsed(parsed: DataFrame, keep: Sequence[str] = ("movie_id",), lenient: bool = False) -> DataFrame:
    """Person-movie edges from ``parsed_credits`` output (see ``credit_edges``)."""
    sides = [F.col("cast_people"), F.col("crew_people")]
    if lenient:
        sides = [F.coalesce(c, F.array()) for c in sides]
    pairs = F.transform(F.concat(*sides), lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name")))
    return (
        parsed.select(*keep, F.posexplode_outer(F.array_distinct(pairs)).alias("pos", "p"))
        .where(F.col("pos").isNotNull())
        .select(*keep, F.col("p.id").alias("person_id"), F.col("p.name").alias("person_name"))
    )


def credit_edges(
    credits: DataFrame, keep: Sequence[str] = ("movie_id",), lenient: bool = False
) -> DataFrame:
    """Flatten raw credits into ``(movie_id, person_id, person_name)`` edges.

    One row per input row and distinct (id, name) in the union of its cast and
    crew, so a person with several jobs, or in both lists, appears once per row.
    By default a row yields edges only when both cells are readable; with
    ``lenient=True`` an unreadable cell counts as an empty list.  Repeated input
    rows repeat their edges.  ``keep`` names further input columns to carry.
    """
    return edges_from_parsed(parsed_credits(credits, keep=keep), keep=keep, lenient=lenient)


def filmography(edges: DataFrame) -> DataFrame:
    """One row per (person_id, person_name) with its movie ids sorted as text.

    Null ids and null names are values like any other.  Repeated rows and
    re-deliveries collapse into the set.
    """
    return edges.groupBy("person_id", "person_name").agg(sorted_set("movie_id").alias("movie_ids"))


def person_names(film: DataFrame) -> DataFrame:
    """One spelling per non-null id: the one with most movies, ties to the greatest name."""
    rank = F.struct(F.size("movie_ids"), F.col("person_name"))
    return (
        film.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max_by("person_name", rank).alias("person_name"))
    )


def movie_counts(edges: DataFrame, *keys: str) -> DataFrame:
    """``keys`` with the number of their distinct ``movies``, counted without gathering the movies of a key."""
    return edges.select(*keys, "movie_id").distinct().groupBy(*keys).agg(F.count("movie_id").alias("movies"))


def person_names_from_edges(edges: DataFrame) -> DataFrame:
    """``person_names`` straight from edges, when no filmography is needed."""
    counts = movie_counts(edges.where(F.col("person_id").isNotNull()), "person_id", "person_name")
    return counts.groupBy("person_id").agg(F.max_by("person_name", F.struct("movies", "person_name")).alias("person_name"))


def name_index(film: DataFrame) -> DataFrame:
    """Each exact spelling with every id credited under it, ids ascending; ``film`` may be a filmography or plain edges."""
    return (
        film.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull())
        .groupBy("person_name")
        .agg(sorted_set("person_id").alias("person_ids"))
    )


def person_movies(film: DataFrame) -> DataFrame:
    """Each non-null id with its movies across all spellings, sorted as text."""
    return (
        film.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("movie_ids")))).alias("movie_ids"))
    )


def person_movies_from_edges(edges: DataFrame) -> DataFrame:
    """``person_movies`` straight from edges, when no filmography is needed."""
    return (
        edges.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(sorted_set("movie_id").alias("movie_ids"))
    )


def person_profiles(film: DataFrame) -> DataFrame:
    """One row per non-null id: chosen spelling, all spellings and all movies.

    ``person_name`` follows ``person_names``, ``names`` holds the distinct
    non-null spellings sorted by code points and ``movie_ids`` follows
    ``person_movies``.  All three indexes can be read off this one aggregation,
    so a job that needs several of them shuffles the filmography once.
    """
    rank = F.struct(F.size("movie_ids"), F.col("person_name"))
    return (
        film.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.max_by("person_name", rank).alias("person_name"),
            sorted_set("person_name").alias("names"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("movie_ids")))).alias("movie_ids"),
        )
    )


def name_index_from_profiles(profiles: DataFrame) -> DataFrame:
    """``name_index`` read off ``person_profiles``."""
    return invert_profiles(profiles).groupBy("person_name").agg(sorted_set("person_id").alias("person_ids"))


def invert_profiles(profiles: DataFrame) -> DataFrame:
    """``(person_name, person_id, movie_ids)`` for every spelling of every id."""
    return profiles.select(F.explode("names").alias("person_name"), "person_id", "movie_ids")


def lookup_by_profiles(names: DataFrame, profiles: DataFrame) -> DataFrame:
    """``lookup_people`` read off ``person_profiles``."""
    wanted = names.select("person_name").where(F.col("person_name").isNotNull()).distinct()
    return invert_profiles(profiles).join(wanted, "person_name").select("person_name", "person_id", "movie_ids")


def lookup_by_edges(names: DataFrame, edges: DataFrame) -> DataFrame:
    """``lookup_people`` straight from stored credit edges.

    Names are matched to ids first, without any movies; movies are then gathered for the matched ids only.
    """
    wanted = names.select("person_name").where(F.col("person_name").isNotNull()).distinct()
    spellings = edges.where("person_id is not null").select("person_name", "person_id").distinct()
    matches = spellings.join(wanted, "person_name")
    credited = edges.join(matches.select("person_id").distinct(), "person_id", "left_semi")
    movies = credited.groupBy("person_id").agg(sorted_set("movie_id").alias("movie_ids"))
    return matches.join(movies, "person_id").select("person_name", "person_id", "movie_ids")


def lookup_literal_names(profiles: DataFrame, names: Sequence[str]) -> DataFrame:
    """``lookup_people`` for a short list of literal names: a filter instead of a join.

    The filter sits right after the spellings are exploded, so no other
    spelling reaches a shuffle.  For a large or growing list, put the names in a
    table and use ``lookup_by_profiles``.
    """
    wanted = sorted({n for n in names if n is not None})
    return invert_profiles(profiles).where(F.col("person_name").isin(wanted)).select(
        "person_name", "person_id", "movie_ids"
    )


def name_matches(names: DataFrame, names_idx: DataFrame) -> DataFrame:
    """Distinct non-null names joined exactly to ``name_index``: ``(person_name, person_id)``."""
    wanted = names.select("person_name").where(F.col("person_name").isNotNull()).distinct()
    return wanted.join(names_idx, "person_name").select(
        "person_name", F.explode("person_ids").alias("person_id")
    )


def lookup_people(names: DataFrame, names_idx: DataFrame, movies: DataFrame) -> DataFrame:
    """Answer a table of names: one row per matching (person_name, person_id) with its movies.

    Matching is exact and case-sensitive; unknown names give no row.  Names are
    de-duplicated before the join, so a name asked for millions of times costs
    the same as one asked for once.
    """
    return name_matches(names, names_idx).join(movies, "person_id").select(
        "person_name", "person_id", "movie_ids"
    )


def side_credits(parsed: DataFrame, keep: Sequence[str] = ("movie_id",), fields: Sequence[str] = ("id", "name")) -> DataFrame:
    """One row per credit dict of records whose cast and crew are both readable.

    ``side`` is ``cast`` or ``crew``; ``fields`` are projected from each dict.  Among them, ``position``
    is the dict's place in its cell, from 0.
    """

    def tag(side: str, arr: str) -> Column:
        return F.transform(F.col(arr), lambda p, i: F.struct(F.lit(side).alias("side"), i.alias("position"), p.alias("d")))

    both = F.when(F.col("cast_people").isNotNull() & F.col("crew_people").isNotNull(),
                  F.concat(tag("cast", "cast_people"), tag("crew", "crew_people")))
    return parsed.select(*keep, F.explode(both).alias("c")).select(
        *keep, F.col("c.side").alias("side"), *[F.col("c.position" if f == "position" else f"c.d.{f}").alias(f) for f in fields]
    )
