"""Data-quality reports over the credits feed: repeats, versions, unreadable cells, bad ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.operators.nested import read_json
from nestflow.sources.tables import read_credits

ROW_COLUMNS = ["movie_id", "cast", "crew", "src_file", "dumped_at", "landed_at"]


def _digest(col: str) -> Column:
    # 256-bit digest of a text cell: equal digests stand for equal text, and the
    # shuffle carries 32 bytes instead of a cell of up to tens of kilobytes.
    return F.sha2(F.col(col), 256)


def repeated_credit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once with identical content in all six columns."""
    credits = read_credits(spark, tables_dir)
    keyed = credits.select(
        "movie_id", "src_file", "dumped_at", "landed_at",
        _digest("cast").alias("cast_digest"), _digest("crew").alias("crew_digest"),
    )
    return (
        keyed.groupBy(*keyed.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("movie_id", "src_file", "dumped_at", "landed_at", "copies")
    )


def latest_records(credits: DataFrame) -> DataFrame:
    """The latest version of each movie: greatest dumped_at, then landed_at, cast, crew.

    Struct ordering compares field by field with null lowest.  Partial
    aggregation keeps one candidate per movie in each task before the shuffle.
    """
    order = F.struct("dumped_at", "landed_at", "cast", "crew", "src_file")
    return (
        credits.groupBy("movie_id")
        .agg(F.max(order).alias("v"))
        .select("movie_id", "v.cast", "v.crew", "v.src_file", "v.dumped_at", "v.landed_at")
    )


def latest_movie_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the latest delivered version of each movie, all columns copied."""
    return latest_records(read_credits(spark, tables_dir)).select(*ROW_COLUMNS)


def readability(credits: DataFrame, keep=("movie_id", "src_file", "landed_at")) -> DataFrame:
    """``keep`` plus ``cast_ok`` and ``crew_ok``: whether each cell can be read (null cannot)."""
    parsed = C.parsed_credits(credits, keep=keep)
    return parsed.select(
        *keep,
        F.col("cast_people").isNotNull().alias("cast_ok"),
        F.col("crew_people").isNotNull().alias("crew_ok"),
    )


def quarantine_unreadable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the index build drops because cast or crew cannot be read."""
    keep = ("movie_id", "src_file", "landed_at")
    parsed = C.parsed_credits(read_credits(spark, tables_dir), keep=keep)
    cast_ok, crew_ok = F.col("cast_people").isNotNull(), F.col("crew_people").isNotNull()
    return C.keep_where(parsed, ~(cast_ok & crew_ok), [*keep, cast_ok.alias("cast_ok"), crew_ok.alias("crew_ok")])


def credit_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: rows, movies, dropped rows and defective person records."""
    parsed = C.parsed_credits(read_credits(spark, tables_dir), keep=("src_file", "movie_id"))
    ok = F.col("cast_people").isNotNull() & F.col("crew_people").isNotNull()
    dicts = F.filter(F.concat("cast_people", "crew_people"), lambda d: d.isNotNull())

    def count_where(pred) -> Column:
        return F.when(ok, F.size(F.filter(dicts, pred))).otherwise(F.lit(0))

    per_row = parsed.select(
        "src_file",
        "movie_id",
        (~ok).cast("long").alias("dropped"),
        F.when(ok, F.size(dicts)).otherwise(F.lit(0)).alias("credits"),
        count_where(lambda d: d["id"].isNull()).alias("null_ids"),
        count_where(lambda d: d["name"].isNull()).alias("no_names"),
    )
    return per_row.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("movie_id").alias("movies"),
        F.sum("dropped").cast("long").alias("dropped"),
        F.sum("credits").cast("long").alias("credits"),
        F.sum("null_ids").cast("long").alias("null_ids"),
        F.sum("no_names").cast("long").alias("no_names"),
    )


def late_credit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed more than 24 hours after the source exported them."""
    c = read_credits(spark, tables_dir)
    lag_us = F.unix_micros("landed_at") - F.unix_micros("dumped_at")
    return c.where(lag_us > F.lit(24 * 3600 * 1_000_000)).select(
        "movie_id", "src_file", "dumped_at", "landed_at", (lag_us / F.lit(3600 * 1e6)).alias("lag_hours")
    )


def invalid_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person credits whose id is missing, not an integer, or beyond 32 bits.

    Only cells with such an id are read again, with the id as text, which gives
    the id as written.
    """
    src = C.spread_for_parse(read_credits(spark, tables_dir).select("movie_id", "cast", "crew"))
    as_text = "array<struct<id:string,name:string>>"

    def no_id(person: Column) -> Column:
        return person.isNotNull() & person["id"].isNull()

    def side(name: str) -> Column:
        def bad_credits(typed: Column) -> Column:
            raw = read_json(C.repaired(F.col(name)), as_text)
            bad = F.filter(F.arrays_zip(typed.alias("t"), raw.alias("r")), lambda p: no_id(p["t"]))
            found = F.transform(
                bad, lambda p: F.struct(F.lit(name).alias("side"), p["r"]["id"].alias("raw_id"), p["t"]["name"].alias("person_name"))
            )
            return F.when(F.exists(typed, no_id), found)

        # As the element of a list, the typed reading is computed once for both uses.
        return F.get(F.transform(F.array(C.read_people(F.col(name))), bad_credits), F.lit(0))

    both = F.concat(F.coalesce(side("cast"), F.array()), F.coalesce(side("crew"), F.array()))
    return src.select("movie_id", F.explode(both).alias("b")).select(
        "movie_id", "b.side", "b.raw_id", "b.person_name"
    )


def credit_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit ids seen with two or more distinct (movie, person) pairs."""
    parsed = C.parsed_credits(read_credits(spark, tables_dir), extra=["credit_id"])
    credits = C.side_credits(parsed, fields=("id", "credit_id")).where(F.col("credit_id").isNotNull())
    pairs = credits.select("credit_id", "movie_id", "id").distinct()
    return (
        pairs.groupBy("credit_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.countDistinct("movie_id").alias("movies"),
            F.countDistinct("id").alias("people"),
        )
        .where(F.col("pairs") >= 2)
        .select("credit_id", "movies", "people")
    )


def person_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids credited under two or more spellings, with the movie count of each spelling."""
    edges = C.credit_edges(read_credits(spark, tables_dir))
    named = edges.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull())
    counts = C.movie_counts(named, "person_id", "person_name")
    per_id = counts.groupBy("person_id").agg(F.collect_list(F.struct("person_name", "movies")).alias("s"))
    return (
        per_id.where(F.size("s") >= 2)
        .select("person_id", F.explode("s").alias("x"))
        .select("person_id", "x.person_name", "x.movies")
    )


def namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by two or more person ids."""
    idx = C.name_index(C.filmography(C.credit_edges(read_credits(spark, tables_dir))))
    return idx.where(F.size("person_ids") >= 2).select(
        "person_name", "person_ids", F.size("person_ids").cast("long").alias("ids")
    )


# Cross-check SQL (DuckDB, over a view named credits) for the row-level reports.
REPEATED_ROWS_SQL = """
SELECT movie_id, src_file, dumped_at, landed_at, count(*) AS copies
FROM credits
GROUP BY movie_id, "cast", crew, src_file, dumped_at, landed_at
HAVING count(*) >= 2
"""

LATEST_RECORDS_SQL = """
SELECT movie_id, "cast", crew, src_file, dumped_at, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY movie_id
    ORDER BY dumped_at DESC, landed_at DESC, "cast" DESC NULLS LAST, crew DESC NULLS LAST, src_file DESC
  ) AS rn
  FROM credits
)
WHERE rn = 1
"""

LATE_ROWS_SQL = """
SELECT movie_id, src_file, dumped_at, landed_at,
       (epoch_us(landed_at) - epoch_us(dumped_at)) / 3600000000.0 AS lag_hours
FROM credits
WHERE epoch_us(landed_at) - epoch_us(dumped_at) > CAST(86400000000 AS BIGINT)
"""


def movie_credit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, every delivered version in order: copies, readability and credit counts.

    A version is a distinct (movie_id, dumped_at).  ``version_no`` numbers them
    from 1 by export time; ``copies`` counts the rows delivering it; ``readable``
    tells whether some copy has both cells readable; ``cast_credits`` and
    ``crew_credits`` are the most credit dicts any readable copy holds (null if
    none is readable).  The window runs per movie, whose versions are few.
    """
    parsed = C.parsed_credits(read_credits(spark, tables_dir), keep=("movie_id", "dumped_at"))
    ok = F.col("cast_people").isNotNull() & F.col("crew_people").isNotNull()

    def credits(col: str) -> Column:
        return F.when(ok, F.size(F.filter(col, lambda d: d.isNotNull())))

    per_row = parsed.select("movie_id", "dumped_at", ok.alias("ok"), credits("cast_people").alias("cast_n"),
                            credits("crew_people").alias("crew_n"))
    versions = per_row.groupBy("movie_id", "dumped_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("ok").alias("readable"),
        F.max("cast_n").cast("long").alias("cast_credits"),
        F.max("crew_n").cast("long").alias("crew_credits"),
    )
    order = F.row_number().over(Window.partitionBy("movie_id").orderBy("dumped_at"))
    return versions.select(
        "movie_id", order.cast("int").alias("version_no"), F.col("dumped_at").alias("version_at"),
        "copies", "readable", "cast_credits", "crew_credits",
    )
