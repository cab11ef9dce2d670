"""Reports on people and movies: counts, rankings, roles, versions and activity."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.operators.aggregates import sorted_set
from nestflow.plans.quality import latest_records
from nestflow.session import cut_lineage, scratch_path
from nestflow.sources.tables import read_credits, read_table
from nestflow.versioned import write_version


def _sides(spark: SparkSession, tables_dir: str, extra=(), keep=("movie_id",)) -> DataFrame:
    parsed = C.parsed_credits(read_credits(spark, tables_dir), extra=extra, keep=keep)
    return C.side_credits(parsed, keep=keep, fields=("id", "name", *extra))


def person_credit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person id: distinct movies as cast, as crew and in total."""
    credits = _sides(spark, tables_dir).where(F.col("id").isNotNull())
    per_movie = credits.groupBy(F.col("id").alias("person_id"), "movie_id").agg(
        F.max((F.col("side") == "cast").cast("int")).alias("in_cast"),
        F.max((F.col("side") == "crew").cast("int")).alias("in_crew"),
    )
    return per_movie.groupBy("person_id").agg(
        F.sum("in_cast").cast("long").alias("cast_movies"),
        F.sum("in_crew").cast("long").alias("crew_movies"),
        F.count(F.lit(1)).alias("movies"),
    )


def top_people_by_movies(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` ids credited in the most distinct movies (ties to the smaller id), ranked.

    The top-k is taken with a bounded sort (each task keeps its own best ``k``),
    so only ``k`` rows per task reach the final merge.
    """
    profiles = C.person_profiles(C.filmography(C.credit_edges(read_credits(spark, tables_dir))))
    top = (
        profiles.select("person_id", "person_name", F.size("movie_ids").cast("long").alias("movies"))
        .orderBy(F.col("movies").desc(), F.col("person_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("movies").desc(), F.col("person_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "person_id", "person_name", "movies")


def movie_credit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie's latest version: distinct cast, crew and both, and all crew credits."""
    latest = latest_records(read_credits(spark, tables_dir).select("movie_id", "cast", "crew", "src_file", "dumped_at", "landed_at"))
    parsed = C.parsed_credits(latest, spread=False)
    readable = F.col("cast_people").isNotNull() & F.col("crew_people").isNotNull()

    def ids(col: str):
        return F.array_distinct(F.filter(F.transform(col, lambda p: p["id"]), lambda i: i.isNotNull()))

    return C.keep_where(
        parsed,
        readable,
        [
            "movie_id",
            F.size(ids("cast_people")).cast("long").alias("cast_people"),
            F.size(ids("crew_people")).cast("long").alias("crew_people"),
            F.size(F.array_intersect(ids("cast_people"), ids("crew_people"))).cast("long").alias("both"),
            F.size(F.filter("crew_people", lambda p: p.isNotNull())).cast("long").alias("crew_credits"),
        ],
    )


def cast_crew_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People credited in both the cast and the crew of the same record of a movie."""
    parsed = C.parsed_credits(read_credits(spark, tables_dir))

    def ids(col: str):
        return F.transform(col, lambda p: p["id"])

    both = F.array_intersect(ids("cast_people"), ids("crew_people"))
    return (
        parsed.select("movie_id", F.explode(both).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )


def crew_jobs_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew credits and distinct people per (department, job)."""
    crew = _sides(spark, tables_dir, extra=("job", "department")).where(F.col("side") == "crew")
    return crew.groupBy("department", "job").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("id").alias("people")
    )


def role_rows(sides: DataFrame) -> DataFrame:
    """Per (person_id, movie_id): whether in the cast, the sorted crew jobs, and the spellings seen."""
    return (
        sides.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("person_id"), "movie_id")
        .agg(
            F.max(F.col("side") == "cast").alias("in_cast"),
            F.sort_array(F.collect_set(F.when(F.col("side") == "crew", F.col("job")))).alias("jobs"),
            F.collect_set("name").alias("names"),
        )
    )


def role_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and movie: whether they were in the cast and which crew jobs they held."""
    return role_rows(_sides(spark, tables_dir, extra=("job",))).select("person_id", "movie_id", "in_cast", "jobs")


def person_documents(sides: DataFrame) -> DataFrame:
    """One nested document per person: spellings and per-movie roles sorted by movie id."""
    roles = role_rows(sides)
    return roles.groupBy("person_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        F.sort_array(F.collect_list(F.struct("movie_id", "in_cast", "jobs"))).alias("movies"),
    )


DOCUMENT_SCHEMA = (
    "person_id int, names array<string>, "
    "movies array<struct<movie_id:string,in_cast:boolean,jobs:array<string>>>"
)


def export_person_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per person to a folder for a search index; return them read back.

    Without ``out_dir`` a fresh folder under the checkpoint folder is used;
    a re-run adds the next version ``v=<n>``, which replaces the earlier ones for readers.
    """
    out = out_dir or scratch_path(spark, "person-documents")
    documents = person_documents(_sides(spark, tables_dir, extra=("job",)))
    return spark.read.schema(DOCUMENT_SCHEMA).json(write_version(documents, out, file_format="json"))


def person_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person id: first and last export time of records crediting them, and movie count."""
    edges = C.credit_edges(read_credits(spark, tables_dir), keep=("movie_id", "dumped_at"))
    return (
        edges.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.min("dumped_at").alias("first_seen"),
            F.max("dumped_at").alias("last_seen"),
            F.countDistinct("movie_id").alias("movies"),
        )
    )


def movie_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For re-delivered movies: who was added and removed between consecutive versions."""
    credits = read_credits(spark, tables_dir)
    versions = credits.select("movie_id", "dumped_at").distinct()
    edges = C.credit_edges(credits, keep=("movie_id", "dumped_at"))
    sets = edges.groupBy("movie_id", "dumped_at").agg(F.collect_set("person_id").alias("ids"))
    full = versions.join(sets, ["movie_id", "dumped_at"], "left").select(
        "movie_id", "dumped_at", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    )
    w = Window.partitionBy("movie_id").orderBy("dumped_at")
    prev = F.lag("ids").over(w)
    return (
        full.select("movie_id", F.col("dumped_at").alias("version_at"), "ids", prev.alias("prev"))
        .where(F.col("prev").isNotNull())
        .select(
            "movie_id",
            "version_at",
            F.sort_array(F.array_except("ids", "prev")).alias("added"),
            F.sort_array(F.array_except("prev", "ids")).alias("removed"),
        )
    )


def role_changes(records: DataFrame) -> DataFrame:
    """Credits whose role changed between consecutive versions of a movie.

    ``records`` has ``movie_id, cast, crew, dumped_at``; each export time of a readable record is a
    version.  A role is a character in the cast or a job in the crew.  One row per movie, version, side
    and person credited on that side in this version and the one before, with different sets of roles.
    """
    parsed = C.parsed_credits(records, extra=("job", "character"), keep=("movie_id", "dumped_at"))

    def credits_of(side: str, role: str) -> Column:
        return F.transform(
            f"{side}_people", lambda p: F.struct(F.lit(side).alias("side"), p["id"].alias("person_id"), p[role].alias("role"))
        )

    # Each version also gets one row without a side, so that versions without credits count too.
    version = F.array(F.expr("named_struct('side', string(null), 'person_id', int(null), 'role', string(null))"))
    credits = F.concat(version, credits_of("cast", "character"), credits_of("crew", "job"))
    roles = cut_lineage(
        parsed.select("movie_id", "dumped_at", F.explode(credits).alias("c"))
        .where("c.side is null or c.person_id is not null")
        .groupBy("movie_id", "dumped_at", "c.side", "c.person_id")
        .agg(sorted_set("c.role").alias("roles"))
    )
    by_time = Window.partitionBy("movie_id").orderBy("dumped_at")
    versions = roles.where("side is null").select("movie_id", "dumped_at", F.lag("dumped_at").over(by_time).alias("previous"))
    held = Window.partitionBy("movie_id", "side", "person_id").orderBy("dumped_at")
    return (
        roles.where("side is not null")
        .withColumns({"held_at": F.lag("dumped_at").over(held), "old_roles": F.lag("roles").over(held)})
        .join(versions, ["movie_id", "dumped_at"])
        .where("held_at = previous and old_roles <> roles")
        .select("movie_id", F.col("dumped_at").alias("version_at"), "side", "person_id", "old_roles", F.col("roles").alias("new_roles"))
    )


def version_credit_diff_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For movies delivered or revised again, credits whose character or job changed between versions."""
    return role_changes(read_credits(spark, tables_dir).unionByName(read_table(spark, tables_dir, "credit_revisions")))


SNAPSHOT_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def index_snapshot_diff(spark: SparkSession, tables_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """People whose current movies include some that an index built at ``cutoff`` lacked.

    A (person, movie) pair is in the snapshot exactly when some row that landed
    before the cutoff gives it, so one pass over the edges with the earliest
    landing time per pair answers both indexes at once.
    """
    edges = C.credit_edges(read_credits(spark, tables_dir), keep=("movie_id", "landed_at"))
    first = (
        edges.where(F.col("person_id").isNotNull())
        .groupBy("person_id", "movie_id")
        .agg(F.min("landed_at").alias("first_landed"))
    )
    return (
        first.where(F.col("first_landed") >= F.lit(cutoff))
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("new_movies"))
    )
