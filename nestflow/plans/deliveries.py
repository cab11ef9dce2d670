"""Loading raw deliveries: validate files, keep one current version per movie, refresh the index.

Tables written here are versioned folders (see ``nestflow.versioned``), so a
job stopped mid-write leaves the previous version current.  Tables that are kept
up to date get only their changes appended (see ``nestflow.appended``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.appended import append_changes, read_appended, read_changes, read_merged
from nestflow.operators import credits as C
from nestflow.plans.files import record_facts
from nestflow.session import cut_lineage, scratch_path
from nestflow.versioned import complete_versions, write_version
from nestflow.sources.csv_text import CREDIT_COLUMNS, file_layouts, has_columns, records_from_layouts
from nestflow.sources.tables import read_credit_files, read_credits

VERSION_COLUMNS = ["movie_id", "cast", "crew", "version_at"]
#: Ids of movies delivered more than once that are sent to every task; if there are more, all texts are shuffled instead.
SENT_IDS = 1_000_000


def ingest_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw files and load their records.

    Writes ``records`` (accepted records), ``quarantine`` (``path``, ``reason``:
    a header without cast, crew or id, or an incomplete final record) and
    ``file_counts`` (complete records per file) under ``out_dir``, each as its
    table's next version, so a job run again replaces what an earlier run left.
    Each file's separator is whichever of comma or semicolon comes first in its
    header.
    """
    laid = file_layouts(files)
    records = write_version(records_from_layouts(laid, CREDIT_COLUMNS), f"{out_dir}/records")
    header_ok = has_columns(F.col("header"), CREDIT_COLUMNS).alias("header_ok")
    facts = cut_lineage(laid.select("path", header_ok, *record_facts()))
    bad_header = facts.where(~F.col("header_ok")).select("path", F.lit("header lacks cast, crew or id").alias("reason"))
    cut = facts.where(F.col("cut_off")).select("path", F.lit("incomplete final record").alias("reason"))
    write_version(bad_header.unionByName(cut), f"{out_dir}/quarantine")
    write_version(facts.select("path", "records"), f"{out_dir}/file_counts")
    return files.sparkSession.read.parquet(records)


def ingest_credit_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, validate and load the raw credit files; returns the accepted records."""
    out = out_dir or scratch_path(spark, "ingest")
    return ingest_files(read_credit_files(spark, tables_dir), out).select(
        "path", "record_no", "movie_id", "cast", "crew"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per movie: the version with the latest time, ties to the greater cast, then crew.

    Most movies have one version, which stays where it is; only the texts of the others are shuffled.
    """
    order = F.struct("version_at", "cast", "crew")

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("movie_id").agg(F.max(order).alias("v")).select("movie_id", "v.cast", "v.crew", "v.version_at")

    repeated = cut_lineage(versions.groupBy(F.col("movie_id").alias("repeated_id")).count().where("count > 1").select("repeated_id"))
    if repeated.count() > SENT_IDS:
        return latest(versions)
    same = F.col("movie_id").eqNullSafe(F.col("repeated_id"))
    single = versions.join(F.broadcast(repeated), same, "left_anti").select(*VERSION_COLUMNS)
    return single.unionByName(latest(versions.join(F.broadcast(repeated), same, "left_semi")))


def upsert_versions(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Apply a delivery ``(movie_id, cast, crew, version_at)`` to the current-version table.

    Later versions replace earlier ones; applying the same delivery again changes nothing.  Only the
    movies whose current version changes are written (see ``nestflow.appended``).  Stored texts are read
    only where the times of both versions are equal.
    """
    new = latest_versions(delivery.select(*VERSION_COLUMNS))
    if complete_versions(spark, store):
        stored = read_merged(spark, store, "movie_id").select(*VERSION_COLUMNS)
        times = stored.select("movie_id", F.struct("version_at").alias("known"))
        timed = cut_lineage(new.join(times, "movie_id", "left"))
        own = F.struct("version_at")
        new = timed.where(F.col("known").isNull() | (own > F.col("known"))).select(*VERSION_COLUMNS)
        tied = timed.where(own == F.col("known")).select(*VERSION_COLUMNS)
        if not tied.isEmpty():
            known = stored.join(tied.select("movie_id"), "movie_id", "left_semi")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in VERSION_COLUMNS]
            new = new.unionByName(latest_versions(known.unionByName(tied)).alias("new").join(known.alias("old"), same, "left_anti"))
    append_changes(new, store, "movie_id")
    return read_merged(spark, store, "movie_id").select(*VERSION_COLUMNS)


def credits_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_credits(spark, tables_dir).select(
        "movie_id", "cast", "crew", F.col("dumped_at").alias("version_at")
    )


def files_delivery(spark: SparkSession, records: DataFrame, tables_dir: str) -> DataFrame:
    times = read_credit_files(spark, tables_dir).select("path", F.col("modified_at").alias("version_at"))
    return records.join(times, "path").select(*VERSION_COLUMNS)


def merge_credit_deliveries(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the credits table and then the loaded raw files into one current version per movie."""
    store = store or scratch_path(spark, "current-versions")
    upsert_versions(spark, store, credits_delivery(spark, tables_dir))
    records = ingest_credit_files(spark, tables_dir, f"{store}-ingest")
    return upsert_versions(spark, store, files_delivery(spark, records, tables_dir))


def _movie_links(versions: DataFrame) -> DataFrame:
    edges = C.credit_edges(versions.select("movie_id", "cast", "crew"))
    return edges.where(F.col("person_id").isNotNull()).select("movie_id", "person_id").distinct()


def refresh_index(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Apply a delivery and bring the stored person-to-movies index up to date.

    A delivery writes the movies whose current version it changes to ``<store>/versions``, their people to
    ``<store>/links``, and the new index rows of everyone who is or was among these people to
    ``<store>/person_movies``.  Everything else stays as written before, so the index always equals a rebuild
    from the current versions, at the cost of the delivery.

    Links and index carry the number of the version table they include.  What a stopped run had not written
    is caught up by the next.
    """
    versions, links, index = f"{store}/versions", f"{store}/links", f"{store}/person_movies"
    upsert_versions(spark, versions, delivery)
    number = complete_versions(spark, versions)[-1]

    def included(target: str) -> int:
        return max(complete_versions(spark, target), default=0)

    def changed_movies(source: str, target: str) -> DataFrame:
        return cut_lineage(read_appended(spark, source, after=included(target)).select("movie_id").distinct())

    movies = changed_movies(versions, links)
    changed = read_changes(spark, versions, "movie_id", after=included(links))
    append_changes(cut_lineage(_movie_links(changed)), links, "movie_id", changed=movies, number=number)
    ever = read_appended(spark, links).join(changed_movies(links, index), "movie_id", "left_semi")
    people = cut_lineage(ever.where("person_id is not null").select("person_id").distinct())
    rows = C.person_movies_from_edges(read_merged(spark, links, "movie_id").join(people, "person_id", "left_semi"))
    append_changes(cut_lineage(rows), index, "person_id", changed=people, number=number)
    return read_merged(spark, index, "person_id").select("person_id", "movie_ids")


def refresh_person_indexes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Person-to-movies kept current while the credits table and then the raw files are delivered."""
    store = store or scratch_path(spark, "refresh")
    refresh_index(spark, store, credits_delivery(spark, tables_dir))
    records = ingest_credit_files(spark, tables_dir, f"{store}/ingest")
    return refresh_index(spark, store, files_delivery(spark, records, tables_dir))
