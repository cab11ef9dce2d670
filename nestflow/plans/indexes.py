"""The start-up job and the person indexes it serves lookups from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.operators.joins import join_split_hot
from nestflow.plans.deliveries import ingest_files
from nestflow.session import cut_lineage, scratch_path
from nestflow.sources.csv_text import CREDIT_COLUMNS
from nestflow.sources.files import read_csv_folder
from nestflow.sources.tables import read_credit_files, read_credits, read_name_requests
from nestflow.versioned import latest_version, read_latest, write_version


def credit_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-movie edges of every credits row whose cast and crew are both readable."""
    return C.credit_edges(read_credits(spark, tables_dir))


def credit_edges_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges that keep the readable side of a record whose other cell is unreadable."""
    return C.credit_edges(read_credits(spark, tables_dir), lenient=True)


def filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person id and spelling with the sorted set of their movies."""
    return C.filmography(credit_edges(spark, tables_dir))


def person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person id with one chosen spelling (most movies, then greatest name)."""
    return C.person_names_from_edges(credit_edges(spark, tables_dir))


def name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact spelling with all person ids credited under it."""
    return C.name_index(credit_edges(spark, tables_dir))


def person_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person id with its movies across all spellings."""
    return C.person_movies_from_edges(credit_edges(spark, tables_dir))


def person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person id: chosen spelling, all spellings and all movies, in one aggregation."""
    return C.person_profiles(filmography(spark, tables_dir))


def lookup_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every distinct requested name with the people credited under it and their movies."""
    return C.lookup_by_edges(read_name_requests(spark, tables_dir), cut_lineage(credit_edges(spark, tables_dir)))


#: Columns of a single credit; the cells call two of them otherwise.
CREDIT_FIELDS = [
    "position", "credit_id", "id", "name", "gender", "cast_id", "character", "order", "department", "job", "profile_path",
]


def typed_credits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per single credit, with every delivered field, written as a table for analysts.

    Only records whose cast and crew are both readable count; repeated records repeat their credits.
    The table goes under ``out_dir``, or a fresh folder in the session's checkpoint folder.
    """
    kept = ("movie_id", "dumped_at")
    parsed = C.parsed_credits(read_credits(spark, tables_dir), extra=CREDIT_FIELDS[1:], keep=kept)
    credits = C.side_credits(parsed, keep=kept, fields=CREDIT_FIELDS)
    renamed = credits.withColumnsRenamed({"id": "person_id", "order": "billing"})
    return spark.read.parquet(write_version(renamed, f"{out_dir or scratch_path(spark, 'typed-credits')}/credits"))


def answer_name_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each logged request (not just each name) with matching ids and their movies.

    Answers are computed once per distinct name and joined back to the
    requests.  The answers (one row per requested name and person) are stored
    once, since both halves of the join read them.  A name asked for by a large
    share of all requests is a hot join key; it is split off and joined by
    broadcast or salting (see ``operators.joins``), so no single task receives
    its requests.
    """
    requests = read_name_requests(spark, tables_dir)
    answers = cut_lineage(C.lookup_by_edges(requests, cut_lineage(credit_edges(spark, tables_dir))))
    asked = requests.select("request_id", "person_name").where(F.col("person_name").isNotNull())
    return join_split_hot(asked, answers, "person_name").select(
        "request_id", "person_name", "person_id", "movie_ids"
    )


def write_person_indexes(edges: DataFrame, out: str) -> DataFrame:
    """Write the three lookup indexes of ``edges`` and the profiles they come from; returns the profiles.

    Each table is sorted by its key, so the statistics of its files let a lookup skip nearly all of them.
    A re-run writes the next version of each table, which replaces the earlier ones for readers.
    """
    profiles = cut_lineage(C.person_profiles(C.filmography(edges)))

    def store(table: DataFrame, name: str, key: str) -> str:
        return write_version(table.repartitionByRange(key).sortWithinPartitions(key), f"{out}/{name}")

    store(profiles.select("person_id", "person_name"), "person_names", "person_id")
    store(C.name_index_from_profiles(profiles), "name_index", "person_name")
    store(profiles.select("person_id", "movie_ids"), "person_movies", "person_id")
    return edges.sparkSession.read.parquet(store(profiles, "person_profiles", "person_id"))


def build_person_indexes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The start-up job: build the three lookup indexes from all credits and write them.

    Credits are read with an explicit schema and parsed once.  ``person_names``,
    ``name_index`` and ``person_movies`` (and the profiles) are written under
    ``out_dir``, or a fresh folder under the session's checkpoint folder.  The
    output depends only on the input, so a re-run writes the same rows.  Returns
    the profile table ``(person_id, person_name, names, movie_ids)``.
    """
    return write_person_indexes(credit_edges(spark, tables_dir), out_dir or scratch_path(spark, "person-indexes"))


def index_raw_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Load raw CSV credit files (``path, content``) and write the person indexes of their records.

    The loaded records, and the files and records that failed, are kept under ``<out_dir>/ingest``.
    """
    return write_person_indexes(C.credit_edges(ingest_files(files, f"{out_dir}/ingest")), out_dir)


def index_csv_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """From a folder of CSV credit files, of any size and with differing headers, to written person indexes."""
    return write_person_indexes(C.credit_edges(read_csv_folder(spark, folder, CREDIT_COLUMNS)), out_dir)


def index_credit_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the person indexes of the delivered raw files."""
    return index_raw_files(read_credit_files(spark, tables_dir), out_dir or scratch_path(spark, "folder-indexes"))


def lookup_from_indexes(spark: SparkSession, index_dir: str, names: DataFrame) -> DataFrame:
    """Answer a table of names against indexes written by ``build_person_indexes``."""
    return C.lookup_people(names, read_latest(spark, f"{index_dir}/name_index"), read_latest(spark, f"{index_dir}/person_movies"))


def find_in_indexes(spark: SparkSession, index_dir: str, name: str) -> DataFrame:
    """``person_id, movie_ids`` of everyone credited under exactly ``name``; no rows if nobody is.

    Both reads are filters on the sort key of their table.  Only the ids of this one name, a single
    row of the index, pass through the driver.
    """
    found = read_latest(spark, f"{index_dir}/name_index").where(F.col("person_name") == name).first()
    ids = found["person_ids"] if found else []
    return read_latest(spark, f"{index_dir}/person_movies").where(F.col("person_id").isin(ids))


def find_person(spark: SparkSession, tables_dir: str, name: str = "Tolvar Brennick", index_dir: str | None = None) -> DataFrame:
    """Write the indexes once, then answer a single name from them."""
    out = index_dir or scratch_path(spark, "person-indexes")
    if latest_version(spark, f"{out}/person_profiles") is None:
        build_person_indexes(spark, tables_dir, out)
    return find_in_indexes(spark, out, name)


def serve_name_requests(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """The serving path: build the indexes once, then answer requested names from the written tables only.

    Same rows as ``lookup_people``; the credits are not read again for the answers.
    """
    out = index_dir or scratch_path(spark, "served-indexes")
    build_person_indexes(spark, tables_dir, out)
    return lookup_from_indexes(spark, out, read_name_requests(spark, tables_dir))


def movie_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward index from each movie to the sorted ids of everyone credited in it."""
    edges = credit_edges(spark, tables_dir)
    return edges.groupBy("movie_id").agg(F.sort_array(F.collect_set("person_id")).alias("person_ids"))
