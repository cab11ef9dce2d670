"""Partners' credit records held against our own feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.plans.files import load_partner_files
from nestflow.plans.quality import latest_records
from nestflow.session import scratch_path
from nestflow.sources.tables import read_credits, read_table
from nestflow.versioned import write_version


def reconcile_people(theirs: DataFrame, ours: DataFrame) -> DataFrame:
    """Per movie of ``theirs``: whether ``ours`` has it, people ``missing`` in theirs and people ``extra`` in it.

    Both hold raw credit records.  Theirs count together per movie; of ours the latest version counts.  A
    record with an unreadable cell has no people, and a record without a movie id is left out.
    """
    records = C.record_people(theirs).where("movie_id is not null")
    partner = records.select("movie_id", F.explode_outer("person_ids").alias("id")).groupBy("movie_id").agg(F.collect_set("id").alias("partner"))
    known = ours.join(theirs.select("movie_id").distinct(), "movie_id", "left_semi")
    feed = C.record_people(latest_records(known)).select("movie_id", F.lit(True).alias("in_feed"), F.col("person_ids").alias("feed"))
    none = F.array().cast("array<int>")

    def only(first: str, second: str) -> Column:
        return F.array_sort(F.array_except(F.coalesce(first, none), F.coalesce(second, none)))

    return partner.join(feed, "movie_id", "left").select(
        "movie_id", F.coalesce("in_feed", F.lit(False)).alias("in_feed"), only("feed", "partner").alias("missing"), only("partner", "feed").alias("extra")
    )


def reconcile_partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which movies of our partners we lack, and whose credits are missing or extra in their files."""
    return reconcile_people(load_partner_files(spark, tables_dir), read_credits(spark, tables_dir))


def quoted_cell(cell: str) -> Column:
    """A cell between the row's ``quote`` characters, each quote or escape character inside after one ``escape``."""
    text = F.replace(cell, F.col("escape"), F.concat("escape", "escape"))
    both = F.replace(text, F.col("quote"), F.concat("escape", "quote"))
    return F.concat("quote", F.when(F.col("quote") == F.col("escape"), text).otherwise(both), "quote")


def corrections(theirs: DataFrame, ours: DataFrame, dialects: DataFrame) -> DataFrame:
    """Per partner file with wrong people, a CSV file of our latest records of those movies, in the file's dialect.

    ``theirs`` holds the records of all files with their ``path``, ``dialects`` the separator, quote and escape
    of each path.  A movie that we lack, or whose latest record can't be read, is not corrected.
    """
    records = C.record_people(theirs, keep=("path", "movie_id")).where("movie_id is not null")
    partner = records.select("path", "movie_id", F.explode_outer("person_ids").alias("id")).groupBy("path", "movie_id").agg(
        F.array_sort(F.collect_set("id")).alias("partner")
    )
    known = latest_records(ours.join(theirs.select("movie_id").distinct(), "movie_id", "left_semi"))
    feed = C.record_people(known, keep=("movie_id", "cast", "crew")).withColumn("feed", F.array_sort("person_ids"))
    wrong = partner.join(feed, "movie_id").where(F.coalesce(F.col("partner") != F.col("feed"), F.lit(False)))
    cells = [quoted_cell(c) for c in ("movie_id", "cast", "crew")]
    line = F.concat(cells[0], "separator", cells[1], "separator", cells[2], F.lit("\n"))
    lines = wrong.join(dialects.select("path", "separator", "quote", "escape"), "path").select("path", "separator", "movie_id", line.alias("line"))
    header = F.concat(F.lit("id"), "separator", F.lit("cast"), "separator", F.lit("crew"), F.lit("\n"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("movie_id", "line"))), lambda r: r["line"]), "")
    files = lines.groupBy("path", "separator").agg(F.count("*").alias("movies"), body.alias("body"))
    return files.select("path", "movies", F.concat(header, "body").alias("content"))


def correct_partner_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Our version of the movies whose people partners have wrong, as CSV files in each partner's own dialect.

    Under ``out_dir``, or a fresh folder in the session's checkpoint folder, ``corrections`` is the table returned
    and ``files`` has one text file for each of its rows, in a folder named for the partner's path.
    """
    out = out_dir or scratch_path(spark, "corrections")
    found = corrections(load_partner_files(spark, tables_dir), read_credits(spark, tables_dir), read_table(spark, tables_dir, "partner_files"))
    stored = spark.read.parquet(write_version(found, f"{out}/corrections"))
    # The text writer ends each row with a line break, so the last one of the content is left to it.
    texts = stored.select("path", F.expr("left(content, length(content) - 1)").alias("content"))
    write_version(texts, f"{out}/files", partition_by="path", file_format="text")
    return stored
