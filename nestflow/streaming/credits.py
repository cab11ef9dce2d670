"""Streaming jobs over the credits feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.session import scratch_path
from nestflow.sources.tables import CREDITS_SCHEMA
from nestflow.streaming.runner import BATCH_BYTES, batch_writer, latest_per_key, read_stream, run_available

KEEP = ("movie_id", "src_file", "landed_at")


def stream_credit_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Append person-movie edges as credits arrive; unreadable rows go to a quarantine table.

    Each micro-batch is spread over the cores, parsed once and written twice:
    edges to ``<out>/edges`` and rows with an unreadable cell to
    ``<out>/quarantine``, both keyed by batch id.  The checkpoint at
    ``<out>/_checkpoint`` records progress, so a restart resumes after the last
    committed batch and a replayed batch overwrites its own output.  Returns
    the edge table.
    """
    out = out_dir or scratch_path(spark, "stream-edges")
    raw = read_stream(spark, tables_dir, "credits", CREDITS_SCHEMA, batch_bytes).select(*KEEP, "cast", "crew")
    edges_sink, quarantine_sink = batch_writer(f"{out}/edges"), batch_writer(f"{out}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parsed_credits(batch, keep=KEEP).persist()
        ok = F.col("cast_people").isNotNull() & F.col("crew_people").isNotNull()
        edges_sink(C.edges_from_parsed(parsed.where(ok), keep=("movie_id",)), batch_id)
        quarantine_sink(
            parsed.where(~ok).select(
                *KEEP, F.col("cast_people").isNotNull().alias("cast_ok"), F.col("crew_people").isNotNull().alias("crew_ok")
            ),
            batch_id,
        )
        parsed.unpersist()

    run_available(raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/edges").select("movie_id", "person_id", "person_name")


def stream_person_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep each person's movie set current while credits stream in.

    The running state is each person's set of movies seen so far, held by a
    streaming de-duplication as one state entry per (person, movie) pair in the
    state store under the checkpoint, so a restart resumes from saved state.
    Entries spread evenly by hash, and a person credited in a tenth of all
    movies never becomes one ever-growing state row rewritten by every batch.
    Each batch appends only newly seen pairs to ``<out>/pairs``; the index is
    the sorted movie set per person over those pairs.
    """
    out = out_dir or scratch_path(spark, "stream-person-movies")
    stream = read_stream(spark, tables_dir, "credits", CREDITS_SCHEMA, batch_bytes)
    parsed = C.parsed_credits(stream, keep=("movie_id",), spread=False)
    pairs = (
        C.edges_from_parsed(parsed)
        .where(F.col("person_id").isNotNull())
        .select("person_id", "movie_id")
        .dropDuplicates(["person_id", "movie_id"])
    )
    run_available(
        pairs.writeStream.outputMode("append")
        .foreachBatch(batch_writer(f"{out}/pairs"))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return C.person_movies_from_edges(spark.read.parquet(f"{out}/pairs"))


def hour_totals(counts: DataFrame) -> DataFrame:
    """Totals per hour from counts per hour, movie and batch; ``changed_in`` is the last batch that added to the hour."""
    movies = counts.groupBy("window_start", "movie_id").agg(
        F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped"), F.max("batch_id").alias("changed_in")
    )
    return movies.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("movies"), F.sum("dropped").alias("dropped"), F.max("changed_in").alias("changed_in")
    )


def credits_landed_per_hour(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_bytes: int = BATCH_BYTES, open_hours: int = 1
) -> DataFrame:
    """Per landing hour: rows, distinct movies and rows dropped for an unreadable cell.

    Each micro-batch writes small counts per hour and movie, and then emits to
    ``<out>/hours`` the hours that have closed since the batch before.  An hour
    is closed when ``open_hours`` later ones have begun to land.  Rows that
    come later still correct it: the hour is emitted again, and its newest row
    counts.  The result holds all closed hours, and those still open as far as
    they have landed.
    """
    out = out_dir or scratch_path(spark, "landed-per-hour")
    write_counts, write_closed, write_hours = [batch_writer(f"{out}/{table}") for table in ("counts", "closed", "hours")]

    def closed_before(batch_id: int) -> Column:
        """The hour up to which all hours were closed when batch ``batch_id`` began."""
        past = spark.read.parquet(f"{out}/closed").where(F.col("batch_id") < batch_id) if batch_id else None
        seconds = past.agg(F.max("until")).first()[0] if past else None
        return F.timestamp_seconds(F.lit(seconds or 0))

    def count(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parsed_credits(batch, keep=("movie_id", "landed_at"))
        unreadable = F.col("cast_people").isNull() | F.col("crew_people").isNull()
        hour = F.window("landed_at", "1 hour")["start"].alias("window_start")
        write_counts(parsed.groupBy(hour, "movie_id").agg(F.count("*").alias("rows"), F.count_if(unreadable).alias("dropped")), batch_id)
        counts = spark.read.parquet(f"{out}/counts").where(F.col("batch_id") <= batch_id)
        landed = counts.where(F.col("batch_id") == batch_id)
        until = F.unix_seconds(F.max("window_start")) - F.lit((open_hours - 1) * 3600)
        write_closed(landed.agg(until.alias("until")), batch_id)
        earlier, now = closed_before(batch_id), closed_before(batch_id + 1)
        first = F.least(earlier, F.timestamp_seconds(F.lit(landed.agg(F.min(F.unix_seconds("window_start"))).first()[0])))
        due = hour_totals(counts.where((F.col("window_start") >= first) & (F.col("window_start") < now)))
        write_hours(due.where((F.col("changed_in") == batch_id) | (F.col("window_start") >= earlier)).drop("changed_in"), batch_id)

    stream = read_stream(spark, tables_dir, "credits", CREDITS_SCHEMA, batch_bytes)
    run_available(stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{out}/_checkpoint"))
    counts = spark.read.parquet(f"{out}/counts")
    still_open = hour_totals(counts.where(F.col("window_start") >= closed_before(1 << 30))).drop("changed_in")
    return latest_per_key(spark.read.parquet(f"{out}/hours"), "window_start").unionByName(still_open)
