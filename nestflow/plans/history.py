"""Credits over time: who was credited from when to when, and what a past request could find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.appended import append_changes, read_appended, read_merged
from nestflow.operators import credits as C
from nestflow.operators.joins import join_split_hot
from nestflow.session import cut_lineage, scratch_path
from nestflow.sources.tables import read_credits, read_name_requests, read_table
from nestflow.versioned import complete_versions, write_version


def credit_periods(versions: DataFrame) -> DataFrame:
    """``movie_id, person_id, valid_from, valid_to`` for each unbroken run of versions that credit a person.

    ``versions`` has ``movie_id, dumped_at, person_ids``; several rows of one version credit the people of
    all.  A run ends with the movie's next version, or is open (null) at its last one.
    """
    by_time = Window.partitionBy("movie_id").orderBy("dumped_at")
    times = versions.select("movie_id", "dumped_at").distinct().select(
        "*", F.row_number().over(by_time).alias("number"), F.lead("dumped_at").over(by_time).alias("next_at")
    )
    credited = versions.select("movie_id", "dumped_at", F.explode("person_ids").alias("person_id")).distinct().join(times, ["movie_id", "dumped_at"])
    # Consecutive versions keep the same distance to their place among those that credit the person.
    place = F.row_number().over(Window.partitionBy("movie_id", "person_id").orderBy("number"))
    return (
        credited.withColumn("run", F.col("number") - place)
        .groupBy("movie_id", "person_id", "run")
        .agg(F.min("dumped_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"))
        .drop("run")
    )


def update_history(records: DataFrame, store: str) -> DataFrame:
    """Add a delivery of raw credit records to the history in ``store``; returns the whole history.

    The people of each delivered version are appended to ``<store>/versions``.  Then the periods of the
    delivered movies are worked out again from all their versions, wherever in time the new ones fall, and
    appended to ``<store>/periods``.  Periods carry the number of the last version table they include, so a
    run that stopped in between is caught up by the next.  Deliveries can come in any order, and repeatedly.
    """
    spark = records.sparkSession
    versions, periods = f"{store}/versions", f"{store}/periods"
    people = C.record_people(records, keep=("movie_id", "dumped_at"))
    write_version(C.keep_where(people, F.col("person_ids").isNotNull(), people.columns), versions)
    done, number = complete_versions(spark, periods), complete_versions(spark, versions)[-1]
    changed = cut_lineage(read_appended(spark, versions, after=done[-1] if done else 0).select("movie_id").distinct())
    known = read_appended(spark, versions).drop("v").join(changed, "movie_id", "left_semi")
    append_changes(cut_lineage(credit_periods(known)), periods, "movie_id", changed=changed, number=number)
    return read_merged(spark, periods, "movie_id").select("movie_id", "person_id", "valid_from", "valid_to")


def credit_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Who was credited in each movie from when to when, kept up to date delivery by delivery.

    First come the original records, then their revisions, and last the revisions that took over a day to land.
    """
    store = store or scratch_path(spark, "credit-history")
    revisions, late = read_table(spark, tables_dir, "credit_revisions"), F.expr("landed_at > dumped_at + interval 1 day")
    for delivery in (read_credits(spark, tables_dir), revisions.where(~late), revisions.where(late)):
        history = update_history(delivery, store)
    return history


def count_until(asked: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """For each row of ``asked`` the events of its ``key`` up to its time: ``n_then``, and at any time: ``n_now``.

    Both have ``key`` and the timestamp ``at``; an event at the very time counts.  Running counts cover one
    key and hour; those of earlier hours are added from a table with a row per hour.  So no task gets all
    events or all questions of a frequent key.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    both = cut_lineage(
        events.select(key, "at", hour, F.lit(1).alias("event")).unionByName(asked.select("*", hour, F.lit(0).alias("event")), allowMissingColumns=True)
    )
    by_hour = Window.partitionBy(key).orderBy("hour")
    hours = both.groupBy(key, "hour").agg(F.sum("event").alias("n")).select(
        key, "hour",
        F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(key)).alias("n_now"),
    )
    within = Window.partitionBy(key, "hour").orderBy("at", F.desc("event")).rowsBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn("within", F.sum("event").over(within)).where("event = 0")
    return counted.join(hours, [key, "hour"]).select(*asked.columns, (F.col("before") + F.col("within")).alias("n_then"), "n_now")


def replay_requests(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """What each past request found when it was made, and would find now: ``movies_then`` and ``movies_now``.

    ``edges`` carry ``landed_at``.  A person counts as found once a credit under the requested name has landed.
    """
    edges = cut_lineage(edges.where("person_id is not null").groupBy("person_id", "person_name", "movie_id").agg(F.min("landed_at").alias("at")))
    wanted = requests.select("person_name").where("person_name is not null").distinct()
    found = cut_lineage(edges.join(wanted, "person_name").groupBy("person_name", "person_id").agg(F.min("at").alias("found_at")))
    asked = join_split_hot(requests.select("request_id", "person_name", F.col("requested_at").alias("at")).where("person_name is not null"), found, "person_name")
    people = found.select("person_id").distinct()
    movies = edges.join(people, "person_id", "left_semi").groupBy("person_id", "movie_id").agg(F.min("at").alias("at")).drop("movie_id")
    then = F.when(F.col("found_at") <= F.col("at"), F.col("n_then")).otherwise(0).alias("movies_then")
    return count_until(asked, movies, "person_id").select("request_id", "person_id", then, F.col("n_now").alias("movies_now"))


def replay_name_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare what each past request could find when it was made with what it would find today."""
    edges = C.credit_edges(read_credits(spark, tables_dir), keep=("movie_id", "landed_at"))
    return replay_requests(read_name_requests(spark, tables_dir), edges)
