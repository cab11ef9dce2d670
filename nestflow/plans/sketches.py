"""Approximate summaries computed with Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import credits as C
from nestflow.sources.tables import read_credits

# HyperLogLog++ relative standard deviation: 0.5%, so the 2% bound is four deviations.
DISTINCT_RSD = 0.005
# Percentile sketch accuracy: rank error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000


def approx_distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct credited person ids."""
    edges = C.credit_edges(read_credits(spark, tables_dir))
    return edges.agg(F.approx_count_distinct("person_id", DISTINCT_RSD).cast("double").alias("people"))


def movies_per_person_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of movies per person, and the exact maximum."""
    edges = C.credit_edges(read_credits(spark, tables_dir))
    movies, m = C.movie_counts(edges.where("person_id is not null"), "person_id"), F.col("movies")
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return movies.agg(q.alias("q"), F.max(m).alias("top")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("top").cast("long").alias("top"),
    )
