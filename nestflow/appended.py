"""Tables kept as appended changes: a version holds the keys that it changes, each with all its rows.

A small delivery therefore writes little, however large the table is.  Readers take each key from the
newest version that has it.  A key that has lost all its rows is kept as one row with ``removed``.  Once
many versions have piled up, the merged table is written beside them, and readers start from there.
Versions follow the rules of ``nestflow.versioned``: complete or ignored, never changed, never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.versioned import complete_versions, write_version


def read_appended(spark: SparkSession, store: str, after: int = 0) -> DataFrame | None:
    """All rows of the versions later than ``after``, with their version in ``v``; None without any."""
    paths = [f"{store}/v={n}" for n in complete_versions(spark, store) if n > after]
    return spark.read.option("basePath", store).parquet(*paths) if paths else None


def _newest(rows: DataFrame, key: str, versions: int) -> DataFrame:
    """Of ``rows`` from so many versions, those of each ``key`` in its newest one."""
    if versions == 1:
        return rows.where(F.col(key).isNotNull()).drop("v")
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max("v").alias("_v"))
    return rows.join(newest, (F.col(key) == F.col("_key")) & (F.col("v") == F.col("_v"))).drop("_key", "_v", "v")


def _newest_rows(spark: SparkSession, store: str, key: str) -> DataFrame | None:
    merged = complete_versions(spark, f"{store}-merged")
    start = merged[-1] if merged else 0
    later, versions = read_appended(spark, store, start), sum(n > start for n in complete_versions(spark, store))
    if merged:
        base = spark.read.parquet(f"{store}-merged/v={start}").withColumn("v", F.lit(start))
        later, versions = base if later is None else base.unionByName(later), versions + 1
    return None if later is None else _newest(later, key, versions)


def read_changes(spark: SparkSession, store: str, key: str, after: int = 0) -> DataFrame:
    """The current rows of every ``key`` that versions later than ``after`` change; there must be such versions."""
    versions = sum(n > after for n in complete_versions(spark, store))
    return _newest(read_appended(spark, store, after), key, versions).where("not removed").drop("removed")


def read_merged(spark: SparkSession, store: str, key: str) -> DataFrame:
    """The current rows of a table: those of each ``key`` in its newest version."""
    rows = _newest_rows(spark, store, key)
    if rows is None:
        raise FileNotFoundError(f"{store} has no complete version")
    return rows.where("not removed").drop("removed")


def append_changes(
    rows: DataFrame, store: str, key: str, changed: DataFrame | None = None, number: int | None = None, merge_after: int = 20
) -> None:
    """Append all current ``rows`` of the keys that they change.

    Keys in ``changed`` that have no rows any more are removed.  ``number`` names the version after the one it
    was derived from in another store.  After every ``merge_after`` versions the merged table is written too.
    """
    spark, out = rows.sparkSession, rows.withColumn("removed", F.lit(False))
    if changed is not None:
        gone = changed.select(key).distinct().join(rows.select(key), key, "left_anti").withColumn("removed", F.lit(True))
        out = out.unionByName(gone, allowMissingColumns=True)
    write_version(out, store, name=number and f"v={number}")
    merged = complete_versions(spark, f"{store}-merged")
    waiting = [n for n in complete_versions(spark, store) if n > (merged[-1] if merged else 0)]
    if len(waiting) >= merge_after:
        write_version(_newest_rows(spark, store, key).where("not removed"), f"{store}-merged", name=f"v={waiting[-1]}")
