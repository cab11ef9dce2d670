"""Tables kept as versioned folders ``<store>/v=<n>``.

A version is complete once Spark has written its ``_SUCCESS`` marker.  Readers
take the newest complete version, and a writer always takes the next unused
number, so a job stopped mid-write leaves the previous version current and
nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, store: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[2:]), done))
    return sorted(out)


def complete_versions(spark: SparkSession, store: str) -> list[int]:
    """The numbers of all complete versions under ``store``, ascending."""
    return [n for n, ok in _versions(spark, store) if ok]


def latest_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version under ``store``, or None."""
    done = complete_versions(spark, store)
    return f"{store}/v={done[-1]}" if done else None


def read_latest(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete version of a Parquet table."""
    path = latest_version(spark, store)
    if path is None:
        raise FileNotFoundError(f"{store} has no complete version")
    return spark.read.parquet(path)


def write_version(
    df: DataFrame, store: str, partition_by: str | None = None, file_format: str = "parquet", name: str | None = None
) -> str:
    """Write ``df`` as the next version under ``store`` and return its path.

    ``name`` gives the version the name of the one it was derived from in another store, such as ``v=3``.
    """
    taken = [n for n, _ in _versions(df.sparkSession, store)]
    path = f"{store}/{name or 'v=' + str(taken[-1] + 1 if taken else 1)}"
    writer = df.write.mode("errorifexists").format(file_format)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path
