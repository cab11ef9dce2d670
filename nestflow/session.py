"""Session helpers: where jobs may write scratch tables and checkpoints.

Jobs that cut lineage or write intermediate tables use the shared folder named
by ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, S3, ...); a machine-local temporary folder is only acceptable
when Spark runs in local mode, so that is the only case where one is created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="nestflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and return the stored copy.

    Used where a plan would otherwise evaluate an expensive subtree twice, and to
    bound the lineage of iterative jobs so a lost executor recomputes one step only.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scale_settings(
    input_bytes: int,
    partition_bytes: int = 256 << 20,
    split_bytes: int = 64 << 20,
    shuffle_growth: float = 0.5,
) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` (apply them when building the session).

    * Adaptive execution re-plans at runtime: it coalesces small shuffle
      partitions, splits skewed join partitions, and turns joins into broadcasts
      only after measuring the smaller side.
    * ``spark.sql.shuffle.partitions`` starts at one partition per
      ``partition_bytes`` of expected shuffle data (``shuffle_growth`` times the
      input), so a reduce task fits comfortably in executor memory.
    * ``spark.sql.files.maxPartitionBytes`` is lowered because the credit-cell
      parse is CPU-bound: more, smaller splits keep every core busy.
    """
    shuffle_parts = max(200, int(input_bytes * shuffle_growth // partition_bytes) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_parts),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }
