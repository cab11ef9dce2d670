"""Readers for the stored feed tables, each with an explicit schema.

Reading with a declared schema (instead of trusting whatever the files carry)
keeps column types stable across deliveries and lets Parquet prune columns:
callers select what they need and Catalyst pushes that projection to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nestflow.session import table_path

# One row per delivered movie record; cast and crew still raw text.
CREDITS_SCHEMA = StructType(
    [
        StructField("movie_id", StringType()),
        StructField("cast", StringType()),
        StructField("crew", StringType()),
        StructField("src_file", StringType()),
        StructField("dumped_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

# One row per raw CSV file, as a whole-file reader returns it.
CREDIT_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("length", LongType()),
        StructField("content", StringType()),
    ]
)

# One row per name lookup sent by a client.
NAME_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("person_name", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("client_id", StringType()),
    ]
)

# One row per raw CSV file of a partner, with the dialect it is written in.
PARTNER_FILES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("path", "separator", "quote", "escape", "null_marker", "content")]
)

SCHEMAS = {
    "credits": CREDITS_SCHEMA,
    "credit_revisions": CREDITS_SCHEMA,
    "credit_files": CREDIT_FILES_SCHEMA,
    "name_requests": NAME_REQUESTS_SCHEMA,
    "partner_files": PARTNER_FILES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credits")


def read_credit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_files")


def read_name_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_requests")
