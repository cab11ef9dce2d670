"""Readers for files on disk: whole files as rows, and CSV folders or globs."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nestflow.sources.csv_text import Dialect, credit_records

# Options for CSV with a header, quoted cells that may hold separators, doubled
# quotes and line breaks.  Every column is read as text.
CSV_DEFAULTS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a file, folder or glob): path, modified_at, length, content."""
    return spark.read.format("binaryFile").load(path).select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.decode("content", "UTF-8").alias("content"),
    )


def scan_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files that share one header layout with Spark's CSV reader.

    ``options`` replace the defaults (the header stays on).  With a schema the
    header is checked against it (``enforceSchema=false``), so a file whose
    columns are in another order fails instead of being misread.  Files whose
    headers differ should go through ``scan_csv_texts`` instead.
    """
    opts = dict(CSV_DEFAULTS if options is None else options)
    opts["header"] = "true"
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def scan_csv_texts(spark: SparkSession, path: str, dialect: Dialect | None = None) -> DataFrame:
    """Credit records from CSV files with per-file headers, comma-separated unless told otherwise (see ``csv_text``)."""
    return credit_records(read_whole_files(spark, path), dialect or Dialect.of())


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line`` for every file in ``folder`` and below; only the start of each file is read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, lines = batch["path"].to_pylist(), []
            for path in paths:
                store, name = fs.FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", path), safe=":/"))
                with store.open_input_stream(name) as file:
                    line = b""
                    while b"\n" not in line and (more := file.read(4096)):
                        line += more
                lines.append(line.split(b"\n")[0].decode("utf-8-sig").rstrip("\r"))
            yield pa.RecordBatch.from_pydict({"path": paths, "line": lines})

    return listed.mapInArrow(read, "path string, line string")


def read_csv_folder(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """Records of all CSV files in ``folder`` whose header has the ``columns``, renamed as they say.

    Files are grouped by their header, and each group is read by Spark's CSV reader, which streams a file
    however large it is.  The separator is whichever of comma and semicolon comes first in the header.  Cells may
    be quoted with ``"`` (doubled inside) and span lines.  An empty cell is null.
    """
    headers = first_lines(spark, folder).groupBy("line").agg(F.collect_list("path").alias("paths")).collect()
    parts = [spark.createDataFrame([], ", ".join(f"`{new}` string" for new in columns.values()))]
    for header in headers:
        separator = (re.search("[,;]", header["line"]) or [","])[0]
        names = next(csv.reader([header["line"]], delimiter=separator), [])
        if not set(columns) <= set(names):
            continue
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).csv(header["paths"], sep=separator, enforceSchema=True, emptyValue="", **CSV_DEFAULTS)
        parts.append(rows.select(*[F.nullif(F.col(f"c{names.index(old)}"), F.lit("")).alias(new) for old, new in columns.items()]))
    return reduce(DataFrame.unionByName, parts)
