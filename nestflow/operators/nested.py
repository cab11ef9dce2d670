"""Operators over nested data: parse JSON columns, merge arrays, flatten arrays of records.

Each operator is one projection (or one generator) over the input, so several
of them chain into a single stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# Reader options for Python-literal text: single quotes are on by default in Spark;
# NaN and Infinity are not Python literals, so they must make a cell unreadable.
LITERAL_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def read_json(col: Column, schema: DataType | str, options: Mapping[str, str] | None = None) -> Column:
    """Read a whole cell by ``schema``; an array schema also takes a lone record as a list of one.

    Spark's reader stops at the end of the first value, so the value is read as the only element of an
    outer list; text after it then breaks that list, or adds to it, and the cell is null.
    """
    kind = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    opts = dict(LITERAL_JSON_OPTIONS if options is None else options)

    def read(text: Column) -> Column:
        start, end = F.lit("["), F.lit("]")
        if isinstance(kind, ArrayType):
            lone = F.ltrim(text).startswith("{")
            start, end = F.when(lone, F.lit("[[")).otherwise(start), F.when(lone, F.lit("]]")).otherwise(end)
        return F.from_json(F.concat(start, text, end), ArrayType(kind), opts)

    # As the element of a list, the text is computed once, however often it is used.
    only = F.filter(F.transform(F.array(col), read), lambda v: F.size(v) == 1)
    return F.get(F.get(only, F.lit(0)), F.lit(0))


def parse_json_columns(
    df: DataFrame,
    schema: DataType | str,
    columns: Sequence[str],
    result_columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each of ``columns`` with one schema into the paired ``result_columns``.

    Inputs are kept.  Text that cannot be read gives null for that column only.
    """
    if len(columns) != len(result_columns):
        raise ValueError("columns and result_columns must have the same length")
    return df.withColumns({r: read_json(F.col(c), schema, options) for c, r in zip(columns, result_columns)})


def union_arrays_col(columns: Sequence[Column], nulls: str = "propagate") -> Column:
    """Set union of arrays in first-seen order; equal elements keep the first.

    ``nulls="propagate"`` makes the result null when any input is null;
    ``nulls="empty"`` reads a null input as an empty array.
    """
    if len(columns) < 2:
        raise ValueError("union_arrays needs at least two columns")
    if nulls not in ("propagate", "empty"):
        raise ValueError("nulls must be 'propagate' or 'empty'")
    if nulls == "empty":
        columns = [F.coalesce(c, F.array()) for c in columns]
    return F.array_distinct(F.concat(*columns))


def union_arrays(
    df: DataFrame, columns: Sequence[str], result_column: str, nulls: str = "propagate"
) -> DataFrame:
    """Add ``result_column``: the per-row union of ``columns`` (see ``union_arrays_col``)."""
    return df.withColumn(result_column, union_arrays_col([F.col(c) for c in columns], nulls))


def _field(element: Column, path: str) -> Column:
    out = element
    for part in path.split("."):
        out = out[part]
    return out


def explode_fields(
    df: DataFrame,
    array_column: str,
    fields: Sequence[str],
    result_columns: Sequence[str],
    position_column: str | None = None,
) -> DataFrame:
    """One row per element of ``array_column`` with chosen fields projected to columns.

    Elements may be structs or maps; a dotted field reaches into nested records.
    Input columns are kept.  A null or empty array yields no row, while a null
    element yields a row whose fields are null.  ``position_column`` receives the
    0-based position of the element when given.

    ``posexplode_outer`` followed by a filter on the position is used instead of
    ``explode``: exploding a named column lets the optimizer copy the whole
    expression that computes the array into an inferred filter, which would
    evaluate an expensive parse several times.
    """
    if len(fields) != len(result_columns):
        raise ValueError("fields and result_columns must have the same length")
    pos, elem = "__explode_pos", "__explode_elem"
    taken = set(df.columns)
    while pos in taken or elem in taken:
        pos, elem = pos + "_", elem + "_"
    out = df.select("*", F.posexplode_outer(array_column).alias(pos, elem)).where(F.col(pos).isNotNull())
    cols = {r: _field(F.col(elem), f) for f, r in zip(fields, result_columns)}
    if position_column:
        cols[position_column] = F.col(pos)
    return out.withColumns(cols).drop(pos, elem)
