"""Set-valued, key-value and inverted-index aggregations.

All three are one ``groupBy`` each: Spark aggregates partially on the map side
(so a hot key is pre-combined in every task before the shuffle) and finishes on
the reduce side.  Sets are sorted and ties broken explicitly, so results never
depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_set(col: str | Column) -> Column:
    """Aggregate: the distinct non-null values of ``col``, sorted ascending."""
    return F.sort_array(F.collect_set(col))


def group_to_set(
    df: DataFrame, group_by: Sequence[str] | str, value: str, result_column: str
) -> DataFrame:
    """One row per distinct key with the sorted distinct non-null values of ``value``.

    A null key is a group of its own; a group whose values are all null gets ``[]``.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    return df.groupBy(*keys).agg(sorted_set(value).alias(result_column))


def key_value_table(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str] | None = None,
    result_column: str | None = None,
) -> DataFrame:
    """Reduce ``(key, value)`` rows to one value per key.

    The value of the row that is greatest by ``order_by`` (then by the value
    itself) wins; without ``order_by`` the greatest value wins.  A null key is
    kept as its own row.
    """
    ordering = F.struct(*[F.col(c) for c in (order_by or [])], F.col(value))
    return df.groupBy(key).agg(F.max_by(value, ordering).alias(result_column or value))


def invert_index(df: DataFrame, key: str, value: str, result_column: str) -> DataFrame:
    """Turn ``key -> value`` rows into ``value -> sorted distinct keys``; null values drop out."""
    return df.where(F.col(value).isNotNull()).groupBy(value).agg(sorted_set(key).alias(result_column))
