"""Reusable relational steps: range filters, HAVING bands, ties at a minimum,
grouped measures and key-set joins.

Aggregations are written before joins so that Spark's partial (map-side)
aggregation collapses hot keys before any shuffle: a customer holding a third
of all purchases still leaves one partial row per map task.  Joins between a
large fact table and a set of keys go through the *distinct* keys, so the
fact table is never shuffled just to test membership; adaptive execution
broadcasts the key set when its measured size is small and otherwise splits
skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``; NULLs never qualify."""
    return df.where(F.col(column).between(lo, hi))


def filter_outside_band(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``column >= high`` or ``column <= low`` (both inclusive)."""
    c = F.col(column)
    return df.where((c >= high) | (c <= low))


def filter_equal_to_min(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its table-wide minimum, ties included.

    The minimum is an uncorrelated scalar subquery, evaluated by Spark as a
    separate small aggregation; nothing is collected by the caller.
    """
    minimum = df.agg(F.min(column)).scalar()
    return df.where(F.col(column) == minimum)


def group_count(df: DataFrame, key: str, counted: str | None = None,
                name: str = "n") -> DataFrame:
    """Rows per key.  With ``counted``, only rows where it is not NULL count."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(key).agg(measure.alias(name))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct value of ``key``; partial aggregation first."""
    return df.select(key).distinct()


def rows_with_key_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a semi join)."""
    return df.join(keys, key, "left_semi").select(*df.columns)


def rows_with_key_not_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs nowhere in ``keys`` (an anti join).

    A NULL key never matches, so rows with a NULL key are kept.
    """
    return df.join(keys, key, "left_anti").select(*df.columns)
