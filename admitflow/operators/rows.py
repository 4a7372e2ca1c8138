"""Whole-row operations: equality of all columns with null equal to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition: every listed column equal, null equal to null."""
    condition = None
    for name in columns:
        part = left[name].eqNullSafe(right[name])
        condition = part if condition is None else condition & part
    return condition


def row_counts(df: DataFrame, columns: Sequence[str], count_col: str = "copies") -> DataFrame:
    """One row per distinct value of `columns` with its number of occurrences.

    Group-by treats null as equal to null, and partial aggregation collapses copies before
    the shuffle, so a row repeated a million times moves as one row per task.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))


def anti_join_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of `left` with no equal row (all columns, null-safe) in `right`."""
    right_keys = right.select(*columns).distinct()
    return left.join(right_keys, null_safe_match(left, right_keys, columns), "left_anti")


def row_digest(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes over the columns' values, forwards and backwards, with their nulls: equal for
    equal rows of the same column types, and by chance for two others of 10^9 rows in less than one
    table in 10^20. Wide rows are counted and matched by it with a fraction of the traffic."""
    # The hash passes over nulls, so where they are is hashed too.
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("forwards"), F.xxhash64(F.lit(1), *reversed(values)).alias("backwards"))
