"""Aggregate expressions with logic of their own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.exprs import col


def sorted_distinct_list(c: str | Column, separator: str = ", ") -> Column:
    """Distinct non-null values sorted by code point and joined by `separator`; null when none.

    `collect_set` runs as a partial aggregate before the shuffle, so a group's rows never
    travel together; only its distinct values do. `sort_array` (not the higher-order
    `array_sort`) keeps the sort inside generated code.
    """
    values = F.sort_array(F.collect_set(col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def sorted_distinct_array(c: str | Column) -> Column:
    """Distinct non-null values as an array sorted by code point (empty when none)."""
    return F.sort_array(F.collect_set(col(c)))
