"""Window steps used on aggregated rows: shares of a partition, previous period, group leaders.

All of them partition by a key, so each window runs in parallel across keys. They are
applied after a group-by, where a partition holds one row per sub-group (a handful of
payers per hospital, months per hospital), never the raw rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.exprs import col, percent


def partition_total(value: str | Column, keys: Sequence[str]) -> Column:
    """Sum of `value` over the whole partition of `keys` (no ordering, whole-partition frame)."""
    return F.sum(col(value)).over(Window.partitionBy(*keys))


def share_of_partition(value: str | Column, keys: Sequence[str], places: int = 1) -> Column:
    """100 × value / partition total, rounded half away from zero."""
    return percent(col(value), partition_total(value, keys), places)


def previous_value(value: str | Column, order: Sequence[str | Column], keys: Sequence[str] = ()) -> Column:
    """LAG(value, 1) in `order` within `keys`: the value of the previous row that exists."""
    window = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return F.lag(col(value), 1).over(window)


def growth_pct(current: str | Column, previous: str | Column, places: int = 1) -> Column:
    """100 × (current − previous) / previous, rounded; null when previous is null or 0."""
    current, previous = col(current), col(previous)
    return percent(current - previous, previous, places)


def leaders(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows that come first in `order` within each `keys` group; ties are all kept."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_leader_rank", F.rank().over(window)).where(F.col("_leader_rank") == 1).drop("_leader_rank")
