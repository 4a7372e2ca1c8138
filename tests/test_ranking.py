"""The distributed RANK and NTILE equal the plain global windows, ties and nulls included."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from admitflow.operators.ranking import global_ntile, global_rank, number_rows


def window_rank(df, value, *, descending=True, nulls_first=True):
    """RANK() with a plain global window, in one task."""
    order = getattr(F, f"{'desc' if descending else 'asc'}_nulls_{'first' if nulls_first else 'last'}")
    return df.withColumn("rank", F.rank().over(Window.orderBy(order(value))))


def window_ntile(df, value, tie_break, tiles):
    """NTILE with a plain global window ordered by value, nulls last, then tie_break."""
    return df.withColumn("tile", F.ntile(tiles).over(Window.orderBy(F.asc_nulls_last(value), tie_break)))


def values(spark, n, distinct, nulls, seed):
    rng = random.Random(seed)
    rows = [(f"k{i:05d}", None if rng.random() < nulls else rng.randrange(distinct)) for i in range(n)]
    return spark.createDataFrame(rows, "key string, v int")


@pytest.mark.parametrize("buckets", [1, 3, 8, 500])
@pytest.mark.parametrize("descending,nulls_first", [(True, True), (False, False), (False, True)])
@pytest.mark.parametrize("distinct", [3, 500])
def test_rank_equals_window(spark, buckets, descending, nulls_first, distinct):
    df = values(spark, 2000, distinct, 0.05, distinct + buckets)
    fast = {r.key: r.rank for r in global_rank(df, "v", descending=descending, nulls_first=nulls_first, buckets=buckets).collect()}
    plain = {r.key: r.rank for r in window_rank(df, "v", descending=descending, nulls_first=nulls_first).collect()}
    assert fast == plain


@pytest.mark.parametrize("n", [1, 2, 5, 10, 59, 1000])
def test_ntile_equals_window_with_name_ties(spark, n):
    df = values(spark, n, 7, 0.1, n)
    fast = {r.key: r.tile for r in global_ntile(df, "v", "key", 4, buckets=3).collect()}
    plain = {r.key: r.tile for r in window_ntile(df, "v", "key", 4).collect()}
    assert fast == plain


def test_ntile_keeps_tile_sizes_and_value_order(spark):
    df = values(spark, 1001, 4, 0.1, 1)
    tiled = global_ntile(df, "v", "key", 4, buckets=4).collect()
    sizes = sorted(sum(1 for r in tiled if r.tile == t) for t in range(1, 5))
    assert sizes == [250, 250, 250, 251]
    assert [sum(1 for r in tiled if r.tile == t) for t in range(1, 5)] == [251, 250, 250, 250]
    order = sorted(tiled, key=lambda r: (r.v is None, r.v if r.v is not None else 0))
    assert all(a.tile <= b.tile for a, b in zip(order, order[1:]) if (a.v is None) == (b.v is None) and a.v != b.v)


def test_scalable_rank_has_no_single_partition_window(spark):
    df = values(spark, 100, 10, 0.0, 2)
    plan = global_rank(df, "v", buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "SinglePartition" in window_rank(df, "v")._jdf.queryExecution().executedPlan().toString()


def test_rows_with_one_value_are_numbered_in_several_tasks(spark):
    df = values(spark, 2000, 1, 0.0, 3)
    numbered, total = number_rows(df, [F.asc("v"), F.asc("key")], "number", buckets=8)
    rows = numbered.orderBy("key").collect()
    assert total == 2000 and [r.number for r in rows] == list(range(1, 2001))
    assert len({r._range for r in rows}) >= 4


def test_ntile_of_an_empty_table(spark):
    assert global_ntile(values(spark, 1, 1, 0.0, 4).where("false"), "v", "key", 4).collect() == []
