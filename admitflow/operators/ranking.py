"""RANK and NTILE over a whole DataFrame without a single-partition window.

`Window.orderBy(...)` with no partitioning moves every row into one task. These
operators compute the same numbers in distributed steps:

1. Pre-aggregate the sort key into a histogram: one row per distinct key value with its
   row count. A key value shared by a third of all rows is one row here.
2. Cut the histogram into buckets at approximate quantiles of the key, taken over the
   input rows in one pass without a shuffle. The cut points only affect balance, never
   results: equal keys always share a bucket, and a hot key is one histogram row.
3. Per bucket, total the counts. That table has one row per bucket (a fixed, small number),
   so its running totals are taken on the driver and added back as a literal map.
4. Inside each bucket, a window partitioned by bucket gives the rows before each key.
5. Join the histogram back to the rows: rank = rows before + 1.

NTILE needs a place for every row, ties included, so it range-partitions the rows by the key and
a tie breaker and numbers each range behind the ones before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.exprs import col
from admitflow.operators.materialize import materialize


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _with_order_columns(hist: DataFrame, descending: bool, nulls_first: bool) -> DataFrame:
    """Add _g (null placement group) and _o (ascending sort key) for the key column _v."""
    null_group = 0 if nulls_first else 2
    return hist.withColumn("_g", F.when(F.col("_v").isNull(), F.lit(null_group)).otherwise(F.lit(1))).withColumn(
        "_o", -F.col("_v") if descending else F.col("_v")
    )


def _cuts_below(value: Column, cuts: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """The number of sorted `cuts` strictly below `value`, as a binary search of nested
    CASE expressions: about log2(len(cuts)) comparisons per row."""
    hi = len(cuts) if hi is None else hi
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value > F.lit(cuts[mid]), _cuts_below(value, cuts, mid + 1, hi)).otherwise(_cuts_below(value, cuts, lo, mid))


def _sort_key(value: str, descending: bool) -> Column:
    """The ascending sort key of a value as a double, for cut points (null for null)."""
    v = col(value).cast("double")
    return -v if descending else v


def _running_totals(totals: dict[int, int]) -> tuple[Callable[[Column], Column], int]:
    """From the rows per bucket: a function from a bucket to the rows in all buckets before it,
    and the number of all rows."""
    running, pairs = 0, []
    for bucket in sorted(totals):
        pairs += [F.lit(bucket), F.lit(running).cast("long")]
        running += totals[bucket]
    return lambda bucket: F.element_at(F.create_map(*pairs), bucket) if pairs else F.lit(0).cast("long"), running


def _rows_before(
    hist: DataFrame, count_col: str, extra_order: list[str], buckets: int | None, rel_error: float | None, keys: DataFrame
) -> tuple[DataFrame, int]:
    """For each histogram row, the number of rows ordered strictly before it.

    `hist` has _g, _o, the count column and optional extra order columns; rows are unique
    in (_g, _o, *extra_order). `keys` has the sort key of every input row as column _od
    (see `_sort_key`); the cut points are its approximate quantiles, read straight from the
    input without building the histogram first, by default to half a bucket's width. Returns the histogram with column _before,
    and the total.
    """
    n_buckets = _bucket_count(hist, buckets)
    keyed = hist.withColumn("_od", F.col("_o").cast("double"))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    cuts: list[float] = []
    if probabilities:
        found = keys.where(F.col("_od").isNotNull()).approxQuantile("_od", probabilities, rel_error or min(0.01, 0.5 / n_buckets))
        cuts = sorted(set(found))
    below = _cuts_below(F.col("_od"), cuts)
    last = len(cuts) + 2
    keyed = keyed.withColumn(
        "_b",
        F.when(F.col("_g") == 0, F.lit(0)).when(F.col("_g") == 2, F.lit(last)).otherwise(below + 1),
    )
    # One row per bucket: a bounded table, so its running totals are computed on the driver.
    totals = {row["_b"]: row["_t"] for row in keyed.groupBy("_b").agg(F.sum(count_col).alias("_t")).collect()}
    offset, running = _running_totals(totals)
    within = Window.partitionBy("_b").orderBy("_g", "_o", *extra_order).rowsBetween(Window.unboundedPreceding, -1)
    before_in_bucket = F.coalesce(F.sum(count_col).over(within), F.lit(0)).cast("long")
    return keyed.withColumn("_before", offset(F.col("_b")) + before_in_bucket).drop("_od", "_b"), running


def rank_lookup(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    *,
    descending: bool = True,
    nulls_first: bool = True,
    buckets: int | None = None,
    rel_error: float | None = None,
) -> DataFrame:
    """One row per distinct value of numeric column `value` (null included) with its RANK()
    over all rows of `df`: columns `_v` and `rank_col`. Join it back with a null-safe match."""
    hist = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    hist = _with_order_columns(hist, descending, nulls_first)
    before, _ = _rows_before(hist, "_n", [], buckets, rel_error, df.select(_sort_key(value, descending).alias("_od")))
    return before.select("_v", (F.col("_before") + 1).cast("long").alias(rank_col))


def global_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    *,
    descending: bool = True,
    nulls_first: bool = True,
    buckets: int | None = None,
    rel_error: float | None = None,
) -> DataFrame:
    """Add `rank_col` = RANK() over all rows ordered by numeric column `value`.

    Equal values share a rank and the next rank skips (1, 1, 3). By default the order is
    descending with nulls first, so a null value ranks 1. `df` is read twice, so pass a
    materialised DataFrame (see `admitflow.operators.materialize`).
    """
    lookup = rank_lookup(df, value, rank_col, descending=descending, nulls_first=nulls_first, buckets=buckets, rel_error=rel_error)
    return df.join(lookup, df[value].eqNullSafe(lookup["_v"]), "inner").drop("_v")


def _tile(row_number: Column, total: int, tiles: int) -> Column:
    """NTILE(tiles) of a 1-based global row number: the first `total % tiles` tiles get one extra row."""
    size, extra = divmod(total, tiles)
    big = extra * (size + 1)
    first_part = F.floor((row_number - 1) / F.lit(size + 1)) + 1
    if size == 0:
        return first_part.cast("int")
    second_part = F.floor((row_number - F.lit(big) - 1) / F.lit(size)) + F.lit(extra + 1)
    return F.when(row_number <= F.lit(big), first_part).otherwise(second_part).cast("int")


def number_rows(df: DataFrame, order: list[Column], number_col: str, buckets: int | None = None) -> tuple[DataFrame, int]:
    """Adds the 1-based place of every row in a global order, and returns the number of rows.

    The rows are cut into ranges of the whole order, tie breakers included, so rows with equal
    first keys spread over as many tasks as their number needs. Each range is numbered by itself,
    behind the counts of the ranges before it. Adds the range as column `_range`."""
    ranged = materialize(df.repartitionByRange(_bucket_count(df, buckets), *order).withColumn("_range", F.spark_partition_id()))
    offset, total = _running_totals({row["_range"]: row["count"] for row in ranged.groupBy("_range").count().collect()})
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order)).cast("long")
    return ranged.withColumn(number_col, offset(F.col("_range")) + number), total


def global_ntile(
    df: DataFrame,
    value: str,
    tie_break: str,
    tiles: int,
    tile_col: str = "tile",
    *,
    nulls_first: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add `tile_col` = NTILE(tiles) over all rows ordered ascending by `value` (nulls last by
    default), then by `tie_break`. Tile sizes differ by at most one, larger tiles first."""
    by_value = F.asc_nulls_first(value) if nulls_first else F.asc_nulls_last(value)
    numbered, total = number_rows(df, [by_value, F.asc(tie_break)], "_number", buckets)
    return numbered.withColumn(tile_col, _tile(F.col("_number"), total, tiles)).drop("_number", "_range")
