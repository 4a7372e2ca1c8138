"""Indirect standardisation: events observed in each unit against those expected from the
unit's mix of strata, with the rates of the strata taken over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.operators.materialize import broadcast_if_small, materialize


def observed_vs_expected(
    df: DataFrame, unit: str, stratum: str, event: Column, max_broadcast_strata: int = 100_000
) -> DataFrame:
    """One row per value of `unit`: `_n` rows, `_observed` rows where `event` holds (null
    counts as not holding), `_expected` = sum over its rows of their stratum's event rate,
    `_variance` = sum of p(1 - p) (the variance of the observed count if each row were an
    independent draw at its stratum's rate), and `_z` = (observed - expected) / deviation,
    null when the variance is 0.

    Rows are first reduced to one per (unit, stratum) with a partial aggregation, so a hot
    unit or stratum moves one row per task. The stratum rates have one row per stratum and
    are broadcast only after counting them; beyond `max_broadcast_strata` the join shuffles."""
    pairs = df.groupBy(unit, stratum).agg(F.count(F.lit(1)).alias("_n"), F.count_if(event).alias("_events"))
    # Read twice (the stratum rates and the join): compute it once.
    pairs = materialize(pairs)
    rates = pairs.groupBy(stratum).agg((F.sum("_events").cast("double") / F.sum("_n").cast("double")).alias("_p"))
    rates = broadcast_if_small(rates, max_broadcast_strata)
    scored = pairs.join(rates, stratum).groupBy(unit).agg(
        F.sum("_n").alias("_n"),
        F.sum("_events").alias("_observed"),
        F.sum(F.col("_n") * F.col("_p")).alias("_expected"),
        F.sum(F.col("_n") * F.col("_p") * (F.lit(1.0) - F.col("_p"))).alias("_variance"),
    )
    z = F.try_divide(F.col("_observed") - F.col("_expected"), F.sqrt("_variance"))
    return scored.withColumn("_z", F.when(F.col("_variance") > 0, z))
