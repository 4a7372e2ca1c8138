"""Peer-group standardisation: each row against the mean and sample deviation of its group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.operators.materialize import broadcast_if_small


def peer_zscores(df: DataFrame, keys: Sequence[str], value: str, max_broadcast_groups: int = 100_000) -> DataFrame:
    """`df` with its group's unrounded mean (`_mean`, exact decimal), rounded mean
    (`_mean_rounded`), sample deviation (`_sd`) and the row's z-score (`_z`).

    Every row counts towards its own group. Rows with a null value, and groups whose
    deviation is null or 0, get a null z. The statistics have one row per group and are
    broadcast only after counting them; beyond `max_broadcast_groups` the join shuffles."""
    stats = df.groupBy(*keys).agg(
        X.exact_mean(X.exact_sum(value), F.count(value)).alias("_mean"),
        X.mean_rounded(value, 2).alias("_mean_rounded"),
        F.stddev_samp(value).alias("_sd"),
    )
    stats = broadcast_if_small(stats, max_broadcast_groups)
    joined = df.join(stats, list(keys), "inner")
    return joined.withColumn("_z", F.try_divide((F.col(value) - F.col("_mean")).cast("double"), F.col("_sd")))
