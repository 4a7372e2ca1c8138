"""Materialising intermediate results that are read more than once, and size-checked broadcast."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Raises when none is configured on a cluster: a job must not keep intermediate data in a
    machine-local folder there. A local session, which is one machine, gets a new temporary
    folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="admitflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder, for tables a job writes for itself."""
    return os.path.join(checkpoint_dir(spark), "admitflow", *parts, uuid.uuid4().hex)


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder that stays the same from run to run."""
    return os.path.join(checkpoint_dir(spark), "admitflow", *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint, which survives lost
    executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast `df` only after counting it: at most `max_rows` rows gives a broadcast hint,
    anything larger is left to a shuffle join. `df` is materialised first, so it is computed
    once for the count and the join."""
    df = materialize(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
