"""Readers and small helpers shared by the corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space, in every operator.
SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents")


def words(text: Column) -> Column:
    """The words of a text; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
