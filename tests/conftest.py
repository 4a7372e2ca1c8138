"""Shared fixtures: one local Spark session, the test-data folders, and row comparison."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["admissions", "admission_extract", "extract_lines"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("admitflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    elif session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in records)


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets of rows (order is checked separately where it matters)."""
    a, b = rows_of(actual), rows_of(expected)
    if a != b:
        only_a = list((a - b).elements())[:3]
        only_b = list((b - a).elements())[:3]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; only actual: {only_a}; only expected: {only_b}")
