"""Readers and writers of the warehouse tables.

The warehouse is a folder of Parquet tables, one sub-folder (or file) per table, named
`<table>.parquet`. Reads name their columns explicitly so that Catalyst prunes every
column a query does not use at the Parquet scan, and filters reach the scan as pushed
filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from admitflow.schema import ADMISSION_COLUMNS, EXTRACT_LINEAGE, RAW_COLUMNS

ADMISSIONS = "admissions"
ADMISSION_EXTRACT = "admission_extract"
EXTRACT_LINES = "extract_lines"


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded admissions table, 14 typed columns in table order."""
    return read_table(spark, data_dir, ADMISSIONS).select(*ADMISSION_COLUMNS)


def read_admission_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming raw extract records: lineage columns plus the 15 raw text fields."""
    return read_table(spark, data_dir, ADMISSION_EXTRACT).select(*EXTRACT_LINEAGE, *RAW_COLUMNS)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming raw CSV files as text lines: file_name, line_number, line."""
    return read_table(spark, data_dir, EXTRACT_LINES).select("file_name", "line_number", "line")

