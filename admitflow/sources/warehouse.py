"""The admissions table as a loadable Parquet table, plus the CSV and JDBC sinks.

Layout: a table is a Parquet folder partitioned by `load_id`; every append writes one new
`load_id=<id>` folder and never touches the others. Readers see the union of all loads.
A streaming micro-batch derives its load id from the query name and batch id, so a batch
that is replayed after a failure rewrites only its own folder: appends are idempotent.

The table contract is checked before anything is written: a batch holding a row with a
missing required value, an over-long text, or a bill outside decimal(10,2) writes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.contract import breaks_table_contract, table_row_reasons
from admitflow.schema import ADMISSION_COLUMNS, ADMISSIONS_SCHEMA, COLUMN_TO_HEADER

LOAD_ID = "load_id"


class ContractViolation(ValueError):
    """A batch breaks the admissions table contract; nothing was written."""


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the admissions table at `path`, 14 columns in table order."""
    schema = T.StructType([*ADMISSIONS_SCHEMA.fields, T.StructField(LOAD_ID, T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*ADMISSION_COLUMNS)


def new_table(spark: SparkSession, root: str) -> str:
    """Create an empty admissions table in a new folder under `root` and return its path.

    A full refresh starts from such a table instead of dropping the old one: nothing that
    exists is deleted, and readers of the old table are not disturbed."""
    path = os.path.join(root, f"admissions-{new_load_id()}")
    spark.createDataFrame([], ADMISSIONS_SCHEMA).write.mode("errorifexists").parquet(os.path.join(path, f"{LOAD_ID}=empty"))
    return path


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read an admissions table from an external database, split into `partitions` range
    queries on a numeric column when one is given, so executors read it in parallel."""
    if partition_column is not None:
        df = spark.read.jdbc(url, table, partition_column, lower_bound, upper_bound, partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return table_rows(df)


def new_load_id() -> str:
    return uuid.uuid4().hex


def table_rows(df: DataFrame) -> DataFrame:
    """`df` matched to the table by column name: the 14 columns in order, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ADMISSIONS_SCHEMA.fields])


def batch_violations(batch: DataFrame) -> DataFrame:
    """Rows of a typed batch that the table would reject, with their reasons."""
    rows = table_rows(batch)
    return rows.where(breaks_table_contract()).withColumn("reasons", table_row_reasons())


def check_batch(batch: DataFrame, examples: int = 5) -> None:
    """Raise ContractViolation when any row of the batch breaks the contract.

    One distributed pass counts the offending rows; only when there are some does a second
    pass bring up to `examples` of them to the driver."""
    broken = table_rows(batch).agg(F.count_if(breaks_table_contract())).first()[0]
    if broken:
        bad = batch_violations(batch).limit(examples).collect()
        raise ContractViolation(f"{broken} rows break the admissions table contract, nothing written; for example {bad}")


def append(batch: DataFrame, path: str, load_id: str | None = None, check: bool = True) -> str:
    """Append a batch to the table at `path` by column name, after the contract check.

    Writes one new load folder and returns its id. With an explicit `load_id` a repeated
    call replaces that one load folder only, which makes replays of the same batch
    idempotent."""
    rows = table_rows(batch)
    load_id = load_id or new_load_id()
    if not check:
        rows.write.mode("overwrite").parquet(os.path.join(path, f"{LOAD_ID}={load_id}"))
        return load_id
    # The check and the write both read the whole batch: keep it between them, so the
    # plan that produces it (a cleaning job, say) runs once. Lost blocks are recomputed.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_batch(rows)
        rows.write.mode("overwrite").parquet(os.path.join(path, f"{LOAD_ID}={load_id}"))
    finally:
        rows.unpersist()
    return load_id


def write_csv(df: DataFrame, path: str) -> None:
    """Write admission rows as header CSV files with the source headers and no index column.

    Text is written exactly: no trimming, quotes doubled inside quoted fields, missing
    values as empty fields. An existing path is an error."""
    renamed = df.select(*[F.col(c).alias(COLUMN_TO_HEADER[c]) for c in df.columns])
    (
        renamed.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read admission rows written by `write_csv` back with the table's types."""
    schema = ", ".join(f"`{COLUMN_TO_HEADER[f.name]}` {f.dataType.simpleString()}" for f in ADMISSIONS_SCHEMA.fields)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[F.col(COLUMN_TO_HEADER[c]).alias(c) for c in ADMISSION_COLUMNS])


def jdbc_append(batch: DataFrame, url: str, table: str, properties: dict[str, str], partitions: int | None = None) -> None:
    """Append a batch to a table in an external relational database over JDBC.

    The contract is checked first, so a bad batch sends no row. Executors write in
    parallel, one connection per partition (`partitions` caps the connections). Connection
    settings come from the caller's configuration (`url`, `properties` with user, password
    and driver), never from code."""
    rows = table_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_batch(rows)
        sent = rows if partitions is None else rows.coalesce(partitions)
        sent.write.mode("append").option("batchsize", 10_000).jdbc(url, table, properties=properties)
    finally:
        rows.unpersist()
