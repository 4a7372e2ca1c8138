"""Structured Streaming jobs over extract files arriving in a landing folder.

Every job reads the landing folder as a file stream, normalises each record as the
cleaning job does, and deduplicates with `dropDuplicates` over the 14 comparison keys.
The deduplication state lives in the checkpoint, so it spans the whole stream and
survives restarts: a later copy of an earlier record is never loaded twice. There is no
watermark, because records may arrive years after admission and none may be dropped for
lateness; the state therefore grows with the number of distinct records and is kept in
the RocksDB state store (on local disk of the executors, checkpointed to shared storage).

A record that was sent many times would meet its copies in one task of the deduplication,
so copies are first dropped within each Arrow batch, before the shuffle.

Outputs go through `foreachBatch` into folders named by checkpoint and batch id. A batch that
is replayed after a failure rewrites exactly its own folder, and the checkpoint commits
the batch after the write, so restarts neither lose nor double rows. Several streams, each
with its own checkpoint, may share a result folder: readers add their results up. Each stream
deduplicates its own records only, so streams that share a folder should read different files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admitflow.functions import exprs as X
from admitflow.operators.materialize import broadcast_if_small
from admitflow.plans import analyses, cleaning
from admitflow.schema import ADMISSION_COLUMNS, EXTRACT_LINEAGE, RAW_COLUMNS
from admitflow.sources import warehouse

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in RAW_COLUMNS],
    ]
)

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider already.

    The provider is fixed when a checkpoint is first written, so call this before
    starting a query on a new checkpoint. Micro-batches save the changes of the state, not all
    of it, unless the session says otherwise."""
    current = spark.conf.get(_STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB)
    if _CHANGELOG_CONF not in spark.conf.getAll:
        spark.conf.set(_CHANGELOG_CONF, "true")


def read_extract_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract records as a stream of Parquet files arriving in `landing_dir`."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*EXTRACT_LINEAGE, *RAW_COLUMNS)


def drop_nearby_copies(records: DataFrame) -> DataFrame:
    """The records with equal rows of one Arrow batch reduced to one. It takes no shuffle and no
    state, and leaves a record sent a million times to the deduplication about a hundred times."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([]).to_batches()

    return records.mapInArrow(distinct, records.schema)


def deduplicated_records(stream: DataFrame) -> DataFrame:
    """Normalised records, each distinct record once over the whole stream."""
    return drop_nearby_copies(cleaning.normalized_records(stream)).dropDuplicates(ADMISSION_COLUMNS)


def cleaned_rows(stream: DataFrame) -> DataFrame:
    """The typed admission rows of the valid deduplicated records of a stream."""
    return cleaning.typed_admissions(deduplicated_records(stream).where(~cleaning.breaks_contract()))


def _batch_folder(path: str, name: str, batch_id: int) -> str:
    return os.path.join(path, f"{warehouse.LOAD_ID}={name}-{batch_id:012d}")


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a checkpoint keeps: the same after a restart, another for another checkpoint."""
    kept = spark.read.text(os.path.join(checkpoint, "metadata")).first()[0]
    return json.loads(kept)["id"]


def _load_name(spark: SparkSession, name: str, checkpoint: str) -> str:
    """The query's name with its checkpoint's id, so loads of one name never replace each
    other's folders."""
    return f"{name}-{_stream_id(spark, checkpoint)}"


def _start(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_extract_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    name: str = "extract_load",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean arriving extract files and append each new valid record to the table; set the
    invalid ones aside with their reasons under `rejects_path`.

    With the default trigger the query loads every file that has arrived and stops, so
    running it again after more files land loads exactly those (a restartable batch load);
    with `processing_time` it keeps running. Which files are loaded is recorded in the
    checkpoint and committed together with the batch's rows."""
    use_rocksdb_state_store(spark)
    records = deduplicated_records(read_extract_stream(spark, landing_dir, max_files_per_trigger))
    # Typed rows, and beside them the record as sent where it is invalid: one kept copy of a batch
    # serves the contract check and both writes.
    rejected = F.when(cleaning.breaks_contract(), F.struct(*ADMISSION_COLUMNS, cleaning.contract_reasons().alias("reasons")))
    records = cleaning.typed_admissions(records, rejected.alias("rejected"))

    def write(batch: DataFrame, batch_id: int) -> None:
        load = _load_name(spark, name, checkpoint)
        batch = batch.persist()
        valid = batch.where(F.col("rejected").isNull()).drop("rejected")
        warehouse.check_batch(valid)
        warehouse.append(valid, table_path, load_id=f"{load}-{batch_id:012d}", check=False)
        batch.where(F.col("rejected").isNotNull()).select("rejected.*").write.mode("overwrite").parquet(_batch_folder(rejects_path, load, batch_id))
        batch.unpersist()

    return _start(records, write, checkpoint, name, processing_time=processing_time)


def _snapshot_folder(spark: SparkSession, result_path: str, checkpoint: str, batch_id: int) -> str:
    return os.path.join(result_path, f"stream_id={_stream_id(spark, checkpoint)}", f"batch_id={batch_id}")


def _snapshot_writer(spark: SparkSession, result_path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_snapshot_folder(spark, result_path, checkpoint, batch_id))

    return write


def _added_up(results: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from the results of several streams; all other columns are totals."""
    totals = [f for f in results.schema if f.name not in {*keys, "stream_id", "batch_id"}]
    return results.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals])


MONTH = ["admission_year", "admission_month"]


def latest_snapshot(spark: SparkSession, result_path: str, keys: list[str] | None = None) -> DataFrame:
    """The current result of a streaming aggregation that writes it whole with every batch: the
    newest snapshot of each stream that writes to the folder, added up per key."""
    snapshots = spark.read.parquet(result_path)
    newest = snapshots.groupBy("stream_id").agg(F.max("batch_id").alias("batch_id")).collect()  # a row per checkpoint
    current = F.lit(False)
    for stream in newest:
        current |= (F.col("stream_id") == stream.stream_id) & (F.col("batch_id") == stream.batch_id)
    return _added_up(snapshots.where(current), keys or MONTH)


def start_monthly_volume(
    spark: SparkSession,
    landing_dir: str,
    result_path: str,
    checkpoint: str,
    name: str = "monthly_volume",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running admissions and billing per admission month over the cleaned stream. Late
    records count in their admission month. The aggregation state is checkpointed; each
    batch writes the complete current result as a new snapshot under `result_path`."""
    use_rocksdb_state_store(spark)
    rows = cleaned_rows(read_extract_stream(spark, landing_dir, max_files_per_trigger))
    monthly = rows.groupBy(
        F.year("date_of_admission").alias("admission_year"),
        F.month("date_of_admission").alias("admission_month"),
    ).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        X.money_total("billing_amount").alias("total_billing"),
    )
    return _start(monthly, _snapshot_writer(spark, result_path, checkpoint), checkpoint, name, "complete", processing_time=processing_time)


HOSPITAL_DAY = ["hospital", "date_of_admission"]


def start_hospital_daily_admissions(
    spark: SparkSession,
    landing_dir: str,
    result_path: str,
    checkpoint: str,
    name: str = "hospital_daily_admissions",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Admissions and emergencies per hospital and admission day over the cleaned stream.

    The aggregation combines partially before its shuffle, so the hospital carrying a
    tenth of the traffic sends one partial row per task and day, not its records. The
    query runs in update mode: a micro-batch writes only the (hospital, day) cells it
    changed, with their new totals, so its output grows with the batch rather than with
    the history of every hospital and day. `current_cells` reads the result."""
    use_rocksdb_state_store(spark)
    rows = cleaned_rows(read_extract_stream(spark, landing_dir, max_files_per_trigger))
    daily = rows.groupBy(*HOSPITAL_DAY).agg(
        F.count(F.lit(1)).alias("admissions"),
        X.count_equal("admission_type", "Emergency").alias("emergency_admissions"),
    )
    return _start(daily, _snapshot_writer(spark, result_path, checkpoint), checkpoint, name, "update", processing_time=processing_time)


def current_cells(spark: SparkSession, result_path: str, keys: list[str] | None = None) -> DataFrame:
    """The current result of an update-mode aggregation: for each key and stream, the values
    written by the newest micro-batch that changed it (one grouped pass over the written
    changes), added up over the streams that write to the folder."""
    keys = keys or HOSPITAL_DAY
    changes = spark.read.parquet(result_path)
    values = [c for c in changes.columns if c not in {*keys, "stream_id", "batch_id"}]
    newest = changes.groupBy(*keys, "stream_id").agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_newest"))
    return _added_up(newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values]), keys)


_PEER = ["medical_condition", "admission_type"]


def start_billing_anomalies(
    spark: SparkSession,
    landing_dir: str,
    work_path: str,
    checkpoint: str,
    name: str = "billing_anomalies",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep what billing anomalies need up to date as files arrive: the cleaned rows
    (under `work_path/rows`, each batch sorted by bill so Parquet statistics let the
    anomaly scan skip row groups) and exact per-peer-group sums (under
    `work_path/stats`, one small snapshot per batch, merged with the previous one).
    `anomalies(spark, work_path)` then gives the current anomalies."""
    use_rocksdb_state_store(spark)
    rows = cleaned_rows(read_extract_stream(spark, landing_dir, max_files_per_trigger))
    rows_path = os.path.join(work_path, "rows")
    stats_path = os.path.join(work_path, "stats")

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = _snapshot_folder(spark, stats_path, checkpoint, batch_id)
        batch = batch.persist()
        batch.sortWithinPartitions("billing_amount").write.mode("overwrite").parquet(_batch_folder(rows_path, _load_name(spark, name, checkpoint), batch_id))
        bill = F.col("billing_amount").cast("decimal(12,2)")
        added = batch.groupBy(*_PEER).agg(
            F.count(bill).alias("bills"),
            F.sum(bill).alias("bill_sum"),
            F.sum(bill * bill).alias("bill_square_sum"),
        )
        merged = added
        previous = _stats_before(spark, os.path.dirname(snapshot), batch_id)
        if previous is not None:
            merged = previous.unionByName(added).groupBy(*_PEER).agg(
                F.sum("bills").alias("bills"),
                F.sum("bill_sum").cast("decimal(22,2)").alias("bill_sum"),
                F.sum("bill_square_sum").cast("decimal(38,4)").alias("bill_square_sum"),
            )
        merged.select(
            *_PEER,
            F.col("bills").cast("long").alias("bills"),
            F.col("bill_sum").cast("decimal(22,2)").alias("bill_sum"),
            F.col("bill_square_sum").cast("decimal(38,4)").alias("bill_square_sum"),
        ).write.mode("overwrite").parquet(snapshot)
        batch.unpersist()

    return _start(rows, write, checkpoint, name, processing_time=processing_time)


def _stats_before(spark: SparkSession, stats_path: str, batch_id: int) -> DataFrame | None:
    """The newest per-group sums written by an earlier batch of the same stream, if any."""
    try:
        snapshots = spark.read.parquet(stats_path)
    except AnalysisException:  # no snapshot written yet
        return None
    earlier = snapshots.where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def anomalies(spark: SparkSession, work_path: str, z: float = 2.0, tolerance: float = 1e-9) -> DataFrame:
    """Billing anomalies over the rows loaded so far by `start_billing_anomalies`, against
    the latest peer-group sums: the same rows, columns and order as the batch analysis.

    The sample deviation comes from exact decimal sums, sqrt((n·Σx² − (Σx)²) / (n(n−1))).
    The smallest threshold over all groups is pushed down to the Parquet scan."""
    stats = latest_snapshot(spark, os.path.join(work_path, "stats"), _PEER)
    n = F.col("bills").cast("decimal(20,0)")
    # The numerator is exact; dividing it as a decimal would keep six places only.
    spread = (n * F.col("bill_square_sum") - F.col("bill_sum") * F.col("bill_sum")).cast("double")
    variance = F.try_divide(spread, (n * (n - F.lit(1))).cast("double"))
    stats = stats.select(
        *_PEER,
        X.exact_mean(F.col("bill_sum"), F.col("bills")).alias("_mean"),
        X.round_ratio(F.col("bill_sum"), F.col("bills"), 2).alias("condition_avg"),
        F.sqrt(variance).alias("_sd"),
    ).where(F.col("_sd") > 0)
    floor = stats.agg(F.min(F.col("_mean").cast("double") + F.lit(z) * F.col("_sd"))).first()[0]
    rows = warehouse.read_table(spark, os.path.join(work_path, "rows"))
    if floor is not None:
        # A decimal(10,2) literal keeps the comparison on the raw column, so it reaches the scan.
        bound = Decimal(min(max(floor - 1.0, -99_999_999.0), 99_999_999.0)).quantize(Decimal("0.01"))
        rows = rows.where(F.col("billing_amount") > F.lit(bound).cast("decimal(10,2)"))
    scored = (
        rows.where(F.col("billing_amount").isNotNull())
        .join(broadcast_if_small(stats), _PEER, "inner")
        .withColumn("_z", F.try_divide((F.col("billing_amount") - F.col("_mean")).cast("double"), F.col("_sd")))
        .where(F.col("_z") > F.lit(z + tolerance))
    )
    return analyses.anomaly_report(scored).orderBy(F.desc("z_score"))
