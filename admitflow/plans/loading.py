"""Load jobs: append cleaned extract rows to the admissions table, merge only new rows,
find rows already loaded, and the end-to-end refresh.

All of them take raw extract records, clean them with `cleaning.clean_records`, and write
through `sources.warehouse`, which checks the table contract before writing anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators.materialize import broadcast_if_small, materialize
from admitflow.operators.rows import anti_join_rows, null_safe_match, row_counts, row_digest
from admitflow.plans import analyses, cleaning
from admitflow.schema import ADMISSION_COLUMNS
from admitflow.sources import warehouse


def load_extract(spark: SparkSession, extract: DataFrame, table_path: str) -> DataFrame:
    """Clean a batch of extract records and append every cleaned row to the table (as a
    multiset: nothing is matched against existing rows, so a second run appends again).
    Returns the table after the load."""
    warehouse.append(cleaning.clean_extract(extract), table_path)
    return warehouse.read_table(spark, table_path)


def merge_new_admissions(spark: SparkSession, extract: DataFrame, table_path: str) -> DataFrame:
    """Idempotent load: append one copy of each distinct cleaned row that the table does not
    already hold (all 14 columns equal, null equal to null). Existing rows are never updated
    or deleted, and running the merge again appends nothing. Returns the merged table."""
    cleaned = materialize(cleaning.clean_extract(extract).distinct())
    existing = rows_like(warehouse.read_table(spark, table_path), cleaned)
    # Computed once and cut from the table it was compared with, before writing into it.
    new_rows = materialize(anti_join_rows(cleaned, existing, ADMISSION_COLUMNS))
    if not new_rows.isEmpty():
        warehouse.append(new_rows, table_path)
    return warehouse.read_table(spark, table_path)


def rows_like(table: DataFrame, batch: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """The rows of `table` equal (all 14 columns, null-safe) to some row of `batch`.

    A load batch is usually small next to the table. The admission-date range of the batch
    is pushed to the table scan. When the batch has at most `max_broadcast_rows` rows it is
    broadcast after that count, so the table is scanned once and never shuffled; a larger
    batch is joined with a shuffle."""
    first, last = batch.agg(F.min("date_of_admission"), F.max("date_of_admission")).first()
    if first is None:
        return table.limit(0)
    candidates = table.where(F.col("date_of_admission").between(F.lit(first), F.lit(last)))
    keys = broadcast_if_small(batch.select(*ADMISSION_COLUMNS), max_broadcast_rows)
    return candidates.join(keys, null_safe_match(candidates, keys, ADMISSION_COLUMNS), "left_semi")


def already_loaded_records(admissions: DataFrame, extract: DataFrame) -> DataFrame:
    """Distinct cleaned rows that the table already holds, with the number of copies there.

    Rows are matched and counted by a digest of all their columns, so of the table only digests are
    sent between tasks, once, and none but those of the batch's own rows when the batch is small."""
    cleaned = materialize(cleaning.clean_extract(extract).distinct().withColumn("_row", row_digest(ADMISSION_COLUMNS)))
    first, last = cleaned.agg(F.min("date_of_admission"), F.max("date_of_admission")).first()
    table = warehouse.table_rows(admissions).where(F.col("date_of_admission").between(F.lit(first), F.lit(last))).select(row_digest(ADMISSION_COLUMNS).alias("_row"))
    same = table.join(broadcast_if_small(cleaned.select("_row"), max_rows=200_000), "_row", "left_semi")
    copies = row_counts(same, ["_row"], "existing_copies")
    return cleaned.join(copies, "_row").select(*ADMISSION_COLUMNS, "existing_copies")


@dataclass
class CleaningOutput:
    """The cleaned rows, and where the cleaning job wrote them (CSV) and its rejects (Parquet)."""

    rows: DataFrame
    cleaned_csv: str
    rejects: str


def run_cleaning_job(extract: DataFrame, cleaned_csv: str, rejects: str, date_formats: Mapping[str, str] | None = None) -> CleaningOutput:
    """The cleaning job as a batch job: writes the cleaned rows as header CSV (no index)
    and the records set aside, with their reasons, as Parquet, both to new folders.

    The extract is parsed and deduplicated once; rows and rejects are split from the stored result."""
    result = cleaning.split_records(materialize(cleaning.distinct_records(extract, date_formats)))
    warehouse.write_csv(result.rows, cleaned_csv)
    result.rejects.write.mode("errorifexists").parquet(rejects)
    return CleaningOutput(rows=result.rows, cleaned_csv=cleaned_csv, rejects=rejects)


def publish_cleaning_job(
    extract: DataFrame, folder: str, date_formats: Mapping[str, str] | None = None, run: str | None = None
) -> CleaningOutput:
    """Runs the cleaning job into the new folder `run`, by default one under `folder`, and then names that run the current
    one, so its output replaces that of the run before for everyone who reads `current_cleaning`. An
    unfinished run is never current, and earlier runs stay for readers that still use them."""
    run = run or f"{folder}/{warehouse.new_load_id()}"
    output = run_cleaning_job(extract, f"{run}/cleaned_csv", f"{run}/rejects", date_formats)
    named = extract.sparkSession.range(1, numPartitions=1).select(
        F.current_timestamp().alias("published_at"), F.lit(output.cleaned_csv).alias("cleaned_csv"), F.lit(output.rejects).alias("rejects")
    )
    named.write.mode("append").parquet(f"{folder}/published")
    return output


def current_cleaning(spark: SparkSession, folder: str) -> CleaningOutput:
    """The output of the last run that `publish_cleaning_job` finished under `folder`."""
    last = spark.read.parquet(f"{folder}/published").orderBy(F.desc("published_at")).first()
    return CleaningOutput(rows=warehouse.read_csv(spark, last["cleaned_csv"]), cleaned_csv=last["cleaned_csv"], rejects=last["rejects"])


ANALYSES = {
    "billing_anomalies": analyses.billing_anomalies,
    "risk_segmentation": analyses.risk_segmentation,
    "doctor_scorecard": analyses.doctor_scorecard,
    "insurer_coverage": analyses.insurer_coverage,
    "monthly_trend": analyses.monthly_trend,
    "repeat_patients": analyses.repeat_patients,
    "hospital_efficiency": analyses.hospital_efficiency,
    "medication_effectiveness": analyses.medication_effectiveness,
    "demographic_matrix": analyses.demographic_matrix,
    "blood_type_concentration": analyses.blood_type_concentration,
}


def full_refresh(spark: SparkSession, extract: DataFrame, work_dir: str, output: str = "parquet") -> DataFrame:
    """End to end: a fresh empty table under `work_dir`, the cleaning job (cleaned CSV and
    rejects), a load of the cleaned rows into the table, and the ten analyses written under
    `work_dir/analyses/<name>`. Returns one row per analysis with its row count and path.

    `work_dir` must be a new folder: the job creates everything in it and replaces nothing."""
    cleaned = run_cleaning_job(extract, f"{work_dir}/cleaned_csv", f"{work_dir}/rejects")
    table = warehouse.new_table(spark, work_dir)
    warehouse.append(cleaned.rows, table)
    reloaded = warehouse.read_table(spark, table)
    written = []
    for name, analysis in ANALYSES.items():
        target = f"{work_dir}/analyses/{name}"
        analysis(reloaded).write.format(output).save(target)
        written.append((name, target))
    summary = spark.createDataFrame(written, "analysis string, path string")
    counts = [
        spark.read.format(output).load(path).select(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("rows"))
        for name, path in written
    ]
    totals = counts[0]
    for more in counts[1:]:
        totals = totals.unionByName(more)
    return summary.join(totals, "analysis").select("analysis", "rows", "path")


ALREADY_LOADED_RECORDS_SQL = "WITH cleaned AS (WITH " + cleaning.CLEAN_EXTRACT_SQL.strip().removeprefix("WITH ") + """)
, copies AS (SELECT *, count(*) AS existing_copies FROM admissions GROUP BY ALL)
SELECT c.* FROM (SELECT DISTINCT * FROM cleaned) d
JOIN copies c
  ON  d.name IS NOT DISTINCT FROM c.name AND d.age IS NOT DISTINCT FROM c.age
  AND d.gender IS NOT DISTINCT FROM c.gender AND d.blood_type IS NOT DISTINCT FROM c.blood_type
  AND d.medical_condition IS NOT DISTINCT FROM c.medical_condition
  AND d.date_of_admission IS NOT DISTINCT FROM c.date_of_admission
  AND d.doctor IS NOT DISTINCT FROM c.doctor AND d.hospital IS NOT DISTINCT FROM c.hospital
  AND d.insurance_provider IS NOT DISTINCT FROM c.insurance_provider
  AND d.billing_amount IS NOT DISTINCT FROM c.billing_amount
  AND d.admission_type IS NOT DISTINCT FROM c.admission_type
  AND d.discharge_date IS NOT DISTINCT FROM c.discharge_date
  AND d.medication IS NOT DISTINCT FROM c.medication AND d.test_results IS NOT DISTINCT FROM c.test_results
"""
