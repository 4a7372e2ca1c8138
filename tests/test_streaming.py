"""Streaming jobs over extract files landing in waves, with restarts, against batch results."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from admitflow.plans import analyses, cleaning
from admitflow.schema import ADMISSION_COLUMNS
from admitflow.sources import warehouse
from admitflow.streaming import extract_stream as S
from tests.conftest import assert_same_rows
from tests.test_raw_and_cleaning import extract, raw_record


def waves(spark):
    first = [raw_record(i, name=f"P{i % 7}", billing_amount=str(100 + i)) for i in range(2, 40)]
    late = [raw_record(2, name="P1", billing_amount="102", date_of_admission="2019-06-01")]
    second = [r[:1] + (r[1] + 100,) + (datetime.datetime(2023, 3, 1),) + r[3:] for r in first[:10]]  # repeats of earlier records
    second += [raw_record(i, name=f"Q{i}", billing_amount="120", age="70") for i in range(50, 60)]
    second += [raw_record(61, name="Outlier", billing_amount="9000")]
    return extract(spark, first + late), extract(spark, second)


def land(df, landing, wave):
    df.write.parquet(os.path.join(landing, f"wave-{wave}"))


def test_restartable_load_loads_each_record_once(spark, tmp_path):
    first, second = waves(spark)
    landing, table, run = (str(tmp_path / d) for d in ("landing", "table", "run"))
    glob = os.path.join(landing, "*")
    args = (spark, glob, table, os.path.join(run, "rejects"), os.path.join(run, "ckpt"))
    land(first, landing, 1)
    S.start_extract_load(*args, max_files_per_trigger=1).awaitTermination()
    land(second, landing, 2)
    S.start_extract_load(*args, max_files_per_trigger=1).awaitTermination()
    S.start_extract_load(*args).awaitTermination()  # nothing new: no change
    expected = cleaning.clean_extract(first.unionByName(second))
    assert_same_rows(warehouse.read_table(spark, table).collect(), expected.collect())


def test_streamed_aggregates_equal_batch(spark, tmp_path):
    first, second = waves(spark)
    landing = str(tmp_path / "landing")
    land(first, landing, 1)
    land(second, landing, 2)
    glob = os.path.join(landing, "*")
    cleaned = cleaning.clean_extract(first.unionByName(second))

    result = str(tmp_path / "monthly")
    S.start_monthly_volume(spark, glob, result, str(tmp_path / "c1"), max_files_per_trigger=1).awaitTermination()
    monthly = cleaned.groupBy(F.year("date_of_admission"), F.month("date_of_admission")).agg(
        F.count(F.lit(1)), F.sum("billing_amount").cast("decimal(38,2)")
    )
    assert_same_rows(S.latest_snapshot(spark, result).collect(), monthly.collect())

    daily = str(tmp_path / "daily")
    S.start_hospital_daily_admissions(spark, glob, daily, str(tmp_path / "c2"), max_files_per_trigger=1).awaitTermination()
    per_day = cleaned.groupBy("hospital", "date_of_admission").agg(
        F.count(F.lit(1)), F.count_if(F.col("admission_type") == "Emergency")
    )
    assert_same_rows(S.current_cells(spark, daily).collect(), per_day.collect())
    # Update mode: later batches rewrote only some cells, so the changes hold fewer rows
    # than one full copy of the result per batch would.
    changes = spark.read.parquet(daily)
    assert changes.select("batch_id").distinct().count() >= 2
    assert changes.count() < changes.select("batch_id").distinct().count() * per_day.count()

    state = str(tmp_path / "anomalies")
    S.start_billing_anomalies(spark, glob, state, str(tmp_path / "c3"), max_files_per_trigger=1).awaitTermination()
    assert_same_rows(S.anomalies(spark, state).collect(), analyses.billing_anomalies(cleaned).collect())
    assert S.anomalies(spark, state).count() > 0


def test_failed_batch_is_replayed_without_doubling(spark, tmp_path, monkeypatch):
    first, second = waves(spark)
    landing, table, run = (str(tmp_path / d) for d in ("landing", "table", "run"))
    land(first, landing, 1)
    land(second, landing, 2)
    glob = os.path.join(landing, "*")
    args = (spark, glob, table, os.path.join(run, "rejects"), os.path.join(run, "ckpt"))

    real_append = warehouse.append
    calls = []

    def append_then_fail(batch, path, load_id=None, check=True):
        written = real_append(batch, path, load_id, check)
        calls.append(load_id)
        if len(calls) == 2:
            raise RuntimeError("made-up failure after the second batch wrote its rows")
        return written

    monkeypatch.setattr(warehouse, "append", append_then_fail)
    query = S.start_extract_load(*args, max_files_per_trigger=1)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert len(calls) == 2
    monkeypatch.setattr(warehouse, "append", real_append)
    S.start_extract_load(*args, max_files_per_trigger=1).awaitTermination()
    expected = cleaning.clean_extract(first.unionByName(second))
    assert_same_rows(warehouse.read_table(spark, table).collect(), expected.collect())


def test_streams_with_own_checkpoints_share_a_result_folder(spark, tmp_path):
    first, second = waves(spark)
    fresh = second.where("name LIKE 'Q%' OR name = 'Outlier'")  # no record of the first wave
    cleaned = cleaning.clean_extract(first.unionByName(fresh))
    monthly, daily, state = (str(tmp_path / d) for d in ("monthly", "daily", "anomalies"))
    for number, records in enumerate((first, fresh)):
        landing = str(tmp_path / f"landing-{number}")
        land(records, landing, 1)
        args = lambda job: (str(tmp_path / f"checkpoint-{job}-{number}"),)
        glob = os.path.join(landing, "*")
        S.start_monthly_volume(spark, glob, monthly, *args("m")).awaitTermination()
        S.start_hospital_daily_admissions(spark, glob, daily, *args("d")).awaitTermination()
        S.start_billing_anomalies(spark, glob, state, *args("a")).awaitTermination()
    totals = cleaned.groupBy(F.year("date_of_admission"), F.month("date_of_admission")).agg(
        F.count(F.lit(1)), F.sum("billing_amount").cast("decimal(38,2)")
    )
    assert_same_rows(S.latest_snapshot(spark, monthly).collect(), totals.collect())
    assert S.current_cells(spark, daily).agg(F.sum("admissions")).first()[0] == cleaned.count()
    assert_same_rows(S.anomalies(spark, state).collect(), analyses.billing_anomalies(cleaned).collect())


def test_copies_of_one_record_are_dropped_before_the_shuffle(spark):
    records = spark.range(0, 30_000, numPartitions=2).selectExpr("CASE WHEN id % 3 > 0 THEN 'sent again' END AS name", "CAST(id % 2 AS STRING) AS age")
    left = S.drop_nearby_copies(records)
    assert left.count() <= 4 * 4  # four distinct rows in each of at most four Arrow batches
    assert_same_rows(left.distinct().collect(), records.distinct().collect())


def test_a_batch_is_kept_once(spark, tmp_path, monkeypatch):
    first, _ = waves(spark)
    land(first.unionByName(extract(spark, [raw_record(90, age="unknown")])), str(tmp_path / "landing"), 1)
    kept, frame = [], type(first)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    S.start_extract_load(spark, str(tmp_path / "landing" / "*"), table, rejects, str(tmp_path / "checkpoint")).awaitTermination()
    assert len(kept) == 1
    assert_same_rows(warehouse.read_table(spark, table).collect(), cleaning.clean_extract(first).collect())
    rejected = spark.read.parquet(rejects).drop(warehouse.LOAD_ID)
    assert rejected.columns == [*ADMISSION_COLUMNS, "reasons"]
    assert [(r.age, r.reasons) for r in rejected.collect()] == [("unknown", ["age:not_a_number"])]


def test_valid_rows_are_found_without_listing_reasons(spark):
    first, second = waves(spark)
    rows = S.cleaned_rows(first.unionByName(second))
    assert "concat_ws" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(rows.collect(), cleaning.clean_extract(first.unionByName(second)).collect())
