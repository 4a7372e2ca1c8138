"""Loads side by side, exact limits at great size, odd raw text, and what cleaning jobs write.

All records are made up, the corrupted ones on purpose."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from admitflow import jobs
from admitflow.functions import exprs as X
from admitflow.functions.raw import is_plain_numeral
from admitflow.functions.text import normalized_name
from admitflow.operators.ranking import rank_lookup
from admitflow.plans import analyses, loading, profiles
from admitflow.sources import warehouse
from admitflow.sources.csv_lines import parse_extract_lines
from admitflow.streaming import extract_stream as S
from tests.builders import admission, admissions
from tests.conftest import assert_same_rows, data_dir
from tests.test_csv_lines import HEADER, REORDERED, csv_text, made_up_line
from tests.test_raw_and_cleaning import extract, raw_record


def test_loads_of_one_name_with_separate_checkpoints_keep_all_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    for part, names in enumerate(["abc", "d"]):
        landing = str(tmp_path / f"landing{part}")
        extract(spark, [raw_record(i + 2, name=n) for i, n in enumerate(names)]).write.parquet(os.path.join(landing, "wave"))
        S.start_extract_load(spark, os.path.join(landing, "*"), table, str(tmp_path / "rejects"), str(tmp_path / f"ckpt{part}")).awaitTermination()
    assert sorted(r["name"] for r in warehouse.read_table(spark, table).collect()) == list("abcd")


def test_streamed_anomalies_in_a_group_that_hardly_varies(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    rows = [raw_record(i + 2, name=f"P{i}", billing_amount="100.00") for i in range(300)] + [raw_record(900, name="Q", billing_amount="100.01")]
    extract(spark, rows).write.parquet(os.path.join(landing, "wave"))
    S.start_billing_anomalies(spark, os.path.join(landing, "*"), work, str(tmp_path / "ckpt")).awaitTermination()
    batch = analyses.billing_anomalies(admissions(spark, [admission(name="x", bill="100.00")] * 300 + [admission(name="Q", bill="100.01")])).collect()
    streamed = S.anomalies(spark, work).collect()
    assert [r["name"] for r in streamed] == ["Q"] and [r["z_score"] for r in streamed] == [r["z_score"] for r in batch]


def test_ratios_hold_for_a_hospital_with_a_billion_admissions(spark):
    n = 10**9
    row = spark.createDataFrame([(n * 25_000, n, n * 15, n)], "bills long, n_bills long, days long, n_days long")
    assert str(row.select(X.ratio_of_means(*map(F.col, ("bills", "n_bills", "days", "n_days")), 2)).first()[0]) == "1666.67"
    assert dict(rank_lookup(spark.range(3), "id").dtypes)["rank"] == "bigint"


def test_line_ends_inside_fields(spark):
    row = spark.createDataFrame([("45\n", "45", "Ann\u0085")], "a string, b string, name string")
    got = row.select(is_plain_numeral("a"), is_plain_numeral("b"), normalized_name(F.col("name"))).first()
    assert tuple(got) == (False, True, "ann")
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, csv_text(made_up_line(1)) + "\r\r")]
    parsed = parse_extract_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string"))
    assert parsed.records.count() + parsed.malformed.count() == 1


@pytest.mark.parametrize("layouts", [[HEADER], [HEADER, ",".join(REORDERED)]])
def test_a_file_without_a_header_fails(spark, layouts):
    lines = [(f"{i}.csv", 1, header) for i, header in enumerate(layouts)] + [("none.csv", 2, csv_text(made_up_line(1)))]
    with pytest.raises(ValueError, match="none.csv"):
        parse_extract_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string"))


def test_full_refresh_takes_a_name_with_a_line_end(spark, tmp_path):
    rows = [raw_record(i + 2, name=n, billing_amount=str(100 + i)) for i, n in enumerate(["two\nlines", "plain", "plain"])]
    summary = loading.full_refresh(spark, extract(spark, rows), str(tmp_path / "run"))
    counts = {r["analysis"]: r["rows"] for r in summary.collect()}
    assert len(counts) == 10 and counts["risk_segmentation"] == 3 and counts["repeat_patients"] == 1
    assert warehouse.read_csv(spark, str(tmp_path / "run/cleaned_csv")).where("name = 'two\\nlines'").count() == 1


def test_null_profile_of_an_empty_table_lists_all_columns(spark):
    assert [tuple(r)[1:] for r in profiles.column_null_profile(admissions(spark, [])).collect()] == [(0, 0)] * 14


def test_readmissions_within_days(spark):
    day = datetime.date(2023, 1, 10)
    stays = [("A", 0, "H"), ("A", 0, "K"), ("A", 30, "H"), ("A", 61, "H"), ("B", 0, "H"), ("B", 0, "H")]
    rows = [admission(name=n, date_of_admission=day + datetime.timedelta(days=d), hospital=h) for n, d, h in stays]
    got = {r["hospital"]: (r["admissions"], r["readmissions"]) for r in profiles.readmission_within_days(admissions(spark, rows)).collect()}
    assert got == {"H": (5, 1), "K": (1, 1)}


def test_cleaning_jobs_write_their_outputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda spark, name: str(tmp_path / name))
    folder = data_dir("sf0.001")
    for name in ("clean_extract", "clean_csv_files"):
        rows = getattr(jobs, name)(spark, folder)
        assert_same_rows(warehouse.read_csv(spark, str(tmp_path / name / "cleaned_csv")).collect(), rows.collect())
        assert spark.read.parquet(str(tmp_path / name / "rejects")).where(F.size("reasons") == 0).count() == 0
    jobs.csv_extract_scan(spark, folder)
    for name in ("csv_extract_scan", "clean_csv_files"):
        assert glob.glob(str(tmp_path / name / "malformed_lines/*.parquet"))
        assert {"file_name", "line_number"} < set(spark.read.parquet(str(tmp_path / name / "malformed_lines")).columns)
