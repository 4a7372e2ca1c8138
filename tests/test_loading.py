"""Loads into a Parquet admissions table: contract gate, appends, merge, CSV round trip."""

from __future__ import annotations

import datetime

import pytest

from admitflow.plans import loading
from admitflow.sources import warehouse
from tests.builders import admission, admissions
from tests.conftest import assert_same_rows
from tests.test_raw_and_cleaning import extract, raw_record


def test_append_twice_doubles_rows(spark, tmp_path):
    batch = admissions(spark, [admission(name="A"), admission(name="B")])
    table = str(tmp_path / "t")
    warehouse.append(batch, table)
    warehouse.append(batch, table)
    assert warehouse.read_table(spark, table).count() == 4


def test_bad_batch_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    warehouse.append(admissions(spark, [admission()]), table)
    bad = admissions(spark, [admission(name="ok"), admission(name=None)])
    with pytest.raises(warehouse.ContractViolation):
        warehouse.append(bad, table)
    assert warehouse.read_table(spark, table).count() == 1


def test_append_matches_columns_by_name(spark, tmp_path):
    batch = admissions(spark, [admission(name="A")])
    shuffled = batch.select(*reversed(batch.columns))
    table = str(tmp_path / "t")
    warehouse.append(shuffled, table)
    assert_same_rows(warehouse.read_table(spark, table).collect(), batch.collect())


def test_load_and_merge(spark, tmp_path):
    table = str(tmp_path / "t")
    existing = admissions(spark, [admission(name="Old", age=40, gender="Male", blood_type="O+", doctor="Dr Test", hospital="Test Hospital",
                                            date_of_admission=datetime.date(2023, 1, 5), stay=4, bill="100.00",
                                            insurance_provider="Test Insurer", admission_type="Urgent")])
    warehouse.append(existing, table, check=False)
    raw = extract(spark, [raw_record(2, name="Old"), raw_record(3, name="New"), raw_record(4, name="New", room_number="9")])
    merged = loading.merge_new_admissions(spark, raw, table)
    assert sorted(r.name for r in merged.collect()) == ["New", "Old"]
    again = loading.merge_new_admissions(spark, raw, table)
    assert again.count() == 2
    loaded = loading.load_extract(spark, raw, table)
    assert sorted(r.name for r in loaded.collect()) == ["New", "New", "Old", "Old"]
    present = loading.already_loaded_records(warehouse.read_table(spark, table), raw).collect()
    assert sorted((r.name, r.existing_copies) for r in present) == [("New", 2), ("Old", 2)]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    rows = [
        admission(name='Lee, "Kim"'),
        admission(name="  spaced  ", medication=None, bill=None, stay=None),
        admission(name="Zoë Ångström", insurance_provider=None),
    ]
    df = admissions(spark, rows)
    path = str(tmp_path / "csv")
    warehouse.write_csv(df, path)
    assert_same_rows(warehouse.read_csv(spark, path).collect(), df.collect())
    with pytest.raises(Exception):
        warehouse.write_csv(df, path)


def test_cleaning_job_writes_rows_and_rejects(spark, tmp_path):
    raw = extract(spark, [raw_record(2), raw_record(3, age="abc")])
    out = loading.run_cleaning_job(raw, str(tmp_path / "clean"), str(tmp_path / "rejects"))
    assert warehouse.read_csv(spark, out.cleaned_csv).count() == 1
    rejects = spark.read.parquet(out.rejects).collect()
    assert [r.reasons for r in rejects] == [["age:not_a_number"]]


def test_a_published_run_replaces_the_one_before(spark, tmp_path):
    folder = str(tmp_path / "out")
    loading.publish_cleaning_job(extract(spark, [raw_record(2), raw_record(3, age="abc")]), folder)
    loading.publish_cleaning_job(extract(spark, [raw_record(2, name="Second Run")]), folder)
    current = loading.current_cleaning(spark, folder)
    assert [r["name"] for r in current.rows.collect()] == ["Second Run"]
    assert spark.read.parquet(current.rejects).count() == 0


def test_new_table_starts_empty(spark, tmp_path):
    path = warehouse.new_table(spark, str(tmp_path))
    assert warehouse.read_table(spark, path).count() == 0
    warehouse.append(admissions(spark, [admission()]), path)
    assert warehouse.read_table(spark, path).count() == 1
    assert warehouse.new_table(spark, str(tmp_path)) != path


def test_raw_csv_files_read_from_storage(spark, tmp_path):
    from admitflow.plans import cleaning
    from admitflow.sources.csv_files import read_extract_csv
    from tests.test_csv_lines import HEADER, csv_text, made_up_line

    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + "\n" + "\n".join(csv_text(made_up_line(i, name=f"P{i}, Jr")) for i in range(5)) + "\n")
    (folder / "b.csv").write_text(HEADER + "\n" + csv_text(made_up_line(9, bill="NaN")) + "\nshort,line\n" + ",".join("long" * 4) + "\n")
    parsed = read_extract_csv(spark, str(folder))
    records = parsed.records
    assert records.count() == 6 == len(records.select("name").collect())
    assert [(r["file_name"][-5:], r["line"]) for r in parsed.malformed.orderBy("line").collect()] == [("b.csv", ",".join("long" * 4)), ("b.csv", "short,line")]
    assert records.where("billing_amount IS NULL").count() == 1
    assert cleaning.clean_extract(records).count() == 6
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "c.csv").write_text(HEADER.replace(",Room Number", "") + "\n" + ",".join(["x"] * 14) + "\n")
    with pytest.raises(Exception):
        read_extract_csv(spark, str(bad)).records.collect()


def test_large_batches_take_the_shuffle_path(spark, tmp_path):
    from admitflow.operators.materialize import broadcast_if_small
    from admitflow.plans.loading import rows_like

    table = admissions(spark, [admission(name=n) for n in ("A", "B", "C")])
    batch = admissions(spark, [admission(name="B"), admission(name="Z")])
    small = rows_like(table, batch)
    large = rows_like(table, batch, max_broadcast_rows=0)
    assert [r.name for r in small.collect()] == [r.name for r in large.collect()] == ["B"]
    assert "Broadcast" not in str(broadcast_if_small(batch, 1)._jdf.queryExecution().logical())


def test_row_digest_tells_rows_apart(spark):
    from admitflow.operators.rows import row_digest

    rows = [("a", None, 1), (None, "a", 1), ("a", "", 1), ("", "a", 1), ("a", "a", 1), ("a", "a", None), (None, None, None), ("aa", "", 1)]
    table = spark.createDataFrame([*rows, *rows], "x string, y string, z int")
    assert table.select(row_digest(["x", "y", "z"])).distinct().count() == len(rows)


def test_already_loaded_rows_are_counted_by_digest(spark):
    """Copies are counted, and of the table only digests go through a shuffle."""
    from admitflow.plans import cleaning

    raw = extract(spark, [raw_record(2, name="Old"), raw_record(3, name="New")])
    old = cleaning.clean_extract(raw).where("name = 'Old'")
    found = loading.already_loaded_records(old.unionByName(old), raw)
    assert [(r.name, r.existing_copies) for r in found.collect()] == [("Old", 2)]
