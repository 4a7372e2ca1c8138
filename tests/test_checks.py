"""Labelled checks: the boolean form used to filter and the label array used to report."""

from __future__ import annotations

from pyspark.sql import functions as F

from admitflow.functions.exprs import any_check, check_labels
from admitflow.plans import cleaning


def _checks():
    return [
        (F.col("a") > 5, "z:big"),
        (F.col("b").isNull(), "b:missing"),
        (F.col("a") < 0, "a:negative"),
        (F.col("a") > 7, "a:huge"),
    ]


def test_labels_sorted_null_condition_does_not_hold(spark):
    rows = [(1, 10, "x"), (2, None, "x"), (3, 9, None), (4, -1, None), (5, 3, "x")]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    got = {
        r.k: (r.fails, list(r.labels))
        for r in df.select("k", any_check(_checks()).alias("fails"), check_labels(_checks()).alias("labels")).collect()
    }
    assert got == {
        1: (True, ["a:huge", "z:big"]),
        2: (False, []),
        3: (True, ["a:huge", "b:missing", "z:big"]),
        4: (True, ["a:negative", "b:missing"]),
        5: (False, []),
    }


def test_cleaning_filter_stays_in_generated_code(spark):
    # Made-up raw records: one valid, one with an unparseable age.
    header = ["name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital",
              "insurance_provider", "billing_amount", "room_number", "admission_type", "discharge_date", "medication",
              "test_results"]
    good = ["Ann", "40", "Female", "A+", "Asthma", "2024-01-02", "Dr X", "H1", "Aetna", "10.5", "101", "Urgent",
            "2024-01-05", "Aspirin", "Normal"]
    bad = list(good)
    bad[1] = "forty"
    df = spark.createDataFrame([good, bad], ", ".join(f"{h} string" for h in header))
    cleaned = cleaning.clean_records(df)
    assert cleaned.rows.count() == 1
    assert [list(r.reasons) for r in cleaned.rejects.collect()] == [["age:not_a_number"]]
    plan = cleaned.rows._jdf.queryExecution().executedPlan().toString()
    assert "CodegenFallback" not in plan
    assert "lambdafunction" not in plan.lower()


def test_validity_is_tested_after_deduplication(spark):
    # Made-up raw records; two copies differ only in room and in how the bill is written.
    header = ["name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital",
              "insurance_provider", "billing_amount", "room_number", "admission_type", "discharge_date", "medication",
              "test_results"]
    first = ["Bo", "51", "Male", "O-", "Flu", "2023-03-01", "Dr Y", "H2", "Cigna", "20.50", "7", "Elective",
             "2023-03-04", "Ibuprofen", "Abnormal"]
    second = list(first)
    second[9], second[10] = "20.5", "8"
    df = spark.createDataFrame([first, second], ", ".join(f"{h} string" for h in header))
    rows = cleaning.clean_extract(df)
    assert rows.count() == 1
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregate = next(i for i, line in enumerate(plan) if "Aggregate" in line)
    assert not any("Filter" in line for line in plan[aggregate:])
