"""Raw-text rules of the cleaning job: missing values, numerals, dates, contract reasons."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admitflow.functions import raw as R
from admitflow.plans import cleaning
from admitflow.schema import MISSING_TOKENS, RAW_COLUMNS


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,key",
    [
        ("1.5", "1.5"),
        ("1.50", "1.5"),
        ("001.500", "1.5"),
        ("-0.0", "0"),
        ("0", "0"),
        ("000", "0"),
        ("-12.000", "-12"),
        ("12.010", "12.01"),
        ("1.", "1."),
        (".5", ".5"),
        ("$12,345.00", "$12,345.00"),
        ("62 ", "62 "),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_numeric_key(spark, text, key):
    assert one(spark, R.numeric_key, text) == key


@pytest.mark.parametrize("token", MISSING_TOKENS + [""])
def test_missing_tokens(spark, token):
    assert one(spark, R.present, token) is None


@pytest.mark.parametrize("text", ["n/a ", " NA", "Null", "none", "-"])
def test_not_missing(spark, text):
    assert one(spark, R.present, text) == text


@pytest.mark.parametrize(
    "text,cents",
    [
        ("99999999.994", Decimal("99999999.99")),
        ("99999999.995", None),
        ("1500.5", Decimal("1500.50")),
        ("-2.345", Decimal("-2.35")),
        ("2.3449999", Decimal("2.34")),
        ("0.005", Decimal("0.01")),
        ("-0.004", Decimal("0.00")),
    ],
)
def test_bill_rounding(spark, text, cents):
    assert one(spark, lambda c: R.bill_in_cents(R.numeric_key(c)), text) == cents


@pytest.mark.parametrize(
    "text,day",
    [("2021-02-28", datetime.date(2021, 2, 28)), ("2021-02-30", None), ("03/10/2024", None), ("10.03.2024", None), ("2021-2-3", None)],
)
def test_iso_dates(spark, text, day):
    assert one(spark, R.iso_date, text) == day


@pytest.mark.parametrize("text,age", [("45.7", 45), ("-3.9", -3), ("2147483647", 2147483647), ("2147483648", None)])
def test_age_truncation(spark, text, age):
    assert one(spark, lambda c: R.truncated_age(R.numeric_key(c)), text) == age


def raw_record(line_number: int, **fields):
    # A made-up raw extract record; every field is text as a sender would write it.
    values = {
        "name": "Test Patient",
        "age": "40",
        "gender": "Male",
        "blood_type": "O+",
        "medical_condition": "Asthma",
        "date_of_admission": "2023-01-05",
        "doctor": "Dr Test",
        "hospital": "Test Hospital",
        "insurance_provider": "Test Insurer",
        "billing_amount": "100.00",
        "room_number": "101",
        "admission_type": "Urgent",
        "discharge_date": "2023-01-09",
        "medication": "Aspirin",
        "test_results": "Normal",
    }
    values.update(fields)
    return ("incoming/test.csv", line_number, datetime.datetime(2023, 2, 1, 12, 0), *[values[c] for c in RAW_COLUMNS])


def extract(spark, records):
    schema = "file_name string, line_number bigint, received_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(records, schema)


BAD = {
    "name missing": dict(name="N/A"),
    "age missing": dict(age=None),
    "age text": dict(age="abc"),
    "impossible date": dict(date_of_admission="2020-02-30"),
    "long blood type": dict(blood_type="ABCDEFGHIJK"),
    "bill out of range": dict(billing_amount="99999999.995"),
}
GOOD = {
    "largest bill": dict(billing_amount="99999999.994"),
    "credit": dict(billing_amount="-250.00"),
    "negative age": dict(age="-2"),
    "discharge first": dict(discharge_date="2022-12-30"),
    "nullable empty": dict(insurance_provider="", billing_amount="NaN", discharge_date="null", medication="None", test_results="<NA>"),
    "quoted name": dict(name='Smith, "Jo"'),
    "padded name": dict(name="  Ann Lee "),
}


def test_contract_failures_and_passes(spark):
    records = [raw_record(i + 2, name=f"bad {k}", **v) if "name" not in v else raw_record(i + 2, **v) for i, (k, v) in enumerate(BAD.items())]
    good = [raw_record(100 + i, **({"name": f"good {k}"} | v)) for i, (k, v) in enumerate(GOOD.items())]
    df = extract(spark, records + good)
    violations = {r.line_number: r.reasons for r in cleaning.extract_contract_violations(df).collect()}
    assert sorted(violations) == list(range(2, 2 + len(BAD)))
    assert violations[2] == ["name:missing"]
    assert violations[3] == ["age:missing"]
    assert violations[4] == ["age:not_a_number"]
    assert violations[5] == ["date_of_admission:not_a_date"]
    assert violations[6] == ["blood_type:too_long"]
    assert violations[7] == ["billing_amount:out_of_range"]
    cleaned = {r.name: r for r in cleaning.clean_extract(df).collect()}
    assert set(cleaned) == {f"good {k}" for k in GOOD if "name" not in GOOD[k]} | {'Smith, "Jo"', "  Ann Lee "}
    assert cleaned["good largest bill"].billing_amount == Decimal("99999999.99")
    empty = cleaned["good nullable empty"]
    assert (empty.insurance_provider, empty.billing_amount, empty.discharge_date, empty.medication, empty.test_results) == (None,) * 5


def test_deduplication_rules(spark):
    base = dict(name="Dup Patient")
    records = [
        raw_record(2, **base),
        raw_record(3, **base, room_number="102"),  # only the room differs: removed
        raw_record(4, **base, billing_amount="100.0"),  # same number: removed
        raw_record(5, **base, medication=None),
        raw_record(6, **base, medication="N/A"),  # same missing value: removed
        raw_record(7, **(base | {"name": "DUP PATIENT"})),  # other case: kept
        raw_record(8, **base, age="40.7"),  # different numeral: kept, loads as a duplicate row
    ]
    df = extract(spark, records)
    rows = cleaning.clean_extract(df).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.name == "Dup Patient" and r.medication == "Aspirin") == 2
    groups = {(g.first_line_number, g.records, tuple(g.room_numbers)) for g in cleaning.extract_duplicate_groups(df).collect()}
    assert groups == {(2, 3, ("101", "102")), (5, 2, ("101",))}


def test_file_summary_counts_repeats_across_files(spark):
    early = [raw_record(2, name="A"), raw_record(3, name="A"), raw_record(4, name="B", age="x")]
    late = [("incoming/late.csv", 2, datetime.datetime(2023, 3, 1), *raw_record(2, name="A")[3:])]
    df = extract(spark, early + late)
    summary = {r.file_name: (r.records, r.invalid_records, r.repeated_records) for r in cleaning.extract_file_summary(df).collect()}
    assert summary == {"incoming/test.csv": (3, 1, 1), "incoming/late.csv": (1, 0, 1)}


def test_late_arrivals_use_utc_day(spark):
    records = [raw_record(2, date_of_admission="2022-12-31"), raw_record(3, date_of_admission="2023-01-02"), raw_record(4, date_of_admission="bad")]
    late = cleaning.late_arrivals(extract(spark, records)).collect()
    assert [(r.line_number, r.days_late) for r in late] == [(2, 32)]


def test_dates_in_a_given_format(spark):
    # Made-up records; the admission date is ISO, the discharge date day first.
    days = ["09/01/2023", "2023-01-10", "31/02/2023", "1/9/23"]
    records = extract(spark, [raw_record(i, name=f"p{i}", discharge_date=day) for i, day in enumerate(days)])
    cleaned = cleaning.clean_records(records, {"discharge_date": "dd/MM/yyyy"})
    assert {r.name: r.discharge_date.isoformat() for r in cleaned.rows.collect()} == {"p0": "2023-01-09", "p1": "2023-01-10"}
    assert {r.name: r.discharge_date for r in cleaned.rejects.collect()} == {"p2": "31/02/2023", "p3": "1/9/23"}
    with pytest.raises(ValueError):
        cleaning.clean_records(records, {"name": "dd/MM/yyyy"})
