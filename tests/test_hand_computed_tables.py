"""Whole results over six made-up admissions, worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest

from admitflow.plans import analyses, dashboard, profiles
from tests.builders import BASE_DAY, admission, admissions
from tests.conftest import assert_same_rows

DEC, JAN, FEB = datetime.date(2022, 12, 1), datetime.date(2023, 1, 1), datetime.date(2023, 2, 1)
YOUNG, SENIOR, ELDERLY = "18-34 (Young Adult)", "55-74 (Senior)", "75+ (Elderly)"

FIELDS = (
    "name", "age", "gender", "doctor", "hospital", "insurance_provider", "medical_condition",
    "admission_type", "bill", "stay", "medication", "test_results", "date_of_admission",
)
# Risk scores: 7, 3, 3, 2, 10 and 3.
ROWS = [
    ("Ann", 80, "Female", "Dr A", "East", "Alpha", "Asthma", "Emergency", "100.00", 2, "Aspirin", "Abnormal", datetime.date(2022, 12, 30)),
    ("Ann", 80, "Female", "Dr A", "East", "Alpha", "Asthma", "Elective", "50.01", 4, "Aspirin", "Normal", datetime.date(2023, 1, 5)),
    ("Bob", 30, "Male", "Dr A", "West", "Alpha", "Diabetes", "Urgent", "-20.00", 16, "Aspirin", "Normal", datetime.date(2023, 1, 20)),
    ("Bob", 30, "Male", "Dr B", "West", None, "Asthma", "Emergency", None, None, "Aspirin", None, datetime.date(2023, 1, 31)),
    ("Ann", 81, "Female", "Dr A", "East", "Beta", "Diabetes", "Emergency", "10.00", 30, "Aspirin", "Abnormal", datetime.date(2023, 2, 1)),
    ("Cy", 55, "Male", "Dr B", "East", "Beta", "Diabetes", "Elective", "10.01", 0, "Ibuprofen", "Inconclusive", datetime.date(2023, 2, 1)),
]

IN_ORDER = {
    analyses.insurer_coverage: [
        ("Alpha", "Asthma", 2, D("75.01"), D("50.01"), D(100), D("150.01"), 1, 1, 0),
        ("Alpha", "Diabetes", 1, D(-20), D(-20), D(-20), D(-20), 0, 0, 1),
        ("Beta", "Diabetes", 2, D("10.01"), D(10), D("10.01"), D("20.01"), 1, 1, 0),
        (None, "Asthma", 1, None, None, None, None, 1, 0, 0),
    ],
    dashboard.monthly_volume_revenue: [(DEC, 1, D(100)), (JAN, 3, D("30.01")), (FEB, 2, D("20.01"))],
    dashboard.yearly_emergency_share: [(2022, 1, 1, D(100)), (2023, 5, 2, D(40))],
    dashboard.readmission_summary: [(2, "multiple", 1), (3, "multiple", 1)],
    dashboard.top_condition_by_demographic: [
        (YOUNG, "Male", "Asthma", 1, D(50), D(0)),
        (YOUNG, "Male", "Diabetes", 1, D(50), D(0)),
        (SENIOR, "Male", "Diabetes", 1, D(100), D(0)),
        (ELDERLY, "Female", "Asthma", 2, D("66.7"), D(50)),
    ],
    profiles.comorbidity_patterns: [("Asthma, Diabetes", 2, 5)],
    profiles.critical_risk_profile: [(3, 3, 2, 2, 10, 1)],
    profiles.age_band_risk_matrix: [
        (YOUNG, "LOW RISK", 1, D(50)),
        (YOUNG, "MODERATE", 1, D(50)),
        (SENIOR, "MODERATE", 1, D(100)),
        (ELDERLY, "CRITICAL", 1, D("33.3")),
        (ELDERLY, "HIGH RISK", 1, D("33.3")),
        (ELDERLY, "MODERATE", 1, D("33.3")),
    ],
    profiles.stay_length_distribution: [
        ("Asthma", 2, 1),
        ("Asthma", 4, 1),
        ("Asthma", None, 1),
        ("Diabetes", 0, 1),
        ("Diabetes", 16, 1),
        ("Diabetes", 30, 1),
    ],
}

IN_ANY_ORDER = {
    dashboard.risk_tier_distribution: [
        ("CRITICAL", 1, D("16.7")),
        ("HIGH RISK", 1, D("16.7")),
        ("MODERATE", 3, D(50)),
        ("LOW RISK", 1, D("16.7")),
    ],
    dashboard.medication_outcome_mix: [
        ("Aspirin", "Abnormal", 2, D(40)),
        ("Aspirin", "Normal", 2, D(40)),
        ("Aspirin", None, 1, D(20)),
        ("Ibuprofen", "Inconclusive", 1, D(100)),
    ],
    # East: a mean bill of 42.505 over a mean stay of 9 days.
    dashboard.hospital_stay_vs_cost: [("East", 4, D(9), D("4.72")), ("West", 2, D(16), D("-1.25"))],
    dashboard.billing_by_insurer: [("Alpha", 3, D("130.01")), ("Beta", 2, D("20.01")), (None, 1, None)],
    profiles.hospital_monthly_trend: [
        ("East", 2022, 12, 1, D(100), None, None),
        ("East", 2023, 1, 1, D("50.01"), 1, D(0)),
        ("East", 2023, 2, 2, D("20.01"), 1, D(100)),
        ("West", 2023, 1, 2, D(-20), None, None),
    ],
    profiles.payer_mix_by_hospital: [
        ("East", "Alpha", 2, D(50), D("150.01")),
        ("East", "Beta", 2, D(50), D("20.01")),
        ("West", "Alpha", 1, D(50), D(-20)),
        ("West", None, 1, D(50), None),
    ],
    profiles.insurer_monthly_billing: [
        ("Alpha", DEC, 1, D(100)),
        ("Alpha", JAN, 2, D("30.01")),
        (None, JAN, 1, None),
        ("Beta", FEB, 2, D("20.01")),
    ],
    profiles.doctor_hospital_mix: [
        ("Dr A", "East", 3, D(75)),
        ("Dr A", "West", 1, D(25)),
        ("Dr B", "East", 1, D(50)),
        ("Dr B", "West", 1, D(50)),
    ],
}


@pytest.fixture(scope="module")
def six(spark):
    return admissions(spark, [admission(**dict(zip(FIELDS, row))) for row in ROWS]).coalesce(2)


@pytest.mark.parametrize("query", IN_ORDER, ids=lambda q: q.__name__)
def test_ordered_table(six, query):
    assert [tuple(row) for row in query(six).collect()] == IN_ORDER[query]


@pytest.mark.parametrize("query", IN_ANY_ORDER, ids=lambda q: q.__name__)
def test_table(six, query):
    assert_same_rows(query(six).collect(), IN_ANY_ORDER[query])


def test_readmissions_with_one_condition_or_none(spark):
    rows = [admission(name="Same", medical_condition="Asthma")] * 2 + [admission(name="Unknown", medical_condition=None)] * 2
    assert [tuple(r) for r in dashboard.readmission_summary(admissions(spark, rows)).collect()] == [(2, "single", 2)]


def test_negative_bills_in_order(spark):
    later = BASE_DAY + datetime.timedelta(days=1)
    rows = [admission(name="c", bill=-5), admission(name="zero", bill=0), admission(name="b", bill=-20, date_of_admission=later)]
    rows += [admission(name="a", bill=-20), admission(name="none", bill=None), admission(name="c", bill=-5)]
    assert [r.name for r in dashboard.negative_billing_audit(admissions(spark, rows)).collect()] == ["a", "b", "c", "c"]


def test_repeated_and_distinct_rows(spark):
    twice, once = admission(name="Twice", bill=None), admission(name="Once")
    df = admissions(spark, [twice, once, twice])
    assert_same_rows(profiles.repeated_admission_rows(df).collect(), [(*twice, 2)])
    assert_same_rows(profiles.distinct_admissions(df).collect(), [twice, once])


def test_implausible_rows(spark):
    rows = [admission(name="Both", age=-1, stay=-2), admission(name="Newborn", age=0, stay=0), admission(name="Unknown", age=None, stay=None)]
    found = profiles.implausible_admissions_audit(admissions(spark, rows)).collect()
    assert [(r.name, r.length_of_stay, r.reasons) for r in found] == [("Both", -2, ["discharge_before_admission", "negative_age"])]
