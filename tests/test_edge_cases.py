"""Hand-computed cases for every threshold, rounding and null rule of the analyses."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from admitflow.functions import exprs as X
from admitflow.plans import analyses, approximate, dashboard, profiles
from tests.builders import admission, admissions

D = Decimal


def test_anomaly_flagged_when_z_above_two(spark):
    df = admissions(spark, [admission(bill=0) for _ in range(5)] + [admission(bill=100, name="High")])
    rows = analyses.billing_anomalies(df).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.name, row.condition_avg, row.condition_stddev, row.z_score) == ("High", D("16.67"), D("40.82"), D("2.04"))
    assert row.flag == "BILLING ANOMALY"


@pytest.mark.parametrize(
    "bills",
    [
        [0, 0, 0, 0, 100],  # z = 1.79
        [100, 100, 100, 100, 100, 0],  # z = -2.04: the test is one-sided
        [9, 9, 10, 10, 10, 10, 12],  # z is exactly 2: not above
        [50],  # one bill: no deviation
        [7, 7, 7],  # zero deviation
    ],
)
def test_no_anomaly(spark, bills):
    df = admissions(spark, [admission(bill=b) for b in bills] + [admission(bill=None)])
    assert analyses.billing_anomalies(df).count() == 0


def test_risk_parts_limits_and_tiers(spark):
    rows = [admission(name=f"age{a}", age=a, stay=0, test_results=None) for a in (34, 35, 54, 55, 74, 75, -5)]
    rows += [admission(name=f"stay{s}", age=0, stay=s, test_results=None) for s in (7, 8, 15, 16, 25, 26, None, -3)]
    scores = {r.name: r.total_risk_score for r in analyses.risk_segmentation(admissions(spark, rows)).collect()}
    assert [scores[f"age{a}"] for a in (34, 35, 54, 55, 74, 75, -5)] == [0, 1, 1, 2, 2, 3, 0]
    assert [scores[f"stay{s}"] for s in (7, 8, 15, 16, 25, 26, None, -3)] == [0, 1, 1, 2, 2, 3, 0, 0]


@pytest.mark.parametrize("score,tier", [(2, "LOW RISK"), (3, "MODERATE"), (4, "MODERATE"), (5, "HIGH RISK"), (7, "HIGH RISK"), (8, "CRITICAL")])
def test_risk_tiers(spark, score, tier):
    # age 75 gives 3, Emergency 2, Abnormal 2, stay > 25 gives 3; build the score from parts.
    parts = {
        2: dict(age=0, admission_type="Emergency", test_results=None, stay=0),
        3: dict(age=75, admission_type="Elective", test_results=None, stay=0),
        4: dict(age=0, admission_type="Emergency", test_results="Abnormal", stay=0),
        5: dict(age=75, admission_type="Emergency", test_results=None, stay=0),
        7: dict(age=75, admission_type="Emergency", test_results="Abnormal", stay=0),
        8: dict(age=75, admission_type="Emergency", test_results="Inconclusive", stay=16),
    }[score]
    row = analyses.risk_segmentation(admissions(spark, [admission(**parts)])).first()
    assert (row.total_risk_score, row.risk_tier) == (score, tier)


def test_text_matches_are_exact(spark):
    rows = [admission(admission_type=" Emergency", test_results="abnormal", age=0, stay=0)]
    assert analyses.risk_segmentation(admissions(spark, rows)).first().total_risk_score == 0


def test_risk_order_nulls_first_within_score(spark):
    rows = [admission(name="a", bill=5), admission(name="b", bill=None), admission(name="c", bill=9)]
    assert [r.name for r in analyses.risk_segmentation(admissions(spark, rows)).collect()] == ["b", "c", "a"]


def test_doctor_ranks(spark):
    rows = [admission(doctor="A", bill=None) for _ in range(3)]
    rows += [admission(doctor="B", bill=b) for b in ("10.01", "10.00", "10.00", "10.00", "10.01")][:3]
    rows += [admission(doctor="C", bill=b) for b in ["10.00"] * 9 + ["10.01"]][:1]
    df = admissions(spark, rows)
    ranks = {r.doctor: (r.volume_rank, r.billing_rank) for r in analyses.doctor_scorecard(df).collect()}
    assert ranks["A"][0] == 1 and ranks["B"][0] == 1 and ranks["C"][0] == 3
    assert ranks["A"][1] == 1


def test_billing_rank_uses_unrounded_mean(spark):
    rows = [admission(doctor="A", bill=None)]
    rows += [admission(doctor="B", bill=b) for b in ("10.01", "10.00", "10.00", "10.00", "10.01")]  # 10.004
    rows += [admission(doctor="C", bill=b) for b in ["10.00"] * 9 + ["10.01"]]  # 10.001
    result = {r.doctor: r for r in analyses.doctor_scorecard(admissions(spark, rows)).collect()}
    assert [result[d].billing_rank for d in "ABC"] == [1, 2, 3]
    assert result["B"].avg_billing_per_patient == result["C"].avg_billing_per_patient == D("10.00")
    assert result["A"].avg_billing_per_patient is None and result["A"].total_revenue_generated is None


def test_abnormal_rate_rounds_half_up(spark):
    rows = [admission(test_results="Abnormal") for _ in range(23)] + [admission(test_results=None) for _ in range(57)]
    assert analyses.doctor_scorecard(admissions(spark, rows)).first().abnormal_rate_pct == D("28.8")


def test_mean_bill_is_exact_before_rounding(spark):
    rows = [admission(bill="0.01") for _ in range(5000)] + [admission(bill="0.00") for _ in range(5001)]
    assert analyses.insurer_coverage(admissions(spark, rows)).first().avg_billing == D("0.00")


def test_growth_against_previous_month_with_rows(spark):
    dec = [admission(date_of_admission=datetime.date(2022, 12, 5)) for _ in range(4)]
    feb = [admission(date_of_admission=datetime.date(2023, 2, 5)) for _ in range(5)]
    rows = analyses.monthly_trend(admissions(spark, dec + feb)).collect()
    assert [(r.admission_year, r.admission_month, r.month_name) for r in rows] == [(2022, 12, "Dec"), (2023, 2, "Feb")]
    assert (rows[0].prev_month_admissions, rows[0].mom_growth_pct) == (None, None)
    assert (rows[1].prev_month_admissions, rows[1].mom_growth_pct) == (4, D("25.0"))


def test_visits_without_bill_count_in_average(spark):
    rows = [admission(name="P", bill=100, medication=None), admission(name="P", bill=None, medication=None), admission(name="Q")]
    result = analyses.repeat_patients(admissions(spark, rows)).collect()
    assert len(result) == 1
    row = result[0]
    assert (row.total_admissions, row.lifetime_billing, row.avg_billing_per_visit, row.medications_prescribed) == (
        2,
        D("100.00"),
        D("50.00"),
        None,
    )


def test_repeat_patient_lists_sorted_by_code_point(spark):
    rows = [admission(name="P", medical_condition=c) for c in ("asthma", "Cancer", "Asthma", "Cancer")]
    assert analyses.repeat_patients(admissions(spark, rows)).first().conditions_seen == "Asthma, Cancer, asthma"


def test_bill_per_day_is_ratio_of_means(spark):
    rows = [admission(hospital="H", bill=100, stay=2), admission(hospital="H", bill=300, stay=None)]
    rows += [admission(hospital="Z", bill=50, stay=0)]
    result = {r.hospital: r for r in analyses.hospital_efficiency(admissions(spark, rows)).collect()}
    assert result["H"].billing_per_day == D("100.00")
    assert result["Z"].billing_per_day is None


def test_quartiles_of_tied_hospitals(spark):
    rows = [admission(hospital=f"H{i}", stay=5) for i in range(10)]
    result = analyses.hospital_efficiency(admissions(spark, rows)).collect()
    tiles = sorted((r.hospital, r.los_efficiency_quartile) for r in result)
    assert [t for _, t in tiles] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_normal_rate_keeps_null_results_in_denominator(spark):
    rows = [admission(test_results="Normal"), admission(test_results=None)]
    assert analyses.medication_effectiveness(admissions(spark, rows)).first().normal_rate_pct == D("50.0")


def test_age_bands(spark):
    rows = [admission(name=str(a), age=a) for a in (-1, 0, 17, 18, 75)]
    result = analyses.demographic_matrix(admissions(spark, rows)).collect()
    bands = {r.age_band: r.patient_count for r in result}
    assert bands == {"75+ (Elderly)": 2, "0-17 (Pediatric)": 2, "18-34 (Young Adult)": 1}


def test_concentration_flag_uses_rounded_share(spark):
    rows = [admission(blood_type="X", medical_condition="c15") for _ in range(376)]
    rows += [admission(blood_type="X", medical_condition="c20") for _ in range(501)]
    rows += [admission(blood_type="X", medical_condition="rest") for _ in range(1623)]
    rows += [admission(blood_type="Y", medical_condition="c2005") for _ in range(401)]
    rows += [admission(blood_type="Y", medical_condition="rest") for _ in range(1599)]
    result = {(r.blood_type, r.medical_condition): r for r in analyses.blood_type_concentration(admissions(spark, rows)).collect()}
    assert (result[("X", "c15")].pct_within_blood_type, result[("X", "c15")].concentration_flag) == (D("15.0"), "NORMAL")
    assert (result[("X", "c20")].pct_within_blood_type, result[("X", "c20")].concentration_flag) == (D("20.0"), "MODERATE")
    assert (result[("Y", "c2005")].pct_within_blood_type, result[("Y", "c2005")].concentration_flag) == (D("20.1"), "HIGH CONCENTRATION")


ALL_ANALYSES = [
    analyses.billing_anomalies,
    analyses.risk_segmentation,
    analyses.doctor_scorecard,
    analyses.insurer_coverage,
    analyses.monthly_trend,
    analyses.repeat_patients,
    analyses.hospital_efficiency,
    analyses.medication_effectiveness,
    analyses.demographic_matrix,
    analyses.blood_type_concentration,
    dashboard.risk_tier_distribution,
    dashboard.top_condition_by_demographic,
    profiles.patient_lifetime_rank,
]


@pytest.mark.parametrize("analysis", ALL_ANALYSES, ids=lambda f: f.__name__)
def test_empty_table_gives_no_rows(spark, analysis):
    assert analysis(admissions(spark, [])).count() == 0


def test_kpi_summary_of_empty_table(spark):
    row = dashboard.kpi_summary(admissions(spark, [])).first()
    assert (row.total_admissions, row.distinct_patients, row.avg_billing, row.abnormal_rate_pct) == (0, 0, None, None)


def test_best_medication_keeps_equal_fractions(spark):
    rows = [admission(medication="A", test_results=t) for t in ("Normal", None, None)]
    rows += [admission(medication="B", test_results=t) for t in ("Normal", "Normal", None, None, "Abnormal", "Abnormal")]
    rows += [admission(medication="C", test_results="Abnormal")]
    result = sorted((r.medication, r.normal_rate_pct) for r in dashboard.best_medication_by_condition(admissions(spark, rows)).collect())
    assert result == [("A", D("33.3")), ("B", D("33.3"))]


def test_top_payer_skips_pairs_without_bills(spark):
    rows = [admission(insurance_provider="A", bill=None), admission(insurance_provider="B", bill="-5.00")]
    result = dashboard.top_payer_by_condition(admissions(spark, rows)).collect()
    assert [(r.insurance_provider, r.total_billed) for r in result] == [("B", D("-5.00"))]


def test_readmission_gaps(spark):
    days = [datetime.date(2023, 1, 1), datetime.date(2023, 1, 1), datetime.date(2023, 1, 11)]
    rows = [admission(name="P", date_of_admission=d) for d in days]
    result = sorted(profiles.readmission_gaps(admissions(spark, rows)).collect(), key=lambda r: r.date_of_admission)
    assert [(r.admissions_that_day, r.previous_admission, r.gap_days) for r in result] == [
        (2, None, None),
        (1, datetime.date(2023, 1, 1), 10),
    ]


def test_table_contract_violations(spark):
    rows = [admission(name="x" * 256, blood_type="ABCDEFGHIJK"), admission(gender=""), admission()]
    result = profiles.table_contract_violations(admissions(spark, rows)).collect()
    assert [r.reasons for r in result] == [["blood_type:too_long", "name:too_long"]]


def test_long_stay_flagged(spark):
    rows = [admission(stay=3) for _ in range(8)] + [admission(name="Long", stay=40), admission(name="NoDischarge", stay=None)]
    result = profiles.length_of_stay_outliers(admissions(spark, rows)).collect()
    assert [(r.name, r.length_of_stay, r.flag) for r in result] == [("Long", 40, "LONG STAY")]


def test_readmission_within_days(spark):
    day = datetime.date(2023, 5, 1)
    rows = [
        admission(name="A", hospital="H1", date_of_admission=day),
        admission(name="A", hospital="H1", date_of_admission=day),  # repeated row: both count
        admission(name="A", hospital="H2", date_of_admission=day + datetime.timedelta(days=30)),
        admission(name="B", hospital="H1", date_of_admission=day),
        admission(name="B", hospital="H1", date_of_admission=day + datetime.timedelta(days=31)),
    ]
    rows += [
        admission(name="C", hospital="H3", date_of_admission=None, stay=None),  # undated: counted, never readmitted
        admission(name="C", hospital="H3", date_of_admission=None, stay=None),
        admission(name=None, hospital="H3", date_of_admission=day),  # rows without a name form one patient
        admission(name=None, hospital="H3", date_of_admission=day + datetime.timedelta(days=5)),
    ]
    result = {r.hospital: (r.admissions, r.readmissions, r.readmission_rate_pct) for r in profiles.readmission_within_days(admissions(spark, rows)).collect()}
    assert result == {"H1": (4, 2, D("50.0")), "H2": (1, 0, D("0.0")), "H3": (4, 1, D("25.0"))}


def test_emergency_seasonality(spark):
    jan, feb, dec = datetime.date(2021, 1, 5), datetime.date(2022, 2, 7), datetime.date(2020, 12, 31)
    rows = [
        admission(date_of_admission=jan, admission_type="Emergency"),
        admission(date_of_admission=jan, admission_type="Emergency"),  # repeated row: both count
        admission(date_of_admission=datetime.date(2023, 1, 20), admission_type="Urgent"),
        admission(date_of_admission=feb, admission_type="emergency"),  # other case: not an emergency
        admission(date_of_admission=dec, admission_type="Elective"),
        admission(date_of_admission=dec, admission_type="Emergency"),
    ]
    result = [tuple(r) for r in profiles.emergency_seasonality(admissions(spark, rows)).collect()]
    # Overall: 3 emergencies in 6 admissions.
    assert result == [
        (1, "Jan", 3, 2, D("66.7"), D("50.0"), D("16.7")),
        (2, "Feb", 1, 0, D("0.0"), D("50.0"), D("-50.0")),
        (12, "Dec", 2, 1, D("50.0"), D("50.0"), D("0.0")),
    ]


def test_doctor_case_mix_outcomes(spark):
    def rows_for(doctor, condition, results):
        return [admission(doctor=doctor, medical_condition=condition, test_results=r) for r in results]

    # Asthma: 2 Abnormal in 12 (p = 1/6); Cancer: none in 3 (p = 0), one result unknown.
    rows = (
        rows_for("A", "Asthma", ["Abnormal", "Abnormal"])
        + rows_for("B", "Asthma", ["Normal", "Normal"])
        + rows_for("B", "Cancer", ["Normal", None])
        + rows_for("C", "Cancer", ["Normal"])
        + rows_for("D", "Asthma", ["Normal"] * 8)
    )
    result = [tuple(r) for r in profiles.doctor_case_mix_outcomes(admissions(spark, rows)).collect()]
    assert result == [
        ("A", 2, 2, D("0.33"), D("100.0"), D("16.7"), D("6.000"), D("3.16"), "ABOVE EXPECTED"),
        ("B", 4, 0, D("0.33"), D("0.0"), D("8.3"), D("0.000"), D("-0.63"), None),
        ("D", 8, 0, D("1.33"), D("0.0"), D("16.7"), D("0.000"), D("-1.26"), None),
        ("C", 1, 0, D("0.00"), D("0.0"), D("0.0"), None, None, None),  # no variance: no score
    ]


def test_monthly_coverage(spark):
    january = [admission(date_of_admission=datetime.date(2023, 1, d)) for d in range(1, 32)]
    leap_february = [
        admission(date_of_admission=datetime.date(2024, 2, 28)),
        admission(date_of_admission=datetime.date(2024, 2, 28)),  # repeated row: one day, two admissions
        admission(date_of_admission=datetime.date(2024, 2, 29)),
    ]
    result = [tuple(r) for r in profiles.monthly_coverage(admissions(spark, january + leap_february)).collect()]
    assert result == [
        (datetime.date(2023, 1, 1), 31, 31, 31, D("100.0"), None),
        (datetime.date(2024, 2, 1), 3, 2, 29, D("6.9"), "PARTIAL"),
    ]


def test_own_risk_rules(spark):
    rules = X.RiskRules(age=[(">=", 30, 5)], stay=[(">", 1, 1)], test_results={"Normal": 2}, admission_type={"Elective": 4}, tiers=[(">", 11, "TOP")], lowest_tier="REST")
    rows = admissions(spark, [admission(name="a", age=30, stay=2), admission(name="b", age=29, stay=2, test_results="Abnormal")])
    assert {r.name: (r.total_risk_score, r.risk_tier) for r in analyses.risk_segmentation(rows, rules).collect()} == {"a": (12, "TOP"), "b": (5, "REST")}


def test_own_age_bands(spark):
    rows = admissions(spark, [admission(age=a) for a in (9, 10, 20, 21, None)])
    got = analyses.demographic_matrix(rows, [(10, 20, "10-20")], "other").collect()
    assert {r.age_band: r.patient_count for r in got} == {"10-20": 2, "other": 3}


def test_own_concentration_limits(spark):
    rows = admissions(spark, [admission(medical_condition=c) for c in "aaaaaabbbc"])
    got = analyses.blood_type_concentration(rows, high=50, moderate=10).collect()
    assert [r.concentration_flag for r in got] == ["HIGH CONCENTRATION", "MODERATE", "NORMAL"]


def test_estimate_counts_an_empty_name_and_no_null(spark):
    rows = admissions(spark, [admission(name=n) for n in ("", "", None, "x")] + [admission(hospital="none", name=None)])
    got = {r.hospital: (r.admissions, r.estimated_patients) for r in approximate.approx_patients_by_hospital(rows).collect()}
    assert got == {"Test Hospital": (4, 2), "none": (1, 0)}
