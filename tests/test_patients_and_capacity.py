"""People, concurrent stays, beds, releases and recovered records against plain versions over small
built tables. All names, values and the token secret are made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.functions.text import normalize_name_text
from admitflow.plans import associations, capacity, patients, recovery
from admitflow.schema import ADMISSION_COLUMNS, RAW_COLUMNS
from tests.builders import admission, admissions
from tests.conftest import assert_same_rows

DAY = datetime.timedelta(days=1)
SECRET = b"made up for this test"


@pytest.fixture(scope="module")
def rows():
    """One very common name, one hospital with half of all rows, repeats, and open or empty stays."""
    rng = random.Random(8)
    out = []
    for _ in range(700):
        common = rng.random() < 0.4
        out.append(
            admission(
                name=rng.choice(["Ann Lee", "ANN  lee", " Ann Lee "]) if common else f"Person {rng.randrange(60)}",
                age=rng.choice([30, 31, 33, 60, 75, -1]),
                gender=rng.choice(["Female", "female ", "Male"]),
                blood_type=rng.choice(["A+", "B-"]),
                medical_condition=rng.choice(["Asthma", "Cancer", "cancer"]),
                hospital="Large" if rng.random() < 0.5 else f"H{rng.randrange(4)}",
                date_of_admission=datetime.date(2022, 11, 20) + DAY * rng.randrange(150),
                stay=rng.choice([None, -2, 0, 1, 3, 9, 28, 70]),
                bill=rng.choice([None, "-5.00", "10.25"]),
                admission_type=rng.choice(["Emergency", "Urgent", "Elective"]),
                test_results=rng.choice(["Abnormal", "Normal", None]),
            )
        )
    return out + out[:40]


def records(rows):
    return [dict(zip(ADMISSION_COLUMNS, r)) for r in rows]


def test_patients_are_chains_of_birth_years(spark, rows):
    linked = patients.link_patients(admissions(spark, rows))
    people = defaultdict(list)
    for r in records(rows):
        people[normalize_name_text(r["name"]), r["gender"].lower().strip(" "), r["blood_type"]].append((r["date_of_admission"].year - r["age"], r))
    expected = []
    for key, own in people.items():
        chain: list = []
        for year, r in sorted(own, key=lambda p: p[0]) + [(10**6, None)]:
            if chain and year - chain[-1][0] > 1:
                days = {c["date_of_admission"] for _, c in chain}
                names = tuple(sorted({c["name"] for _, c in chain}))
                expected.append((*key, chain[0][0], chain[-1][0], names, len(chain), len(days), min(days), max(days)))
                chain = []
            chain.append((year, r))
    assert_same_rows(patients.resolve_patients(linked).collect(), expected)
    assert_same_rows(linked.select(*ADMISSION_COLUMNS).collect(), rows)
    assert linked.where("first_birth_year IS NULL OR first_birth_year > birth_year").isEmpty()


def test_large_tables_of_patients_are_joined_without_broadcast(spark, rows, monkeypatch):
    usual = patients.resolve_patients(patients.link_patients(admissions(spark, rows))).collect()
    monkeypatch.setattr(patients, "broadcast_if_small", lambda df, max_rows=0: df)
    assert_same_rows(patients.resolve_patients(patients.link_patients(admissions(spark, rows))).collect(), usual)


def test_concurrent_stays_equal_all_pairs(spark, rows):
    bills = defaultdict(list)
    for r in records(set(rows)):
        if r["discharge_date"] and r["discharge_date"] > r["date_of_admission"]:
            bills[r["name"], r["hospital"], r["date_of_admission"], r["discharge_date"]].append(r["billing_amount"])
    expected = []
    for stay, own in bills.items():
        others = sum(o[0] == stay[0] and o[1] != stay[1] and o[2] < stay[3] and stay[2] < o[3] for o in bills)
        known = [b for b in own if b is not None]
        if others:
            expected.append((*stay, sum(known) if known else None, others))
    assert expected
    assert_same_rows(patients.concurrent_stays(admissions(spark, rows)).collect(), expected)


def test_a_transfer_on_the_day_of_discharge_is_no_overlap(spark):
    first = admission(hospital="A", stay=3)
    second = admission(hospital="B", date_of_admission=first[5] + 3 * DAY, stay=2)
    assert patients.concurrent_stays(admissions(spark, [first, second])).collect() == []


def test_beds_equal_a_count_per_day(spark, rows):
    beds = Counter()
    for r in records(rows):
        day = r["date_of_admission"]
        while r["discharge_date"] and day < r["discharge_date"]:
            beds[r["hospital"], day] += 1
            day += DAY
    months = defaultdict(dict)
    for (hospital, day), n in beds.items():
        months[hospital, day.replace(day=1)][day] = n
    expected = []
    for (hospital, month), own in months.items():
        length = ((month + 31 * DAY).replace(day=1) - month).days
        mean = Decimal(20 * sum(own.values()) + length) // (2 * length) / 10
        peak = min(own, key=lambda d: (-own[d], d))
        expected.append((hospital, month, sum(own.values()), mean, own[peak], peak))
    assert_same_rows(capacity.hospital_bed_occupancy(admissions(spark, rows)).collect(), expected)


def test_releases_hide_names_and_small_groups(spark, rows):
    released = patients.deidentified_admissions(admissions(spark, rows), SECRET, k=6).collect()
    bands = {r["age"]: r["b"] for r in admissions(spark, rows).select("age", X.age_band().alias("b")).distinct().collect()}
    groups = defaultdict(set)

    def key(r):
        return (bands[r["age"]], r["gender"], r["blood_type"], r["medical_condition"], r["date_of_admission"].year)

    for r in records(rows):
        groups[key(r)].add(r["name"])
    expected = [
        (
            hmac.new(SECRET, r["name"].encode(), hashlib.sha256).hexdigest(), *key(r), r["admission_type"],
            (r["discharge_date"] - r["date_of_admission"]).days if r["discharge_date"] else None,
            r["insurance_provider"], r["billing_amount"], r["medication"], r["test_results"],
        )
        for r in records(rows)
        if len(groups[key(r)]) >= 6
    ]
    assert 0 < len(expected) < len(rows)
    assert_same_rows(released, expected)


def test_the_token_secret_stays_out_of_plans(spark, rows, capsys):
    patients.deidentified_admissions(admissions(spark, rows[:5]), SECRET, k=1).explain("extended")
    plan = capsys.readouterr().out
    padded = SECRET.ljust(64, b"\0")
    for pad in (0, 0x36, 0x5C):
        assert bytes(b ^ pad for b in padded[:8]).hex() not in plan.lower()


def test_the_secret_comes_from_the_configuration(spark):
    assert patients.token_secret(spark) != patients.token_secret(spark)
    spark.conf.set(patients.TOKEN_SECRET, "made up")
    try:
        assert patients.token_secret(spark) == b"made up"
    finally:
        spark.conf.unset(patients.TOKEN_SECRET)


def raw(spark, *changes):
    good = dict(
        name="Ann Lee", age="40", gender="Female", blood_type="A+", medical_condition="Asthma", date_of_admission="2024-02-01", doctor="D", hospital="H",
        insurance_provider="I", billing_amount="10.5", room_number="7", admission_type="Urgent", discharge_date="2024-02-03", medication="M", test_results="N/A",
    )
    return spark.createDataFrame([tuple((good | c)[f] for f in RAW_COLUMNS) for c in changes], ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_rejected_records_are_read_in_other_formats(spark):
    extract = raw(
        spark,
        {},
        {"date_of_admission": "02/01/2024"},  # the first record again, so nothing new
        {"name": "B", "date_of_admission": "02/01/2024", "discharge_date": "03.02.2024", "billing_amount": "$1,234.565"},
        {"name": "B", "date_of_admission": "01.02.2024", "billing_amount": "$1,234.57", "age": "40.9"},  # the same admission
        {"name": "C", "date_of_admission": "02/30/2024"},
        {"name": "D", "billing_amount": "$1234.00"},
        {"name": "E", "billing_amount": "$12,34.00"},
        {"name": "F", "date_of_admission": "2/1/2024"},
        {"name": "G", "date_of_admission": "02/01/2024", "age": "old"},
        {"name": "H", "billing_amount": "$100,000,000"},
    )
    result = recovery.recover_rejected_records(extract)
    day = datetime.date(2024, 2, 1)
    won = admission(name="B", doctor="D", hospital="H", insurance_provider="I", medication="M", date_of_admission=day, stay=2, bill="1234.57", admission_type="Urgent", test_results=None)
    assert_same_rows(result.rows.collect(), [won])
    assert {r["name"]: (r["date_of_admission"], r["reasons"]) for r in result.rejects.collect()} == {
        "C": ("02/30/2024", ["date_of_admission:not_a_date"]),
        "D": ("2024-02-01", ["billing_amount:not_a_number"]),
        "E": ("2024-02-01", ["billing_amount:not_a_number"]),
        "F": ("2/1/2024", ["date_of_admission:not_a_date"]),
        "G": ("02/01/2024", ["age:not_a_number"]),
        "H": ("2024-02-01", ["billing_amount:out_of_range"]),
    }


def test_callers_choose_the_date_formats(spark):
    extract = raw(spark, {"date_of_admission": "03/02/2024", "discharge_date": "02/04/2024"})
    rows = recovery.recover_rejected_records(extract, {"date_of_admission": ["dd/MM/yyyy"]}).rows.collect()
    assert [(r["date_of_admission"], r["discharge_date"]) for r in rows] == [(datetime.date(2024, 2, 3), datetime.date(2024, 2, 4))]
    with pytest.raises(ValueError, match="date formats"):
        recovery.recover_rejected_records(extract, {"doctor": ["dd/MM/yyyy"]})
    with pytest.raises(ValueError, match="date formats are made of"):
        recovery.recover_rejected_records(extract, {"discharge_date": ["dd MMM yyyy"]})


def test_association_of_a_two_by_two_table(spark):
    """Counts 30, 10, 20, 40: expected 20, 20, 30, 30, and a residual of 10 / sqrt(20 * 0.6 * 0.5)."""
    table = [("A", "x", 30), ("A", "y", 10), ("B", "x", 20), ("B", "y", 40)]
    rows = [admission(blood_type=b, medical_condition=c) for b, c, n in table for _ in range(n)]
    got = associations.blood_type_condition_association(admissions(spark, rows)).collect()
    d = Decimal
    assert_same_rows(
        got,
        [
            ("A", "x", 30, d("20.00"), d("1.50"), d("4.08")),
            ("A", "y", 10, d("20.00"), d("0.50"), d("-4.08")),
            ("B", "x", 20, d("30.00"), d("0.67"), d("-4.08")),
            ("B", "y", 40, d("30.00"), d("1.33"), d("4.08")),
        ],
    )
    alone = associations.blood_type_condition_association(admissions(spark, rows[:30])).collect()
    assert_same_rows(alone, [("A", "x", 30, d(30), d(1), None)])


def test_seasons_count_part_months_in_part(spark):
    """Observed from 22 January to 10 March 2023: 10, 28 and 10 days."""
    days = [datetime.date(2023, 1, 22)] * 5 + [datetime.date(2023, 2, 3)] * 7 + [datetime.date(2023, 3, 10)] * 2
    got = associations.condition_seasonality(admissions(spark, [admission(date_of_admission=d) for d in days]))
    d = Decimal
    assert_same_rows(
        got.collect(),
        [("Asthma", 1, 5, 10, d("0.50"), d("1.71")), ("Asthma", 2, 7, 28, d("0.25"), d("0.86")), ("Asthma", 3, 2, 10, d("0.20"), d("0.69"))],
    )
    assert associations.condition_seasonality(admissions(spark, [])).collect() == []


def test_leaving_out_a_risk_factor(spark):
    """An age of 80 gives 3 points, an abnormal result 2, an emergency 2, a stay of 8 days 1: critical."""
    rows = [admission(age=80, stay=8, test_results="Abnormal", admission_type="Emergency")] * 3 + [admission(age=20, stay=None)]
    got = associations.risk_factor_influence(admissions(spark, rows)).collect()
    low = [(f, "LOW RISK", "LOW RISK", 1, Decimal(100)) for f in ("age", "length_of_stay", "test_results", "admission_type")]
    without = {"age": "HIGH RISK", "length_of_stay": "HIGH RISK", "test_results": "HIGH RISK", "admission_type": "HIGH RISK"}
    assert_same_rows(got, low + [(f, "CRITICAL", t, 3, Decimal(100)) for f, t in without.items()])
    rules = X.RiskRules(age=[(">=", 70, 9)], tiers=[(">=", 9, "old")], lowest_tier="young")
    moved = {(r["risk_tier"], r["tier_without_factor"]) for r in associations.risk_factor_influence(admissions(spark, rows), rules).where(F.col("factor") == "age").collect()}
    assert moved == {("old", "young"), ("young", "young")}


def test_only_names_at_two_hospitals_in_a_month_are_compared(spark):
    day = datetime.date
    rows = [
        ("both", "A", day(2023, 1, 30), day(2023, 3, 2)), ("both", "B", day(2023, 3, 1), day(2023, 3, 5)),
        ("apart", "A", day(2023, 1, 30), day(2023, 2, 1)), ("apart", "B", day(2023, 2, 1), day(2023, 2, 5)),
        ("one", "A", day(2023, 1, 1), day(2023, 1, 9)), ("one", "A", day(2023, 1, 2), day(2023, 1, 5)),
    ]
    stays = spark.createDataFrame(rows, "name string, hospital string, date_of_admission date, discharge_date date")
    assert [r.name for r in patients._names_in_two_places(stays).collect()] == ["both"]
