"""Properties that hold whatever the data.

- A result does not depend on how the input is partitioned or on the number of shuffle
  partitions.
- Group counts add up to the table, and shares add up to 100 within their rounding.
- The exact-arithmetic helpers agree with Python's `decimal` and `fractions` on generated
  numerals and ratios.
"""

from __future__ import annotations

import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.functions import raw as R
from admitflow.plans import analyses, cleaning, dashboard, profiles
from admitflow.schema import ADMISSION_COLUMNS
from admitflow.sources.tables import read_admission_extract, read_admissions
from tests.conftest import data_dir, rows_of

ADMISSION_PLANS = [
    analyses.billing_anomalies,
    analyses.doctor_scorecard,
    analyses.hospital_efficiency,
    analyses.repeat_patients,
    analyses.monthly_trend,
    analyses.demographic_matrix,
    dashboard.top_condition_by_demographic,
    profiles.patient_lifetime_rank,
    profiles.readmission_gaps,
    profiles.column_null_profile,
    profiles.name_variant_groups,
]

EXTRACT_PLANS = [cleaning.clean_extract, cleaning.extract_file_summary, cleaning.extract_duplicate_groups]


def _reshaped(df, columns):
    """The same rows spread over 5 partitions by a hash of `columns`."""
    return df.repartition(5, *[F.col(c) for c in columns])


@pytest.mark.parametrize("plan", ADMISSION_PLANS, ids=lambda p: p.__name__)
def test_admission_results_do_not_depend_on_partitioning(spark, plan):
    table = read_admissions(spark, data_dir("odd"))
    expected = rows_of(plan(table).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        actual = rows_of(plan(_reshaped(table, ADMISSION_COLUMNS)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert actual == expected


@pytest.mark.parametrize("plan", EXTRACT_PLANS, ids=lambda p: p.__name__)
def test_extract_results_do_not_depend_on_partitioning(spark, plan):
    extract = read_admission_extract(spark, data_dir("odd"))
    expected = rows_of(plan(extract).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        actual = rows_of(plan(_reshaped(extract, ["file_name", "line_number"])).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert actual == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_group_counts_add_up_to_the_table(spark, folder):
    table = read_admissions(spark, data_dir(folder))
    rows = table.count()
    assert profiles.stay_length_distribution(table).agg(F.sum("admissions")).first()[0] == rows
    assert dashboard.risk_tier_distribution(table).agg(F.sum("admissions")).first()[0] == rows
    assert profiles.age_band_risk_matrix(table).agg(F.sum("admissions")).first()[0] == rows
    assert analyses.demographic_matrix(table).agg(F.sum("patient_count")).first()[0] == rows
    repeat_names = table.groupBy("name").count().where(F.col("count") >= 2).count()
    assert profiles.comorbidity_patterns(table).agg(F.sum("patients")).first()[0] == repeat_names


@pytest.mark.parametrize(
    "plan, keys, share",
    [
        (analyses.demographic_matrix, ["age_band", "gender"], "pct_of_demographic"),
        (analyses.blood_type_concentration, ["blood_type"], "pct_within_blood_type"),
        (dashboard.medication_outcome_mix, ["medication"], "pct_within_medication"),
        (profiles.payer_mix_by_hospital, ["hospital"], "pct_within_hospital"),
    ],
    ids=["demographic", "blood_type", "medication", "payer"],
)
def test_shares_add_up_to_100_within_rounding(spark, plan, keys, share):
    table = read_admissions(spark, data_dir("sf0.001"))
    totals = plan(table).groupBy(*keys).agg(F.sum(share).alias("total"), F.count(F.lit(1)).alias("parts")).collect()
    assert totals
    for row in totals:
        # Each part is off by at most 0.05 after rounding to one place.
        assert abs(row.total - Decimal(100)) <= Decimal("0.05") * row.parts


# Plain decimal numerals as the extract writes them: optional minus, leading zeros allowed,
# up to nine integer digits and six fraction digits.
numerals = st.builds(
    lambda minus, whole, frac: ("-" if minus else "") + whole + (("." + frac) if frac else ""),
    st.booleans(),
    st.from_regex(r"\A[0-9]{1,9}\Z", fullmatch=True),
    st.one_of(st.just(""), st.from_regex(r"\A[0-9]{1,6}\Z", fullmatch=True)),
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


@SLOW
@given(st.lists(numerals, min_size=1, max_size=60))
def test_bill_rounds_to_cents_half_away_from_zero(spark, texts):
    got = {r.i: r.cents for r in _one_column(spark, texts).select("i", R.bill_in_cents("v").alias("cents")).collect()}
    for i, text in enumerate(texts):
        exact = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected = exact if abs(exact) < Decimal(10) ** 8 else None
        assert got[i] == expected, text


@SLOW
@given(st.lists(numerals, min_size=1, max_size=60))
def test_age_truncates_toward_zero(spark, texts):
    got = {r.i: r.age for r in _one_column(spark, texts).select("i", R.truncated_age("v").alias("age")).collect()}
    for i, text in enumerate(texts):
        whole = int(Decimal(text).to_integral_value(rounding=ROUND_DOWN))
        assert got[i] == (whole if -(2**31) <= whole < 2**31 else None), text


@SLOW
@given(st.lists(st.tuples(numerals, numerals), min_size=1, max_size=40))
def test_canonical_numerals_are_equal_exactly_when_numbers_are(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    got = {r.i: r.same for r in df.select("i", (R.canonical_numeral("a") == R.canonical_numeral("b")).alias("same")).collect()}
    for i, (a, b) in enumerate(pairs):
        assert got[i] == (Decimal(a) == Decimal(b)), (a, b)


def _half_away(x: Fraction, places: int) -> Decimal:
    scaled = abs(x) * 10**places
    q = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return (Decimal(q if x >= 0 else -q)).scaleb(-places)


@SLOW
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**9), st.sampled_from([1, 2])),
        min_size=1,
        max_size=60,
    )
)
def test_ratio_rounding_is_exact(spark, cases):
    # Numerators are sums of cents (two places), denominators row counts.
    rows = [(i, Decimal(n).scaleb(-2), d, p) for i, (n, d, p) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, n decimal(20,2), d long, p int")
    one = {r.i: r.r for r in df.select("i", X.round_ratio(F.col("n"), F.col("d"), 1).alias("r")).collect()}
    two = {r.i: r.r for r in df.select("i", X.round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()}
    for i, n, d, p in rows:
        got = one[i] if p == 1 else two[i]
        assert got == _half_away(Fraction(n) / d, p), (n, d, p)


def test_exact_sum_equals_decimal_sum(spark):
    rng = random.Random(1)
    extremes = [Decimal("-99999999.99"), Decimal("99999999.99"), Decimal("0.01"), Decimal("-0.01"), None]
    values = extremes + [Decimal(rng.randrange(-10**10, 10**10)) / 100 for _ in range(5000)]
    rows = [(i % 7, v) for i, v in enumerate(values)] + [(99, None)]  # group 99 has no value
    df = spark.createDataFrame(rows, "g int, v decimal(10,2)")
    result = df.groupBy("g").agg(X.exact_sum("v").alias("s"))
    expected = {}
    for g, v in rows:
        expected.setdefault(g, None)
        if v is not None:
            expected[g] = (expected[g] or 0) + v
    assert {r.g: r.s for r in result.collect()} == expected
    assert result.schema["s"].dataType.simpleString() == "decimal(22,2)"
