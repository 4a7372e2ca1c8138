"""Models on held-out rows, approximate counts and percentiles against exact answers, and
name normalisation against a direct Python computation."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from admitflow.functions.text import normalize_name_text, normalized_name
from admitflow.plans import approximate, models, profiles
from admitflow.sources.tables import read_admissions
from tests.builders import admission, admissions
from tests.conftest import data_dir


def planted(spark, n=3000):
    """Made-up admissions where stay and abnormal results depend on the condition."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        condition = rng.choice(["Cancer", "Asthma", "Obesity"])
        stay = (20 if condition == "Cancer" else 4) + rng.randrange(3)
        abnormal = rng.random() < (0.9 if condition == "Cancer" else 0.1)
        rows.append(admission(name=f"p{i}", medical_condition=condition, stay=stay, test_results="Abnormal" if abnormal else "Normal",
                              age=rng.randrange(1, 90)))
    return admissions(spark, rows)


def test_stay_model_beats_mean_on_held_out_rows(spark):
    held = models.fit_stay_length_model(planted(spark)).predictions
    r = held.agg(
        F.sqrt(F.avg((F.col("predicted_length_of_stay") - F.col("length_of_stay")) ** 2)).alias("rmse"),
        F.stddev_pop("length_of_stay").alias("spread"),
    ).first()
    assert r.rmse < 0.2 * r.spread


def test_abnormal_model_separates_on_held_out_rows(spark):
    held = models.fit_abnormal_result_model(planted(spark)).predictions
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_abnormal", labelCol="label").evaluate(
        held.withColumn("label", F.col("is_abnormal").cast("double"))
    )
    assert auc > 0.85


def test_models_run_on_given_tables(spark):
    df = read_admissions(spark, data_dir("sf0.001"))
    assert models.stay_length_model(df).count() > 0
    assert models.abnormal_result_model(df).where(F.col("probability_abnormal").between(0, 1)).count() > 0


def test_distinct_patient_estimates_within_error(spark):
    df = read_admissions(spark, data_dir("sf0.01"))
    exact = {r.hospital: r.n for r in df.groupBy("hospital").agg(F.countDistinct("name").alias("n")).collect()}
    estimates = approximate.approx_patients_by_hospital(df).collect()
    errors = [abs(r.estimated_patients - exact[r.hospital]) / exact[r.hospital] for r in estimates]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(r.estimated_patients <= r.admissions for r in estimates)
    monthly = approximate.approx_monthly_distinct_patients(df).collect()
    exact_m = {r.m: r.n for r in df.groupBy(F.trunc("date_of_admission", "month").alias("m")).agg(F.countDistinct("name").alias("n")).collect()}
    assert all(abs(r.estimated_patients - exact_m[r.month_start]) <= 0.15 * exact_m[r.month_start] for r in monthly)


def test_percentiles_within_rank_error(spark):
    df = read_admissions(spark, data_dir("sf0.01"))
    bills = defaultdict(list)
    for r in df.where(F.col("billing_amount").isNotNull()).select("medical_condition", "billing_amount").collect():
        bills[r.medical_condition].append(r.billing_amount)
    for r in approximate.billing_percentiles_by_condition(df).collect():
        ordered = sorted(bills[r.medical_condition])
        m = len(ordered)
        assert r.bills_counted == m
        assert r.p25_billing <= r.p50_billing <= r.p75_billing <= r.p90_billing
        for q, value in ((0.25, r.p25_billing), (0.5, r.p50_billing), (0.75, r.p75_billing), (0.9, r.p90_billing)):
            exact_pos = math.ceil(q * m)
            positions = [i + 1 for i, b in enumerate(ordered) if b == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= math.ceil(0.01 * m)


def test_name_normalisation_rules():
    composed = unicodedata.normalize("NFC", "Zoë")
    decomposed = unicodedata.normalize("NFD", "Zoë")
    assert normalize_name_text(f"  {decomposed.upper()}   Smith ") == normalize_name_text(f"{composed} smith") == "zoë smith"


def test_name_variant_groups_match_direct_computation(spark):
    # Made-up names: one patient written four ways, and a name with no variant.
    names = ["Zoë Smith", unicodedata.normalize("NFD", "Zoë Smith"), "ZOË  SMITH", " zoë smith", "Solo Name", "Zoë Smith"]
    extra = admissions(spark, [admission(name=n) for n in names])
    df = read_admissions(spark, data_dir("odd")).unionByName(extra)
    groups = defaultdict(lambda: [set(), 0])
    for r in df.groupBy("name").count().collect():
        key = normalize_name_text(r["name"])
        groups[key][0].add(r["name"])
        groups[key][1] += r["count"]
    expected = {k: (sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    actual = {r.normalized_name: (r.variants, r.admissions) for r in profiles.name_variant_groups(df).collect()}
    assert actual == expected
    assert expected["zoë smith"][1] == 5


def test_held_out_split_keeps_copies_together(spark):
    # 5,000 distinct rows, each four times.
    rows = spark.range(20_000).select((F.col("id") % 5_000).alias("key"), (F.col("id") % 5_000 % 7).alias("other"))
    train, test = models._split(rows, 0.2, seed=7)
    train_keys = {tuple(r) for r in train.distinct().collect()}
    test_keys = {tuple(r) for r in test.distinct().collect()}
    assert len(train_keys | test_keys) == 5_000
    assert not train_keys & test_keys  # a repeated row is never on both sides
    assert train.count() + test.count() == 20_000
    assert 0.17 < test.count() / 20_000 < 0.23
    assert {tuple(r) for r in models._split(rows, 0.2, seed=7)[1].collect()} == {tuple(r) for r in test.collect()}


def test_ascii_names_normalised_in_spark_as_in_python(spark):
    rng = random.Random(3)
    every_ascii = "".join(chr(i) for i in range(128))
    names = [every_ascii, f" \x1c{every_ascii}\t\x0b ", None, "", "   ", "Zoë  Smith", "ＡＢＣ"]
    for _ in range(300):
        names.append("".join(rng.choice("aB \t\n\r\x0b\x0c\x1c\x1f.-'Zz") for _ in range(rng.randrange(0, 12))))
    df = spark.createDataFrame([(n,) for n in names], "name string")
    actual = [(r.name, r.key) for r in df.withColumn("key", normalized_name(F.col("name"))).collect()]
    assert len(actual) == len(names)
    assert all(key == normalize_name_text(name) for name, key in actual)
