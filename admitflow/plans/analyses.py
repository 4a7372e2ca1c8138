"""The ten analyses of the admissions table.

Each function takes the admissions DataFrame and returns the analysis, sorted as it is
reported. Patients, doctors and hospitals are identified by their exact name strings; a
group's row count includes repeated rows. Means are exact decimal means of the non-null
values and every rounding is half away from zero.

Each analysis has its statement of record in DuckDB SQL next to it (`*_SQL`), written
independently over a view named `admissions`; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.operators.aggregates import sorted_distinct_list
from admitflow.operators.materialize import materialize
from admitflow.operators.outliers import peer_zscores
from admitflow.operators.ranking import global_ntile, rank_lookup
from admitflow.operators.windows import growth_pct, previous_value, share_of_partition

PEER_GROUP = ["medical_condition", "admission_type"]


def billing_anomalies(admissions: DataFrame, z: float = 2.0, tolerance: float = 1e-9) -> DataFrame:
    """Admissions whose bill is more than `z` sample standard deviations above the mean bill
    of their (condition, admission type) peer group. Every row counts towards its own group;
    a z within `tolerance` of the limit is not above it. Sorted by z descending."""
    scored = (
        peer_zscores(admissions.where(F.col("billing_amount").isNotNull()), PEER_GROUP, "billing_amount")
        .withColumnRenamed("_mean_rounded", "condition_avg")
        .where(F.col("_z") > F.lit(z + tolerance))
    )
    # A global sort reads its input twice, to sample and to sort: keep the few flagged rows.
    return materialize(anomaly_report(scored)).orderBy(F.desc("z_score"))


def anomaly_report(scored: DataFrame) -> DataFrame:
    """The reported columns of flagged admissions with _sd, _z and condition_avg."""
    return scored.select(
        "name",
        "age",
        "medical_condition",
        "admission_type",
        "insurance_provider",
        "billing_amount",
        "condition_avg",
        X.round_half_up("_sd", 2).alias("condition_stddev"),
        X.round_half_up("_z", 2).alias("z_score"),
        F.lit("BILLING ANOMALY").alias("flag"),
    )


BILLING_ANOMALIES_SQL = """
WITH peer AS (
    SELECT medical_condition, admission_type,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           stddev_samp(CAST(billing_amount AS DOUBLE)) AS sd
    FROM admissions
    GROUP BY medical_condition, admission_type
), scored AS (
    SELECT a.name, a.age, a.medical_condition, a.admission_type, a.insurance_provider, a.billing_amount,
           p.cents, p.bills, p.sd,
           (CAST(a.billing_amount AS DOUBLE) - CAST(p.cents AS DOUBLE) / p.bills / 100) / NULLIF(p.sd, 0) AS z
    FROM admissions a
    JOIN peer p ON a.medical_condition = p.medical_condition AND a.admission_type = p.admission_type
    WHERE a.billing_amount IS NOT NULL
)
SELECT name, age, medical_condition, admission_type, insurance_provider, billing_amount,
       CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 AS condition_avg,
       CAST(round(sd, 2) AS DECIMAL(38,2)) AS condition_stddev,
       CAST(round(z, 2) AS DECIMAL(38,2)) AS z_score,
       'BILLING ANOMALY' AS flag
FROM scored
WHERE z > 2 + 1e-9
ORDER BY z_score DESC
"""


def risk_segmentation(admissions: DataFrame, rules: X.RiskRules = X.STANDARD_RISK) -> DataFrame:
    """Additive risk score (0–10 by the standard rules) and tier for every admission (repeats
    included), sorted by score descending, then bill descending with nulls first."""
    stay = X.stay_days()
    scored = admissions.select(
        "name",
        "age",
        "medical_condition",
        "admission_type",
        "test_results",
        stay.alias("length_of_stay"),
        "billing_amount",
        X.risk_score(stay, rules).alias("total_risk_score"),
    ).withColumn("risk_tier", X.risk_tier(F.col("total_risk_score"), rules))
    return scored.orderBy(F.desc("total_risk_score"), F.desc_nulls_first("billing_amount"))


RISK_SEGMENTATION_SQL = """
WITH parts AS (
    SELECT name, age, medical_condition, admission_type, test_results,
           CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay,
           billing_amount,
           CASE WHEN age >= 75 THEN 3 WHEN age >= 55 THEN 2 WHEN age >= 35 THEN 1 ELSE 0 END
         + CASE WHEN discharge_date - date_of_admission > 25 THEN 3
                WHEN discharge_date - date_of_admission > 15 THEN 2
                WHEN discharge_date - date_of_admission > 7 THEN 1 ELSE 0 END
         + CASE WHEN test_results = 'Abnormal' THEN 2 WHEN test_results = 'Inconclusive' THEN 1 ELSE 0 END
         + CASE WHEN admission_type = 'Emergency' THEN 2 WHEN admission_type = 'Urgent' THEN 1 ELSE 0 END
           AS total_risk_score
    FROM admissions
)
SELECT *,
       CASE WHEN total_risk_score >= 8 THEN 'CRITICAL'
            WHEN total_risk_score >= 5 THEN 'HIGH RISK'
            WHEN total_risk_score >= 3 THEN 'MODERATE'
            ELSE 'LOW RISK' END AS risk_tier
FROM parts
ORDER BY total_risk_score DESC, billing_amount DESC NULLS FIRST
"""


def doctor_scorecard(admissions: DataFrame) -> DataFrame:
    """Per doctor: volume, revenue, mean bill and stay, outcome counts, abnormal rate,
    emergencies, and ranks by volume and by unrounded mean bill (null mean ranks first)."""
    stay = X.stay_days()
    per_doctor = admissions.groupBy("doctor").agg(
        F.count(F.lit(1)).alias("total_patients"),
        X.money_mean("billing_amount").alias("_mean_bill"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing_per_patient"),
        X.money_total("billing_amount").alias("total_revenue_generated"),
        X.mean_rounded(stay, 1).alias("avg_length_of_stay_days"),
        X.count_equal("test_results", "Normal").alias("normal_results"),
        X.count_equal("test_results", "Abnormal").alias("abnormal_results"),
        X.count_equal("test_results", "Inconclusive").alias("inconclusive_results"),
        X.count_equal("admission_type", "Emergency").alias("emergency_cases"),
    )
    # Read three times below (two rank histograms and the report): compute it once.
    per_doctor = materialize(per_doctor)
    by_volume = rank_lookup(per_doctor, "total_patients", "volume_rank")
    by_bill = rank_lookup(per_doctor, "_mean_bill", "billing_rank")
    ranked = per_doctor.join(by_volume, per_doctor["total_patients"].eqNullSafe(by_volume["_v"])).drop("_v")
    ranked = ranked.join(by_bill, ranked["_mean_bill"].eqNullSafe(by_bill["_v"])).drop("_v")
    return ranked.select(
        "doctor",
        "total_patients",
        "avg_billing_per_patient",
        "total_revenue_generated",
        "avg_length_of_stay_days",
        "normal_results",
        "abnormal_results",
        "inconclusive_results",
        X.percent(F.col("abnormal_results"), F.col("total_patients")).alias("abnormal_rate_pct"),
        "emergency_cases",
        F.col("volume_rank").cast("int").alias("volume_rank"),
        F.col("billing_rank").cast("int").alias("billing_rank"),
    ).orderBy(F.desc("total_patients"))


DOCTOR_SCORECARD_SQL = """
WITH per_doctor AS (
    SELECT doctor,
           count(*) AS n,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays,
           count(*) FILTER (WHERE test_results = 'Normal') AS normal_results,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal_results,
           count(*) FILTER (WHERE test_results = 'Inconclusive') AS inconclusive_results,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_cases
    FROM admissions
    GROUP BY doctor
)
SELECT doctor,
       n AS total_patients,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing_per_patient,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS total_revenue_generated,
       CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((20 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.1 END
           AS avg_length_of_stay_days,
       normal_results, abnormal_results, inconclusive_results,
       CAST((2000 * abnormal_results + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS abnormal_rate_pct,
       emergency_cases,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS volume_rank,
       CAST(rank() OVER (ORDER BY CAST(cents AS DOUBLE) / bills DESC NULLS FIRST) AS INTEGER) AS billing_rank
FROM per_doctor
ORDER BY total_patients DESC
"""


def insurer_coverage(admissions: DataFrame) -> DataFrame:
    """Billing statistics and admission-type mix per (insurer, condition); a null insurer is
    its own group. Sorted by insurer (nulls last), then total billed descending (nulls first)."""
    grouped = admissions.groupBy("insurance_provider", "medical_condition").agg(
        F.count(F.lit(1)).alias("patient_count"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        F.min("billing_amount").alias("min_billing"),
        F.max("billing_amount").alias("max_billing"),
        X.money_total("billing_amount").alias("total_billed"),
        X.count_equal("admission_type", "Emergency").alias("emergency_count"),
        X.count_equal("admission_type", "Elective").alias("elective_count"),
        X.count_equal("admission_type", "Urgent").alias("urgent_count"),
    )
    return grouped.select(
        "insurance_provider",
        "medical_condition",
        "patient_count",
        "avg_billing",
        "min_billing",
        "max_billing",
        "total_billed",
        "emergency_count",
        "elective_count",
        "urgent_count",
    ).orderBy(F.asc_nulls_last("insurance_provider"), F.desc_nulls_first("total_billed"))


INSURER_COVERAGE_SQL = """
WITH g AS (
    SELECT insurance_provider, medical_condition,
           count(*) AS patient_count,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           min(billing_amount) AS min_billing,
           max(billing_amount) AS max_billing,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_count,
           count(*) FILTER (WHERE admission_type = 'Elective') AS elective_count,
           count(*) FILTER (WHERE admission_type = 'Urgent') AS urgent_count
    FROM admissions
    GROUP BY insurance_provider, medical_condition
)
SELECT insurance_provider, medical_condition, patient_count,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       min_billing, max_billing,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS total_billed,
       emergency_count, elective_count, urgent_count
FROM g
ORDER BY insurance_provider ASC NULLS LAST, total_billed DESC NULLS FIRST
"""


def monthly_trend(admissions: DataFrame) -> DataFrame:
    """Monthly admissions and billing with growth against the previous month that has rows
    (across year ends; empty months are skipped, not filled). Sorted by year, month."""
    monthly = admissions.groupBy(
        F.year("date_of_admission").alias("admission_year"),
        F.month("date_of_admission").alias("admission_month"),
    ).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        X.money_total("billing_amount").alias("total_billing"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        X.count_equal("admission_type", "Emergency").alias("emergency_admissions"),
    )
    # One row per calendar month: the ordered window sees a few hundred rows at most.
    monthly = monthly.withColumn(
        "prev_month_admissions", previous_value("total_admissions", ["admission_year", "admission_month"])
    )
    return monthly.select(
        "admission_year",
        "admission_month",
        X.month_abbrev(F.make_date("admission_year", "admission_month", F.lit(1))).alias("month_name"),
        "total_admissions",
        "total_billing",
        "avg_billing",
        "emergency_admissions",
        "prev_month_admissions",
        growth_pct("total_admissions", "prev_month_admissions").alias("mom_growth_pct"),
    ).orderBy("admission_year", "admission_month")


MONTHLY_TREND_SQL = """
WITH m AS (
    SELECT CAST(year(date_of_admission) AS INTEGER) AS admission_year,
           CAST(month(date_of_admission) AS INTEGER) AS admission_month,
           count(*) AS total_admissions,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_admissions
    FROM admissions
    GROUP BY 1, 2
), p AS (
    SELECT *, lag(total_admissions) OVER (ORDER BY admission_year, admission_month) AS prev_month_admissions
    FROM m
)
SELECT admission_year, admission_month,
       strftime(make_date(admission_year, admission_month, 1), '%b') AS month_name,
       total_admissions,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS total_billing,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       emergency_admissions,
       prev_month_admissions,
       CAST(sign(total_admissions - prev_month_admissions)
            * ((2000 * abs(total_admissions - prev_month_admissions) + prev_month_admissions) // (2 * prev_month_admissions))
            AS DECIMAL(38,0)) * 0.1 AS mom_growth_pct
FROM p
ORDER BY admission_year, admission_month
"""


def repeat_patients(admissions: DataFrame, min_admissions: int = 2) -> DataFrame:
    """History of every exact patient name with at least `min_admissions` rows: conditions
    and medications seen, first and last admission, span and billing. Visits without a bill
    count in the per-visit average."""
    per_name = admissions.groupBy("name").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        sorted_distinct_list("medical_condition").alias("conditions_seen"),
        sorted_distinct_list("medication").alias("medications_prescribed"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
        X.money_sum("billing_amount").alias("_lifetime"),
    ).where(F.col("total_admissions") >= min_admissions)
    history = per_name.select(
        "name",
        "total_admissions",
        "conditions_seen",
        "medications_prescribed",
        "first_admission",
        "last_admission",
        F.datediff("last_admission", "first_admission").alias("days_as_patient"),
        F.col("_lifetime").cast(X.MONEY).alias("lifetime_billing"),
        X.round_ratio(F.col("_lifetime"), F.col("total_admissions"), 2).alias("avg_billing_per_visit"),
    )
    # The global sort samples its input to choose range boundaries and then reads it again.
    # Merging the distinct-value lists of millions of names is the costly step, so it runs
    # once, into a checkpoint, rather than once for the sample and once for the sort.
    return materialize(history).orderBy(F.desc("total_admissions"), F.desc_nulls_first("lifetime_billing"))


REPEAT_PATIENTS_SQL = """
WITH p AS (
    SELECT name,
           count(*) AS total_admissions,
           string_agg(DISTINCT medical_condition, ', ' ORDER BY medical_condition COLLATE "binary") AS conditions_seen,
           string_agg(DISTINCT medication, ', ' ORDER BY medication COLLATE "binary") AS medications_prescribed,
           min(date_of_admission) AS first_admission,
           max(date_of_admission) AS last_admission,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents
    FROM admissions
    GROUP BY name
    HAVING count(*) >= 2
)
SELECT name, total_admissions, conditions_seen, medications_prescribed, first_admission, last_admission,
       CAST(last_admission - first_admission AS INTEGER) AS days_as_patient,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS lifetime_billing,
       CAST(sign(cents) * ((2 * abs(cents) + total_admissions) // (2 * total_admissions)) AS DECIMAL(38,0)) * 0.01
           AS avg_billing_per_visit
FROM p
ORDER BY total_admissions DESC, lifetime_billing DESC NULLS FIRST
"""


def hospital_efficiency(admissions: DataFrame, tiles: int = 4) -> DataFrame:
    """Per hospital: volume, mean stay, mean bill, bill per stay day (ratio of the two
    unrounded means), abnormal rate, distinct doctors, and quartiles on rounded mean stay
    and rounded abnormal rate (ascending, nulls last; ties ordered by name)."""
    stay = X.stay_days()
    # Pre-aggregate per (hospital, doctor): the distinct doctor count then needs no extra
    # expansion, and a hot hospital's rows spread over its doctors in the first shuffle.
    per_pair = admissions.groupBy("hospital", "doctor").agg(
        F.count(F.lit(1)).alias("_n"),
        X.money_sum("billing_amount").alias("_bill_sum"),
        F.count("billing_amount").alias("_bills"),
        F.sum(stay).alias("_stay_sum"),
        F.count(stay).alias("_stays"),
        X.count_equal("test_results", "Abnormal").alias("_abnormal"),
    )
    per_hospital = per_pair.groupBy("hospital").agg(
        F.sum("_n").alias("total_patients"),
        F.sum("_bill_sum").alias("_bill_sum"),
        F.sum("_bills").alias("_bills"),
        F.sum("_stay_sum").alias("_stay_sum"),
        F.sum("_stays").alias("_stays"),
        F.sum("_abnormal").alias("_abnormal"),
        F.count(F.lit(1)).alias("num_doctors"),
    )
    report = per_hospital.select(
        "hospital",
        "total_patients",
        X.round_ratio(F.col("_stay_sum"), F.col("_stays"), 2).alias("avg_los_days"),
        X.round_ratio(F.col("_bill_sum"), F.col("_bills"), 2).alias("avg_billing"),
        X.ratio_of_means(F.col("_bill_sum"), F.col("_bills"), F.col("_stay_sum"), F.col("_stays"), 2).alias("billing_per_day"),
        X.percent(F.col("_abnormal"), F.col("total_patients")).alias("abnormal_rate_pct"),
        "num_doctors",
    )
    # Read three times below (two tilings and the report): compute it once.
    report = materialize(report)
    by_stay = global_ntile(report.select("hospital", "avg_los_days"), "avg_los_days", "hospital", tiles, "los_efficiency_quartile")
    by_outcome = global_ntile(
        report.select("hospital", "abnormal_rate_pct"), "abnormal_rate_pct", "hospital", tiles, "outcome_quality_quartile"
    )
    report = report.join(by_stay.select("hospital", "los_efficiency_quartile"), "hospital").join(
        by_outcome.select("hospital", "outcome_quality_quartile"), "hospital"
    )
    return report.orderBy(F.desc("total_patients"))


HOSPITAL_EFFICIENCY_SQL = """
WITH h AS (
    SELECT hospital,
           count(*) AS n,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal,
           count(DISTINCT doctor) AS num_doctors
    FROM admissions
    GROUP BY hospital
), r AS (
    SELECT hospital, n AS total_patients,
           CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((200 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.01 END
               AS avg_los_days,
           CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
               AS avg_billing,
           CASE WHEN bills > 0 AND stays > 0 AND stay_days <> 0 THEN
               CAST(sign(cents) * sign(stay_days)
                    * ((2 * abs(CAST(cents AS HUGEINT) * stays) + abs(CAST(bills AS HUGEINT) * stay_days))
                       // (2 * abs(CAST(bills AS HUGEINT) * stay_days))) AS DECIMAL(38,0)) * 0.01 END
               AS billing_per_day,
           CAST((2000 * abnormal + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS abnormal_rate_pct,
           num_doctors
    FROM h
)
SELECT *,
       CAST(ntile(4) OVER (ORDER BY avg_los_days ASC NULLS LAST, hospital) AS INTEGER) AS los_efficiency_quartile,
       CAST(ntile(4) OVER (ORDER BY abnormal_rate_pct ASC NULLS LAST, hospital) AS INTEGER) AS outcome_quality_quartile
FROM r
ORDER BY total_patients DESC
"""


def medication_effectiveness(admissions: DataFrame) -> DataFrame:
    """Outcome counts, normal-result rate, mean bill and mean stay per (medication,
    condition); a null medication is its own group. Sorted by condition, then rate descending."""
    stay = X.stay_days()
    grouped = admissions.groupBy("medication", "medical_condition").agg(
        F.count(F.lit(1)).alias("total_prescriptions"),
        X.count_equal("test_results", "Normal").alias("normal_outcomes"),
        X.count_equal("test_results", "Abnormal").alias("abnormal_outcomes"),
        X.count_equal("test_results", "Inconclusive").alias("inconclusive_outcomes"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        X.mean_rounded(stay, 1).alias("avg_los_days"),
    )
    return grouped.select(
        "medication",
        "medical_condition",
        "total_prescriptions",
        "normal_outcomes",
        "abnormal_outcomes",
        "inconclusive_outcomes",
        X.percent(F.col("normal_outcomes"), F.col("total_prescriptions")).alias("normal_rate_pct"),
        "avg_billing",
        "avg_los_days",
    ).orderBy("medical_condition", F.desc("normal_rate_pct"))


MEDICATION_EFFECTIVENESS_SQL = """
WITH g AS (
    SELECT medication, medical_condition,
           count(*) AS n,
           count(*) FILTER (WHERE test_results = 'Normal') AS normal_outcomes,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal_outcomes,
           count(*) FILTER (WHERE test_results = 'Inconclusive') AS inconclusive_outcomes,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays
    FROM admissions
    GROUP BY medication, medical_condition
)
SELECT medication, medical_condition, n AS total_prescriptions,
       normal_outcomes, abnormal_outcomes, inconclusive_outcomes,
       CAST((2000 * normal_outcomes + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS normal_rate_pct,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((20 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.1 END
           AS avg_los_days
FROM g
ORDER BY medical_condition, normal_rate_pct DESC
"""


def demographic_matrix(admissions: DataFrame, bands: Sequence[tuple[int, int, str]] = X.AGE_BANDS, other_band: str = X.ELDERLY_BAND) -> DataFrame:
    """Condition mix within each age band and gender: count, mean bill and stay, abnormal
    rate and share of the (band, gender) rows. Sorted by band, gender, count descending.
    `bands` are (low, high, label), inclusive; every other age falls in `other_band`."""
    stay = X.stay_days()
    grouped = admissions.groupBy(X.range_band("age", bands, other_band).alias("age_band"), "gender", "medical_condition").agg(
        F.count(F.lit(1)).alias("patient_count"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        X.mean_rounded(stay, 1).alias("avg_los_days"),
        X.count_equal("test_results", "Abnormal").alias("_abnormal"),
    )
    return grouped.select(
        "age_band",
        "gender",
        "medical_condition",
        "patient_count",
        "avg_billing",
        "avg_los_days",
        X.percent(F.col("_abnormal"), F.col("patient_count")).alias("abnormal_rate_pct"),
        share_of_partition("patient_count", ["age_band", "gender"]).alias("pct_of_demographic"),
    ).orderBy("age_band", "gender", F.desc("patient_count"))


DEMOGRAPHIC_MATRIX_SQL = """
WITH g AS (
    SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17 (Pediatric)'
                WHEN age BETWEEN 18 AND 34 THEN '18-34 (Young Adult)'
                WHEN age BETWEEN 35 AND 54 THEN '35-54 (Middle Aged)'
                WHEN age BETWEEN 55 AND 74 THEN '55-74 (Senior)'
                ELSE '75+ (Elderly)' END AS age_band,
           gender, medical_condition,
           count(*) AS n,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal
    FROM admissions
    GROUP BY 1, 2, 3
), s AS (
    SELECT *, sum(n) OVER (PARTITION BY age_band, gender) AS demographic_rows FROM g
)
SELECT age_band, gender, medical_condition, n AS patient_count,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((20 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.1 END
           AS avg_los_days,
       CAST((2000 * abnormal + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS abnormal_rate_pct,
       CAST((2000 * n + demographic_rows) // (2 * demographic_rows) AS DECIMAL(38,0)) * 0.1 AS pct_of_demographic
FROM s
ORDER BY age_band, gender, patient_count DESC
"""


def blood_type_concentration(admissions: DataFrame, high: float = 20, moderate: float = 15) -> DataFrame:
    """Share of each condition within each exact blood type, mean bill, abnormal rate and a
    flag for rounded shares above `high` or `moderate` percent. Sorted by blood type, then share descending."""
    grouped = admissions.groupBy("blood_type", "medical_condition").agg(
        F.count(F.lit(1)).alias("observed_count"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        X.count_equal("test_results", "Abnormal").alias("_abnormal"),
    )
    report = grouped.select(
        "blood_type",
        "medical_condition",
        "observed_count",
        share_of_partition("observed_count", ["blood_type"]).alias("pct_within_blood_type"),
        "avg_billing",
        X.percent(F.col("_abnormal"), F.col("observed_count")).alias("abnormal_rate_pct"),
    )
    report = report.withColumn(
        "concentration_flag", X.threshold_label(F.col("pct_within_blood_type"), [(">", high, "HIGH CONCENTRATION"), (">", moderate, "MODERATE")], "NORMAL")
    )
    return report.orderBy("blood_type", F.desc("pct_within_blood_type"))


BLOOD_TYPE_CONCENTRATION_SQL = """
WITH g AS (
    SELECT blood_type, medical_condition,
           count(*) AS n,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal
    FROM admissions
    GROUP BY blood_type, medical_condition
), s AS (
    SELECT *,
           CAST((2000 * n + sum(n) OVER (PARTITION BY blood_type)) // (2 * sum(n) OVER (PARTITION BY blood_type))
                AS DECIMAL(38,0)) * 0.1 AS share
    FROM g
)
SELECT blood_type, medical_condition, n AS observed_count,
       share AS pct_within_blood_type,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       CAST((2000 * abnormal + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS abnormal_rate_pct,
       CASE WHEN share > 20 THEN 'HIGH CONCENTRATION' WHEN share > 15 THEN 'MODERATE' ELSE 'NORMAL' END
           AS concentration_flag
FROM s
ORDER BY blood_type, pct_within_blood_type DESC
"""
