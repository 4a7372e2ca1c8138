"""Tables behind the dashboard and the reported findings.

Each function takes the admissions DataFrame. Counts include repeated rows; identities
are exact strings; money is summed exactly and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.operators.aggregates import sorted_distinct_array
from admitflow.operators.windows import leaders, partition_total, share_of_partition


def kpi_summary(admissions: DataFrame) -> DataFrame:
    """One row of headline figures over the whole table; an empty table gives zero counts
    and null means."""
    stay = X.stay_days()
    return admissions.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.countDistinct("name").alias("distinct_patients"),
        X.money_total("billing_amount").alias("total_billing"),
        X.mean_rounded("billing_amount", 2).alias("avg_billing"),
        X.mean_rounded(stay, 1).alias("avg_length_of_stay_days"),
        X.percent(X.count_equal("test_results", "Abnormal"), F.count(F.lit(1))).alias("abnormal_rate_pct"),
    )


KPI_SUMMARY_SQL = """
WITH k AS (
    SELECT count(*) AS n,
           count(DISTINCT name) AS distinct_patients,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal
    FROM admissions
)
SELECT n AS total_admissions, distinct_patients,
       CAST(cents AS DECIMAL(38,0)) * 0.01 AS total_billing,
       CASE WHEN bills > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + bills) // (2 * bills)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_billing,
       CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((20 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.1 END
           AS avg_length_of_stay_days,
       CASE WHEN n > 0 THEN CAST((2000 * abnormal + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 END AS abnormal_rate_pct
FROM k
"""


def with_risk(admissions: DataFrame) -> DataFrame:
    """Admissions with their total risk score and tier (see analyses.risk_segmentation)."""
    score = X.risk_score()
    return admissions.withColumn("total_risk_score", score).withColumn("risk_tier", X.risk_tier(F.col("total_risk_score")))


def risk_tier_distribution(admissions: DataFrame) -> DataFrame:
    """Count and share of admissions per risk tier that has rows."""
    tiers = with_risk(admissions).groupBy("risk_tier").agg(F.count(F.lit(1)).alias("admissions"))
    # At most four rows: the whole-table total is a window over four rows.
    return tiers.select("risk_tier", "admissions", share_of_partition("admissions", []).alias("pct_of_admissions"))


RISK_TIER_DISTRIBUTION_SQL = """
WITH t AS (
    SELECT CASE WHEN score >= 8 THEN 'CRITICAL' WHEN score >= 5 THEN 'HIGH RISK'
                WHEN score >= 3 THEN 'MODERATE' ELSE 'LOW RISK' END AS risk_tier
    FROM (
        SELECT CASE WHEN age >= 75 THEN 3 WHEN age >= 55 THEN 2 WHEN age >= 35 THEN 1 ELSE 0 END
             + CASE WHEN discharge_date - date_of_admission > 25 THEN 3
                    WHEN discharge_date - date_of_admission > 15 THEN 2
                    WHEN discharge_date - date_of_admission > 7 THEN 1 ELSE 0 END
             + CASE WHEN test_results = 'Abnormal' THEN 2 WHEN test_results = 'Inconclusive' THEN 1 ELSE 0 END
             + CASE WHEN admission_type = 'Emergency' THEN 2 WHEN admission_type = 'Urgent' THEN 1 ELSE 0 END AS score
        FROM admissions
    )
), g AS (
    SELECT risk_tier, count(*) AS admissions FROM t GROUP BY risk_tier
)
SELECT risk_tier, admissions,
       CAST((2000 * admissions + sum(admissions) OVER ()) // (2 * sum(admissions) OVER ()) AS DECIMAL(38,0)) * 0.1
           AS pct_of_admissions
FROM g
"""


def monthly_volume_revenue(admissions: DataFrame) -> DataFrame:
    """Admissions and revenue per calendar month of admission, keyed by the month's first day."""
    return admissions.groupBy(X.month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("admissions"),
        X.money_total("billing_amount").alias("revenue"),
    ).orderBy("month_start")


MONTHLY_VOLUME_REVENUE_SQL = """
SELECT CAST(date_trunc('month', date_of_admission) AS DATE) AS month_start,
       count(*) AS admissions,
       CAST(sum(CAST(billing_amount * 100 AS BIGINT)) AS DECIMAL(38,0)) * 0.01 AS revenue
FROM admissions
GROUP BY 1
ORDER BY 1
"""


def medication_outcome_mix(admissions: DataFrame) -> DataFrame:
    """Share of each test result within each medication, in long form; nulls are groups."""
    pairs = admissions.groupBy("medication", "test_results").agg(F.count(F.lit(1)).alias("admissions"))
    return pairs.select(
        "medication",
        "test_results",
        "admissions",
        share_of_partition("admissions", ["medication"]).alias("pct_within_medication"),
    )


MEDICATION_OUTCOME_MIX_SQL = """
WITH g AS (
    SELECT medication, test_results, count(*) AS admissions FROM admissions GROUP BY medication, test_results
), s AS (
    SELECT *, sum(admissions) OVER (PARTITION BY medication) AS total FROM g
)
SELECT medication, test_results, admissions,
       CAST((2000 * admissions + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS pct_within_medication
FROM s
"""


def hospital_stay_vs_cost(admissions: DataFrame) -> DataFrame:
    """Per hospital: volume, mean stay and bill per stay day (ratio of the two means)."""
    stay = X.stay_days()
    grouped = admissions.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("total_patients"),
        X.money_sum("billing_amount").alias("_bill_sum"),
        F.count("billing_amount").alias("_bills"),
        F.sum(stay).alias("_stay_sum"),
        F.count(stay).alias("_stays"),
    )
    return grouped.select(
        "hospital",
        "total_patients",
        X.round_ratio(F.col("_stay_sum"), F.col("_stays"), 2).alias("avg_los_days"),
        X.ratio_of_means(F.col("_bill_sum"), F.col("_bills"), F.col("_stay_sum"), F.col("_stays"), 2).alias(
            "billing_per_day"
        ),
    )


HOSPITAL_STAY_VS_COST_SQL = """
WITH h AS (
    SELECT hospital, count(*) AS n,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents,
           count(billing_amount) AS bills,
           sum(discharge_date - date_of_admission) AS stay_days,
           count(discharge_date - date_of_admission) AS stays
    FROM admissions
    GROUP BY hospital
)
SELECT hospital, n AS total_patients,
       CASE WHEN stays > 0 THEN CAST(sign(stay_days) * ((200 * abs(stay_days) + stays) // (2 * stays)) AS DECIMAL(38,0)) * 0.01 END
           AS avg_los_days,
       CASE WHEN bills > 0 AND stays > 0 AND stay_days <> 0 THEN
           CAST(sign(cents) * sign(stay_days)
                * ((2 * abs(CAST(cents AS HUGEINT) * stays) + abs(CAST(bills AS HUGEINT) * stay_days))
                   // (2 * abs(CAST(bills AS HUGEINT) * stay_days))) AS DECIMAL(38,0)) * 0.01 END
           AS billing_per_day
FROM h
"""


def billing_by_insurer(admissions: DataFrame) -> DataFrame:
    """Total billed and admission count per insurance provider; null is its own group."""
    return admissions.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("admissions"),
        X.money_total("billing_amount").alias("total_billed"),
    )


BILLING_BY_INSURER_SQL = """
SELECT insurance_provider, count(*) AS admissions,
       CAST(sum(CAST(billing_amount * 100 AS BIGINT)) AS DECIMAL(38,0)) * 0.01 AS total_billed
FROM admissions
GROUP BY insurance_provider
"""


def negative_billing_audit(admissions: DataFrame) -> DataFrame:
    """Every admission with a bill below zero (credits, adjustments or errors), repeats kept,
    sorted by bill then admission date."""
    return admissions.where(F.col("billing_amount") < 0).orderBy("billing_amount", "date_of_admission")


NEGATIVE_BILLING_AUDIT_SQL = """
SELECT * FROM admissions WHERE billing_amount < 0 ORDER BY billing_amount, date_of_admission
"""


def yearly_emergency_share(admissions: DataFrame) -> DataFrame:
    """Emergency admissions as a share of all admissions per calendar year."""
    yearly = admissions.groupBy(F.year("date_of_admission").alias("admission_year")).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        X.count_equal("admission_type", "Emergency").alias("emergency_admissions"),
    )
    return yearly.withColumn(
        "emergency_share_pct", X.percent(F.col("emergency_admissions"), F.col("total_admissions"))
    ).orderBy("admission_year")


YEARLY_EMERGENCY_SHARE_SQL = """
WITH y AS (
    SELECT CAST(year(date_of_admission) AS INTEGER) AS admission_year,
           count(*) AS total_admissions,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_admissions
    FROM admissions GROUP BY 1
)
SELECT *, CAST((2000 * emergency_admissions + total_admissions) // (2 * total_admissions) AS DECIMAL(38,0)) * 0.1
          AS emergency_share_pct
FROM y ORDER BY admission_year
"""


def patients_with_conditions(admissions: DataFrame) -> DataFrame:
    """One row per exact patient name: its row count and sorted distinct conditions."""
    return admissions.groupBy("name").agg(
        F.count(F.lit(1)).alias("admissions"),
        sorted_distinct_array("medical_condition").alias("conditions"),
    )


def readmission_summary(admissions: DataFrame, min_admissions: int = 2) -> DataFrame:
    """Repeat patients by number of admissions, split into one condition or several."""
    patients = patients_with_conditions(admissions).where(F.col("admissions") >= min_admissions)
    return (
        patients.groupBy(
            F.col("admissions").alias("admissions_per_patient"),
            F.when(F.size("conditions") <= 1, F.lit("single")).otherwise(F.lit("multiple")).alias("condition_pattern"),
        )
        .agg(F.count(F.lit(1)).alias("patients"))
        .orderBy("admissions_per_patient", "condition_pattern")
    )


READMISSION_SUMMARY_SQL = """
WITH p AS (
    SELECT name, count(*) AS n, count(DISTINCT medical_condition) AS conditions
    FROM admissions GROUP BY name HAVING count(*) >= 2
)
SELECT n AS admissions_per_patient,
       CASE WHEN conditions <= 1 THEN 'single' ELSE 'multiple' END AS condition_pattern,
       count(*) AS patients
FROM p GROUP BY 1, 2 ORDER BY 1, 2
"""


def top_condition_by_demographic(admissions: DataFrame) -> DataFrame:
    """The most frequent condition in each age band and gender (ties all kept), with its
    share of the band-and-gender rows and its abnormal rate."""
    cells = admissions.groupBy(X.age_band().alias("age_band"), "gender", "medical_condition").agg(
        F.count(F.lit(1)).alias("patient_count"),
        X.count_equal("test_results", "Abnormal").alias("_abnormal"),
    )
    cells = cells.withColumn("_demographic_rows", partition_total("patient_count", ["age_band", "gender"]))
    top = leaders(cells, ["age_band", "gender"], [F.desc("patient_count")])
    return top.select(
        "age_band",
        "gender",
        "medical_condition",
        "patient_count",
        X.percent(F.col("patient_count"), F.col("_demographic_rows")).alias("pct_of_demographic"),
        X.percent(F.col("_abnormal"), F.col("patient_count")).alias("abnormal_rate_pct"),
    ).orderBy("age_band", "gender", "medical_condition")


TOP_CONDITION_BY_DEMOGRAPHIC_SQL = """
WITH c AS (
    SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17 (Pediatric)'
                WHEN age BETWEEN 18 AND 34 THEN '18-34 (Young Adult)'
                WHEN age BETWEEN 35 AND 54 THEN '35-54 (Middle Aged)'
                WHEN age BETWEEN 55 AND 74 THEN '55-74 (Senior)'
                ELSE '75+ (Elderly)' END AS age_band,
           gender, medical_condition, count(*) AS n,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal
    FROM admissions GROUP BY 1, 2, 3
), w AS (
    SELECT *, sum(n) OVER (PARTITION BY age_band, gender) AS total,
              max(n) OVER (PARTITION BY age_band, gender) AS top
    FROM c
)
SELECT age_band, gender, medical_condition, n AS patient_count,
       CAST((2000 * n + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS pct_of_demographic,
       CAST((2000 * abnormal + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS abnormal_rate_pct
FROM w WHERE n = top
ORDER BY age_band, gender, medical_condition
"""


def best_medication_by_condition(admissions: DataFrame) -> DataFrame:
    """Per condition, the medication(s) with the highest share of Normal results among all
    their rows (null results included); equal fractions tie and are all kept."""
    pairs = (
        admissions.where(F.col("medication").isNotNull())
        .groupBy("medical_condition", "medication")
        .agg(
            F.count(F.lit(1)).alias("total_prescriptions"),
            X.count_equal("test_results", "Normal").alias("normal_outcomes"),
        )
    )
    # The first 36 digits of normal / n, in two parts: equal fractions have equal digits, and
    # different ones with denominators below 10^18 differ in them.
    n, scale = F.col("total_prescriptions").cast("decimal(18,0)"), F.lit(10**18).cast("decimal(19,0)")
    shifted = F.col("normal_outcomes").cast("decimal(18,0)") * scale
    pairs = pairs.withColumn("_rate", F.struct(F.call_function("div", shifted, n), F.call_function("div", (shifted % n) * scale, n)))
    best = leaders(pairs, ["medical_condition"], [F.desc("_rate")])
    return best.select(
        "medical_condition",
        "medication",
        "total_prescriptions",
        "normal_outcomes",
        X.percent(F.col("normal_outcomes"), F.col("total_prescriptions")).alias("normal_rate_pct"),
    ).orderBy("medical_condition", "medication")


BEST_MEDICATION_BY_CONDITION_SQL = """
WITH p AS (
    SELECT medical_condition, medication, count(*) AS n,
           count(*) FILTER (WHERE test_results = 'Normal') AS normal
    FROM admissions WHERE medication IS NOT NULL
    GROUP BY 1, 2
), best AS (
    SELECT medical_condition, max_by(normal, CAST(normal AS DOUBLE) / n) AS bn, max_by(n, CAST(normal AS DOUBLE) / n) AS bd
    FROM p GROUP BY 1
)
SELECT p.medical_condition, p.medication, p.n AS total_prescriptions, p.normal AS normal_outcomes,
       CAST((2000 * p.normal + p.n) // (2 * p.n) AS DECIMAL(38,0)) * 0.1 AS normal_rate_pct
FROM p JOIN best b ON p.medical_condition = b.medical_condition
WHERE CAST(p.normal AS HUGEINT) * b.bd = CAST(b.bn AS HUGEINT) * p.n
ORDER BY 1, 2
"""


def top_payer_by_condition(admissions: DataFrame) -> DataFrame:
    """Per condition, the insurer(s) with the largest exact total billed; pairs without any
    bill never lead; ties are all kept."""
    pairs = (
        admissions.where(F.col("insurance_provider").isNotNull())
        .groupBy("medical_condition", "insurance_provider")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            X.money_total("billing_amount").alias("total_billed"),
        )
        .where(F.col("total_billed").isNotNull())
    )
    top = leaders(pairs, ["medical_condition"], [F.desc("total_billed")])
    return top.select("medical_condition", "insurance_provider", "patient_count", "total_billed").orderBy(
        "medical_condition", "insurance_provider"
    )


TOP_PAYER_BY_CONDITION_SQL = """
WITH p AS (
    SELECT medical_condition, insurance_provider, count(*) AS patient_count,
           sum(CAST(billing_amount * 100 AS BIGINT)) AS cents
    FROM admissions WHERE insurance_provider IS NOT NULL
    GROUP BY 1, 2
), w AS (
    SELECT *, max(cents) OVER (PARTITION BY medical_condition) AS top FROM p WHERE cents IS NOT NULL
)
SELECT medical_condition, insurance_provider, patient_count, CAST(cents AS DECIMAL(38,0)) * 0.01 AS total_billed
FROM w WHERE cents = top
ORDER BY 1, 2
"""
