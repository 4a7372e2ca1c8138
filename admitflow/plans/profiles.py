"""Audits and breakdowns of the loaded admissions table.

Data-quality audits (repeated rows, implausible rows, contract breaks, name variants,
null profile) and finer breakdowns of the analyses (per hospital and month, per payer,
per doctor and hospital, per patient). Each function takes the admissions DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.functions.contract import breaks_table_contract, table_row_reasons
from admitflow.functions.text import normalized_name
from admitflow.operators.aggregates import sorted_distinct_list
from admitflow.operators.materialize import materialize
from admitflow.operators.outliers import peer_zscores
from admitflow.operators.ranking import global_rank
from admitflow.operators.rows import row_counts
from admitflow.operators.standardization import observed_vs_expected
from admitflow.operators.windows import growth_pct, partition_total, previous_value, share_of_partition
from admitflow.plans.dashboard import with_risk
from admitflow.schema import ADMISSION_COLUMNS


def repeated_admission_rows(admissions: DataFrame) -> DataFrame:
    """Row values occurring more than once (all 14 columns equal, null equal to null), with
    their number of copies: batches appended twice show up here."""
    return row_counts(admissions, ADMISSION_COLUMNS, "copies").where(F.col("copies") >= 2)


REPEATED_ADMISSION_ROWS_SQL = """
SELECT *, count(*) AS copies FROM admissions GROUP BY ALL HAVING count(*) >= 2
"""


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed, one copy of each distinct row kept."""
    return admissions.dropDuplicates()


DISTINCT_ADMISSIONS_SQL = """
SELECT DISTINCT * FROM admissions
"""


def implausible_admissions_audit(admissions: DataFrame) -> DataFrame:
    """Rows that loaded although implausible: a negative age or a discharge before admission."""
    negative_age = F.col("age") < 0
    discharge_first = F.col("discharge_date") < F.col("date_of_admission")
    reasons = X.check_labels([(negative_age, "negative_age"), (discharge_first, "discharge_before_admission")])
    return admissions.where(negative_age | discharge_first).select(
        "name",
        "age",
        "hospital",
        "date_of_admission",
        "discharge_date",
        "billing_amount",
        X.stay_days().alias("length_of_stay"),
        reasons.alias("reasons"),
    )


IMPLAUSIBLE_ADMISSIONS_AUDIT_SQL = """
SELECT name, age, hospital, date_of_admission, discharge_date, billing_amount,
       CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay,
       list_sort(list_distinct([CASE WHEN age < 0 THEN 'negative_age' END,
                                CASE WHEN discharge_date < date_of_admission THEN 'discharge_before_admission' END]))
           AS reasons
FROM admissions
WHERE age < 0 OR discharge_date < date_of_admission
"""


def table_contract_violations(admissions: DataFrame) -> DataFrame:
    """Rows of the loaded table that break the table contract, with every reason."""
    return admissions.where(breaks_table_contract()).select(*ADMISSION_COLUMNS, table_row_reasons().alias("reasons"))


TABLE_CONTRACT_VIOLATIONS_SQL = """
WITH r AS (
    SELECT *, list_sort(list_distinct([
        CASE WHEN name IS NULL THEN 'name:missing' END,
        CASE WHEN age IS NULL THEN 'age:missing' END,
        CASE WHEN gender IS NULL THEN 'gender:missing' END,
        CASE WHEN blood_type IS NULL THEN 'blood_type:missing' END,
        CASE WHEN medical_condition IS NULL THEN 'medical_condition:missing' END,
        CASE WHEN date_of_admission IS NULL THEN 'date_of_admission:missing' END,
        CASE WHEN doctor IS NULL THEN 'doctor:missing' END,
        CASE WHEN hospital IS NULL THEN 'hospital:missing' END,
        CASE WHEN admission_type IS NULL THEN 'admission_type:missing' END,
        CASE WHEN length(name) > 255 THEN 'name:too_long' END,
        CASE WHEN length(gender) > 50 THEN 'gender:too_long' END,
        CASE WHEN length(blood_type) > 10 THEN 'blood_type:too_long' END,
        CASE WHEN length(doctor) > 255 THEN 'doctor:too_long' END,
        CASE WHEN length(hospital) > 255 THEN 'hospital:too_long' END,
        CASE WHEN length(insurance_provider) > 255 THEN 'insurance_provider:too_long' END,
        CASE WHEN length(admission_type) > 50 THEN 'admission_type:too_long' END
    ])) AS reasons
    FROM admissions
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def name_variant_groups(admissions: DataFrame) -> DataFrame:
    """Names that are different strings but equal after normalising Unicode form, case and
    white space: the analyses count them as different patients."""
    names = admissions.groupBy("name").agg(F.count(F.lit(1)).alias("_rows"))
    # Normalisation runs once per distinct name, not per row.
    normalized = names.withColumn("normalized_name", normalized_name(F.col("name")))
    groups = normalized.groupBy("normalized_name").agg(
        F.sort_array(F.collect_list("name")).alias("variants"),
        F.sum("_rows").alias("admissions"),
    )
    return groups.where(F.size("variants") >= 2).select("normalized_name", "variants", "admissions")


def column_null_profile(admissions: DataFrame) -> DataFrame:
    """Per column: null count and exact number of distinct non-null values.

    The table is unpivoted to (column, value as text) and grouped by both, so each column's
    distinct count runs as an ordinary partial aggregation rather than 14 distinct
    aggregates over one expanded row set. Text casts are one-to-one per column type."""
    cells = admissions.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in ADMISSION_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in ADMISSION_COLUMNS]), F.col("column_name"))
    # An empty table has no values to count, but still its columns.
    names = admissions.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in ADMISSION_COLUMNS])).alias("column_name"))
    counted = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("null_count", "distinct_values")]
    return names.join(profile, "column_name", "left").orderBy(order).select("column_name", *counted)


COLUMN_NULL_PROFILE_SQL = """
SELECT column_name, null_count, distinct_values FROM (
    SELECT 1 AS k, 'name' AS column_name, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_values FROM admissions
    UNION ALL SELECT 2, 'age', count(*) - count(age), count(DISTINCT age) FROM admissions
    UNION ALL SELECT 3, 'gender', count(*) - count(gender), count(DISTINCT gender) FROM admissions
    UNION ALL SELECT 4, 'blood_type', count(*) - count(blood_type), count(DISTINCT blood_type) FROM admissions
    UNION ALL SELECT 5, 'medical_condition', count(*) - count(medical_condition), count(DISTINCT medical_condition) FROM admissions
    UNION ALL SELECT 6, 'date_of_admission', count(*) - count(date_of_admission), count(DISTINCT date_of_admission) FROM admissions
    UNION ALL SELECT 7, 'doctor', count(*) - count(doctor), count(DISTINCT doctor) FROM admissions
    UNION ALL SELECT 8, 'hospital', count(*) - count(hospital), count(DISTINCT hospital) FROM admissions
    UNION ALL SELECT 9, 'insurance_provider', count(*) - count(insurance_provider), count(DISTINCT insurance_provider) FROM admissions
    UNION ALL SELECT 10, 'billing_amount', count(*) - count(billing_amount), count(DISTINCT billing_amount) FROM admissions
    UNION ALL SELECT 11, 'admission_type', count(*) - count(admission_type), count(DISTINCT admission_type) FROM admissions
    UNION ALL SELECT 12, 'discharge_date', count(*) - count(discharge_date), count(DISTINCT discharge_date) FROM admissions
    UNION ALL SELECT 13, 'medication', count(*) - count(medication), count(DISTINCT medication) FROM admissions
    UNION ALL SELECT 14, 'test_results', count(*) - count(test_results), count(DISTINCT test_results) FROM admissions
) ORDER BY k
"""


def comorbidity_patterns(admissions: DataFrame, min_admissions: int = 2) -> DataFrame:
    """How many repeat patients share each combination of conditions, and their admissions."""
    patients = admissions.groupBy("name").agg(
        F.count(F.lit(1)).alias("_rows"),
        sorted_distinct_list("medical_condition").alias("conditions_seen"),
    ).where(F.col("_rows") >= min_admissions)
    return patients.groupBy("conditions_seen").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("_rows").alias("admissions"),
    ).orderBy(F.desc("patients"), "conditions_seen")


COMORBIDITY_PATTERNS_SQL = """
WITH p AS (
    SELECT name, count(*) AS n, string_agg(DISTINCT medical_condition, ', ' ORDER BY medical_condition) AS conditions_seen
    FROM admissions GROUP BY name HAVING count(*) >= 2
)
SELECT conditions_seen, count(*) AS patients, sum(n) AS admissions
FROM p GROUP BY conditions_seen ORDER BY patients DESC, conditions_seen
"""


def critical_risk_profile(admissions: DataFrame, critical_score: int = 8) -> DataFrame:
    """The critical tier broken down by its four score parts."""
    stay = X.stay_days()
    parts = admissions.select(
        X.age_points().alias("age_points"),
        X.stay_points(stay).alias("stay_points"),
        X.test_points().alias("test_points"),
        X.admission_points().alias("admission_points"),
    ).withColumn(
        "total_risk_score", (F.col("age_points") + F.col("stay_points") + F.col("test_points") + F.col("admission_points")).cast("int")
    )
    return (
        parts.where(F.col("total_risk_score") >= critical_score)
        .groupBy("age_points", "stay_points", "test_points", "admission_points", "total_risk_score")
        .agg(F.count(F.lit(1)).alias("admissions"))
        .orderBy(F.desc("admissions"))
    )


CRITICAL_RISK_PROFILE_SQL = """
WITH p AS (
    SELECT CAST(CASE WHEN age >= 75 THEN 3 WHEN age >= 55 THEN 2 WHEN age >= 35 THEN 1 ELSE 0 END AS INTEGER) AS age_points,
           CAST(CASE WHEN discharge_date - date_of_admission > 25 THEN 3
                     WHEN discharge_date - date_of_admission > 15 THEN 2
                     WHEN discharge_date - date_of_admission > 7 THEN 1 ELSE 0 END AS INTEGER) AS stay_points,
           CAST(CASE WHEN test_results = 'Abnormal' THEN 2 WHEN test_results = 'Inconclusive' THEN 1 ELSE 0 END AS INTEGER) AS test_points,
           CAST(CASE WHEN admission_type = 'Emergency' THEN 2 WHEN admission_type = 'Urgent' THEN 1 ELSE 0 END AS INTEGER) AS admission_points
    FROM admissions
)
SELECT age_points, stay_points, test_points, admission_points,
       CAST(age_points + stay_points + test_points + admission_points AS INTEGER) AS total_risk_score,
       count(*) AS admissions
FROM p WHERE age_points + stay_points + test_points + admission_points >= 8
GROUP BY 1, 2, 3, 4, 5 ORDER BY admissions DESC
"""


def patient_lifetime_rank(admissions: DataFrame) -> DataFrame:
    """Every patient name with a bill, ranked by exact lifetime billing over the whole table
    (rank 1 is the largest; equal totals share a rank). Ranked without a global window."""
    patients = (
        admissions.groupBy("name")
        .agg(F.count(F.lit(1)).alias("admissions"), X.money_total("billing_amount").alias("lifetime_billing"))
        .where(F.col("lifetime_billing").isNotNull())
    )
    ranked = global_rank(materialize(patients), "lifetime_billing", "billing_rank")
    return ranked.select("name", "admissions", "lifetime_billing", F.col("billing_rank").cast("long").alias("billing_rank"))


PATIENT_LIFETIME_RANK_SQL = """
WITH p AS (
    SELECT name, count(*) AS admissions, sum(CAST(billing_amount * 100 AS BIGINT)) AS cents
    FROM admissions GROUP BY name HAVING count(billing_amount) > 0
)
SELECT name, admissions, CAST(cents AS DECIMAL(38,0)) * 0.01 AS lifetime_billing,
       rank() OVER (ORDER BY cents DESC) AS billing_rank
FROM p
"""


def readmission_gaps(admissions: DataFrame) -> DataFrame:
    """Per patient name and admission day: rows that day, the previous admission day of the
    same name and the gap in days. Rows are first collapsed to (name, day), so a window
    partition holds one row per admission day of a name, not its raw rows."""
    days = admissions.groupBy("name", "date_of_admission").agg(F.count(F.lit(1)).alias("admissions_that_day"))
    days = days.withColumn("previous_admission", previous_value("date_of_admission", ["date_of_admission"], ["name"]))
    return days.withColumn("gap_days", F.datediff("date_of_admission", "previous_admission"))


READMISSION_GAPS_SQL = """
WITH d AS (
    SELECT name, date_of_admission, count(*) AS admissions_that_day FROM admissions GROUP BY 1, 2
), l AS (
    SELECT *, lag(date_of_admission) OVER (PARTITION BY name ORDER BY date_of_admission) AS previous_admission FROM d
)
SELECT *, CAST(date_of_admission - previous_admission AS INTEGER) AS gap_days FROM l
"""


def hospital_monthly_trend(admissions: DataFrame) -> DataFrame:
    """Monthly admissions and billing per hospital, with growth against the hospital's
    previous month that has admissions."""
    monthly = admissions.groupBy(
        "hospital",
        F.year("date_of_admission").alias("admission_year"),
        F.month("date_of_admission").alias("admission_month"),
    ).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        X.money_total("billing_amount").alias("total_billing"),
    )
    monthly = monthly.withColumn(
        "prev_month_admissions",
        previous_value("total_admissions", ["admission_year", "admission_month"], ["hospital"]),
    )
    return monthly.withColumn("mom_growth_pct", growth_pct("total_admissions", "prev_month_admissions"))


HOSPITAL_MONTHLY_TREND_SQL = """
WITH m AS (
    SELECT hospital, CAST(year(date_of_admission) AS INTEGER) AS admission_year,
           CAST(month(date_of_admission) AS INTEGER) AS admission_month,
           count(*) AS total_admissions,
           CAST(sum(CAST(billing_amount * 100 AS BIGINT)) AS DECIMAL(38,0)) * 0.01 AS total_billing
    FROM admissions GROUP BY 1, 2, 3
), p AS (
    SELECT *, lag(total_admissions) OVER (PARTITION BY hospital ORDER BY admission_year, admission_month)
              AS prev_month_admissions
    FROM m
)
SELECT *, CAST(sign(total_admissions - prev_month_admissions)
               * ((2000 * abs(total_admissions - prev_month_admissions) + prev_month_admissions) // (2 * prev_month_admissions))
               AS DECIMAL(38,0)) * 0.1 AS mom_growth_pct
FROM p
"""


def payer_mix_by_hospital(admissions: DataFrame) -> DataFrame:
    """Share of each insurer (null is its own group) in every hospital's admissions."""
    pairs = admissions.groupBy("hospital", "insurance_provider").agg(
        F.count(F.lit(1)).alias("admissions"),
        X.money_total("billing_amount").alias("total_billed"),
    )
    return pairs.select(
        "hospital",
        "insurance_provider",
        "admissions",
        share_of_partition("admissions", ["hospital"]).alias("pct_within_hospital"),
        "total_billed",
    )


PAYER_MIX_BY_HOSPITAL_SQL = """
WITH g AS (
    SELECT hospital, insurance_provider, count(*) AS admissions,
           CAST(sum(CAST(billing_amount * 100 AS BIGINT)) AS DECIMAL(38,0)) * 0.01 AS total_billed
    FROM admissions GROUP BY 1, 2
), s AS (
    SELECT *, sum(admissions) OVER (PARTITION BY hospital) AS total FROM g
)
SELECT hospital, insurance_provider, admissions,
       CAST((2000 * admissions + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS pct_within_hospital,
       total_billed
FROM s
"""


def age_band_risk_matrix(admissions: DataFrame) -> DataFrame:
    """Admissions per age band and risk tier, with the tier's share within the band."""
    cells = with_risk(admissions).groupBy(X.age_band().alias("age_band"), "risk_tier").agg(
        F.count(F.lit(1)).alias("admissions")
    )
    return cells.select(
        "age_band", "risk_tier", "admissions", share_of_partition("admissions", ["age_band"]).alias("pct_within_band")
    ).orderBy("age_band", "risk_tier")


AGE_BAND_RISK_MATRIX_SQL = """
WITH t AS (
    SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17 (Pediatric)'
                WHEN age BETWEEN 18 AND 34 THEN '18-34 (Young Adult)'
                WHEN age BETWEEN 35 AND 54 THEN '35-54 (Middle Aged)'
                WHEN age BETWEEN 55 AND 74 THEN '55-74 (Senior)'
                ELSE '75+ (Elderly)' END AS age_band,
           CASE WHEN age >= 75 THEN 3 WHEN age >= 55 THEN 2 WHEN age >= 35 THEN 1 ELSE 0 END
         + CASE WHEN discharge_date - date_of_admission > 25 THEN 3
                WHEN discharge_date - date_of_admission > 15 THEN 2
                WHEN discharge_date - date_of_admission > 7 THEN 1 ELSE 0 END
         + CASE WHEN test_results = 'Abnormal' THEN 2 WHEN test_results = 'Inconclusive' THEN 1 ELSE 0 END
         + CASE WHEN admission_type = 'Emergency' THEN 2 WHEN admission_type = 'Urgent' THEN 1 ELSE 0 END AS score
    FROM admissions
), g AS (
    SELECT age_band,
           CASE WHEN score >= 8 THEN 'CRITICAL' WHEN score >= 5 THEN 'HIGH RISK'
                WHEN score >= 3 THEN 'MODERATE' ELSE 'LOW RISK' END AS risk_tier,
           count(*) AS admissions
    FROM t GROUP BY 1, 2
), s AS (
    SELECT *, sum(admissions) OVER (PARTITION BY age_band) AS total FROM g
)
SELECT age_band, risk_tier, admissions,
       CAST((2000 * admissions + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS pct_within_band
FROM s ORDER BY age_band, risk_tier
"""


def stay_length_distribution(admissions: DataFrame) -> DataFrame:
    """Histogram of length of stay in days per condition; null and negative stays included."""
    return admissions.groupBy("medical_condition", X.stay_days().alias("length_of_stay")).agg(
        F.count(F.lit(1)).alias("admissions")
    ).orderBy("medical_condition", F.asc_nulls_last("length_of_stay"))


STAY_LENGTH_DISTRIBUTION_SQL = """
SELECT medical_condition, CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay, count(*) AS admissions
FROM admissions GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def insurer_monthly_billing(admissions: DataFrame) -> DataFrame:
    """Admissions and total billed per insurer (null is a group) and calendar month."""
    return admissions.groupBy("insurance_provider", X.month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("admissions"),
        X.money_total("billing_amount").alias("total_billed"),
    )


INSURER_MONTHLY_BILLING_SQL = """
SELECT insurance_provider, CAST(date_trunc('month', date_of_admission) AS DATE) AS month_start,
       count(*) AS admissions,
       CAST(sum(CAST(billing_amount * 100 AS BIGINT)) AS DECIMAL(38,0)) * 0.01 AS total_billed
FROM admissions GROUP BY 1, 2
"""


def doctor_hospital_mix(admissions: DataFrame) -> DataFrame:
    """Admissions per doctor and hospital and the share of the doctor's admissions at each."""
    pairs = admissions.groupBy("doctor", "hospital").agg(F.count(F.lit(1)).alias("admissions"))
    return pairs.select(
        "doctor", "hospital", "admissions", share_of_partition("admissions", ["doctor"]).alias("pct_of_doctor")
    )


DOCTOR_HOSPITAL_MIX_SQL = """
WITH g AS (SELECT doctor, hospital, count(*) AS admissions FROM admissions GROUP BY 1, 2),
s AS (SELECT *, sum(admissions) OVER (PARTITION BY doctor) AS total FROM g)
SELECT doctor, hospital, admissions,
       CAST((2000 * admissions + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS pct_of_doctor
FROM s
"""


def readmission_within_days(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Per hospital: admissions, those followed by another admission of the same patient
    name within `days` days (on a later day), and that share: the readmission rate. Every
    row counts as an admission; one without an admission date is never a readmission.

    Rows are first collapsed to the days of each name, where the next day is found, so a name
    has at most one row per calendar day in its window. The days followed by another are then
    joined to the (name, day, hospital) counts, a join that adaptive execution can split."""
    stays = admissions.select("name", "date_of_admission", "hospital")
    next_day = F.lead("date_of_admission").over(Window.partitionBy("name").orderBy("date_of_admission"))
    by_day = stays.where(F.col("date_of_admission").isNotNull()).select("name", "date_of_admission").distinct()
    followed = by_day.withColumn("_next", next_day).where(F.datediff("_next", "date_of_admission") <= days)
    cells = stays.groupBy("name", "date_of_admission", "hospital").agg(F.count(F.lit(1)).alias("_rows"))
    # Rows without a name count as one patient.
    followed = followed.select(F.col("name").alias("_name"), F.col("date_of_admission").alias("_day"), F.lit(True).alias("_readmitted"))
    same_day = F.col("name").eqNullSafe(F.col("_name")) & (F.col("date_of_admission") == F.col("_day"))
    flagged = cells.join(followed, same_day, "left")
    per_hospital = flagged.groupBy("hospital").agg(
        F.sum("_rows").alias("admissions"),
        F.coalesce(F.sum(F.when(F.col("_readmitted"), F.col("_rows"))), F.lit(0)).cast("long").alias("readmissions"),
    )
    return per_hospital.withColumn("readmission_rate_pct", X.percent(F.col("readmissions"), F.col("admissions"))).orderBy(
        F.desc("admissions"), "hospital"
    )


READMISSION_WITHIN_DAYS_SQL = """
WITH d AS (
    SELECT name, date_of_admission,
           lead(date_of_admission) OVER (PARTITION BY name ORDER BY date_of_admission) AS next_day
    FROM (SELECT DISTINCT name, date_of_admission FROM admissions WHERE date_of_admission IS NOT NULL)
), h AS (
    SELECT a.hospital, count(*) AS admissions,
           count(*) FILTER (WHERE d.next_day - a.date_of_admission <= 30) AS readmissions
    FROM admissions a LEFT JOIN d
      ON a.name IS NOT DISTINCT FROM d.name AND a.date_of_admission = d.date_of_admission
    GROUP BY a.hospital
)
SELECT hospital, admissions, readmissions,
       CAST((2000 * readmissions + admissions) // (2 * admissions) AS DECIMAL(38,0)) * 0.1 AS readmission_rate_pct
FROM h ORDER BY admissions DESC, hospital
"""


def length_of_stay_outliers(admissions: DataFrame, z: float = 2.0, tolerance: float = 1e-9) -> DataFrame:
    """Admissions whose stay is more than `z` sample deviations above the mean stay of their
    (condition, admission type) peer group; the stay counterpart of billing anomalies."""
    stays = admissions.withColumn("length_of_stay", X.stay_days()).where(F.col("length_of_stay").isNotNull())
    scored = peer_zscores(stays, ["medical_condition", "admission_type"], "length_of_stay").where(F.col("_z") > F.lit(z + tolerance))
    flagged = scored.select(
        "name",
        "age",
        "medical_condition",
        "admission_type",
        "hospital",
        "length_of_stay",
        F.col("_mean_rounded").alias("condition_avg_stay"),
        X.round_half_up("_sd", 2).alias("condition_stddev_stay"),
        X.round_half_up("_z", 2).alias("z_score"),
        F.lit("LONG STAY").alias("flag"),
    )
    return materialize(flagged).orderBy(F.desc("z_score"))


LENGTH_OF_STAY_OUTLIERS_SQL = """
WITH s AS (
    SELECT *, CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay
    FROM admissions WHERE discharge_date IS NOT NULL
), peer AS (
    SELECT medical_condition, admission_type, sum(length_of_stay) AS total, count(*) AS n,
           stddev_samp(CAST(length_of_stay AS DOUBLE)) AS sd
    FROM s GROUP BY 1, 2
), z AS (
    SELECT s.*, p.total, p.n, p.sd,
           (s.length_of_stay - CAST(p.total AS DOUBLE) / p.n) / NULLIF(p.sd, 0) AS z
    FROM s JOIN peer p ON s.medical_condition = p.medical_condition AND s.admission_type = p.admission_type
)
SELECT name, age, medical_condition, admission_type, hospital, length_of_stay,
       CAST(sign(total) * ((200 * abs(total) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS condition_avg_stay,
       CAST(round(sd, 2) AS DECIMAL(38,2)) AS condition_stddev_stay,
       CAST(round(z, 2) AS DECIMAL(38,2)) AS z_score,
       'LONG STAY' AS flag
FROM z WHERE z > 2 + 1e-9 ORDER BY z_score DESC
"""


def emergency_seasonality(admissions: DataFrame) -> DataFrame:
    """Emergency share of admissions per calendar month of the year, pooled over all years,
    next to the overall emergency share and the month's difference from it in percentage
    points: shows whether emergencies rise entering the winter months.

    The group-by has at most 13 keys (12 months and an unknown date), so every task sends
    at most 13 partial rows to the shuffle, and the overall totals are a window over those
    few aggregated rows."""
    monthly = admissions.groupBy(F.month("date_of_admission").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        X.count_equal("admission_type", "Emergency").alias("emergency_admissions"),
    )
    overall = X.percent(partition_total("emergency_admissions", []), partition_total("total_admissions", []))
    shares = monthly.select(
        "admission_month",
        X.month_abbrev(F.make_date(F.lit(2000), F.col("admission_month"), F.lit(1))).alias("month_name"),
        "total_admissions",
        "emergency_admissions",
        X.percent(F.col("emergency_admissions"), F.col("total_admissions")).alias("emergency_share_pct"),
        overall.alias("overall_share_pct"),
    )
    return shares.withColumn("share_vs_overall_pp", F.col("emergency_share_pct") - F.col("overall_share_pct")).orderBy(
        F.asc_nulls_last("admission_month")
    )


EMERGENCY_SEASONALITY_SQL = """
WITH m AS (
    SELECT CAST(month(date_of_admission) AS INTEGER) AS admission_month,
           count(*) AS total_admissions,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_admissions
    FROM admissions GROUP BY 1
), t AS (
    SELECT *, sum(total_admissions) OVER () AS n, sum(emergency_admissions) OVER () AS e FROM m
), s AS (
    SELECT admission_month,
           strftime(make_date(2000, admission_month, 1), '%b') AS month_name,
           total_admissions, emergency_admissions,
           CAST((2000 * emergency_admissions + total_admissions) // (2 * total_admissions) AS DECIMAL(38,0)) * 0.1
               AS emergency_share_pct,
           CAST((2000 * e + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS overall_share_pct
    FROM t
)
SELECT *, emergency_share_pct - overall_share_pct AS share_vs_overall_pp FROM s ORDER BY admission_month
"""


def case_mix_outcomes(
    admissions: DataFrame, unit: str = "doctor", z: float = 2.0, tolerance: float = 1e-9
) -> DataFrame:
    """Per `unit` (doctor or hospital): Abnormal test results observed against those
    expected from the unit's mix of medical conditions (indirect standardisation), so that
    units treating harder conditions are not flagged for it.

    A condition's Abnormal rate p is taken over the whole table. A unit's expected count
    is the sum over its admissions of p for the admission's condition; the z-score divides
    observed minus expected by the deviation it would have if every admission were an
    independent draw at its condition's rate, and units beyond `z` either way are
    flagged. Rows with a null result count as not Abnormal, as in every abnormal rate."""
    scored = observed_vs_expected(admissions, unit, "medical_condition", F.col("test_results") == F.lit("Abnormal"))
    flag = F.when(F.col("_z") > F.lit(z + tolerance), F.lit("ABOVE EXPECTED")).when(
        F.col("_z") < F.lit(-z - tolerance), F.lit("BELOW EXPECTED")
    )
    return scored.select(
        unit,
        F.col("_n").alias("admissions"),
        F.col("_observed").alias("observed_abnormal"),
        X.round_half_up("_expected", 2).alias("expected_abnormal"),
        X.percent(F.col("_observed"), F.col("_n")).alias("observed_rate_pct"),
        X.round_half_up(F.col("_expected") * F.lit(100.0) / F.col("_n"), 1).alias("expected_rate_pct"),
        X.round_half_up(F.try_divide(F.col("_observed").cast("double"), F.col("_expected")), 3).alias("abnormal_ratio"),
        X.round_half_up("_z", 2).alias("z_score"),
        flag.alias("flag"),
    ).orderBy(F.desc_nulls_last("z_score"), unit)


def doctor_case_mix_outcomes(admissions: DataFrame) -> DataFrame:
    """Per doctor: observed against expected Abnormal results given the doctor's conditions."""
    return case_mix_outcomes(admissions, "doctor")


def hospital_case_mix_outcomes(admissions: DataFrame) -> DataFrame:
    """Per hospital: observed against expected Abnormal results given the hospital's
    conditions; the case-mix adjusted counterpart of the outcome quartile of
    `hospital_efficiency`."""
    return case_mix_outcomes(admissions, "hospital")


CASE_MIX_OUTCOMES_SQL = """
WITH pairs AS (
    SELECT {unit}, medical_condition, count(*) AS n,
           count(*) FILTER (WHERE test_results = 'Abnormal') AS abnormal
    FROM admissions GROUP BY 1, 2
), rates AS (
    SELECT medical_condition, CAST(sum(abnormal) AS DOUBLE) / sum(n) AS p FROM pairs GROUP BY 1
), d AS (
    SELECT {unit}, sum(n) AS admissions, sum(abnormal) AS observed_abnormal,
           sum(n * p) AS expected, sum(n * p * (1 - p)) AS variance
    FROM pairs JOIN rates USING (medical_condition) GROUP BY 1
), z AS (
    SELECT *, CASE WHEN variance > 0 THEN (observed_abnormal - expected) / sqrt(variance) END AS z FROM d
)
SELECT {unit}, admissions, observed_abnormal,
       CAST(round(expected, 2) AS DECIMAL(38,2)) AS expected_abnormal,
       CAST((2000 * observed_abnormal + admissions) // (2 * admissions) AS DECIMAL(38,0)) * 0.1 AS observed_rate_pct,
       CAST(round(expected * 100 / admissions, 1) AS DECIMAL(38,1)) AS expected_rate_pct,
       CAST(round(observed_abnormal / NULLIF(expected, 0), 3) AS DECIMAL(38,3)) AS abnormal_ratio,
       CAST(round(z, 2) AS DECIMAL(38,2)) AS z_score,
       CASE WHEN z > 2 + 1e-9 THEN 'ABOVE EXPECTED' WHEN z < -2 - 1e-9 THEN 'BELOW EXPECTED' END AS flag
FROM z ORDER BY z_score DESC NULLS LAST, {unit}
"""

DOCTOR_CASE_MIX_OUTCOMES_SQL = CASE_MIX_OUTCOMES_SQL.format(unit="doctor")
HOSPITAL_CASE_MIX_OUTCOMES_SQL = CASE_MIX_OUTCOMES_SQL.format(unit="hospital")



def monthly_coverage(admissions: DataFrame) -> DataFrame:
    """Per calendar month of admission: admissions, the number of distinct days with an
    admission, the days in the month, the share of days covered, and a PARTIAL flag when
    some day has no admission, as in a month cut off at the start or end of the data.

    Rows are first reduced to one per admission day (partial aggregation before the
    shuffle), so a month's count of days needs no distinct aggregate over raw rows."""
    days = admissions.where(F.col("date_of_admission").isNotNull()).groupBy("date_of_admission").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    monthly = days.groupBy(X.month_start().alias("month_start")).agg(
        F.sum("_rows").alias("admissions"),
        F.count(F.lit(1)).alias("days_with_admissions"),
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        monthly.withColumn("days_in_month", days_in_month)
        .withColumn("coverage_pct", X.percent(F.col("days_with_admissions"), F.col("days_in_month")))
        .withColumn("flag", F.when(F.col("days_with_admissions") < F.col("days_in_month"), F.lit("PARTIAL")))
        .orderBy("month_start")
    )


MONTHLY_COVERAGE_SQL = """
WITH m AS (
    SELECT CAST(date_trunc('month', date_of_admission) AS DATE) AS month_start,
           count(*) AS admissions,
           count(DISTINCT date_of_admission) AS days_with_admissions
    FROM admissions WHERE date_of_admission IS NOT NULL GROUP BY 1
), d AS (
    SELECT *, CAST(day(last_day(month_start)) AS INTEGER) AS days_in_month FROM m
)
SELECT month_start, admissions, days_with_admissions, days_in_month,
       CAST((2000 * days_with_admissions + days_in_month) // (2 * days_in_month) AS DECIMAL(38,0)) * 0.1 AS coverage_pct,
       CASE WHEN days_with_admissions < days_in_month THEN 'PARTIAL' END AS flag
FROM d ORDER BY month_start
"""
