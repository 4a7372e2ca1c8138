"""What goes together: blood types and conditions, conditions and seasons, risk factors and tiers.

Each analysis first counts rows per combination of values. All further steps work on those counts,
whose number depends on the values that occur and not on the size of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.operators.materialize import materialize
from admitflow.operators.windows import partition_total, share_of_partition


def _wide(c: str) -> Column:
    """A count whose products with other counts stay exact."""
    return F.col(c).cast("decimal(15,0)")


def blood_type_condition_association(admissions: DataFrame) -> DataFrame:
    """Admissions per blood type and condition against those expected if the two were independent,
    with the adjusted residual (about standard normal without an association; null when one value
    holds all rows)."""
    pairs = admissions.groupBy("blood_type", "medical_condition").agg(F.count(F.lit(1)).alias("observed_count"))
    totals = pairs.withColumns(
        {
            "_r": partition_total("observed_count", ["blood_type"]),
            "_c": partition_total("observed_count", ["medical_condition"]),
            "_n": F.sum("observed_count").over(Window.partitionBy(F.lit(0))),
        }
    )
    o, r, c, n = (_wide(v) for v in ("observed_count", "_r", "_c", "_n"))
    spread = F.sqrt(r.cast("double") * c.cast("double") * (n - r).cast("double") * (n - c).cast("double") / n.cast("double"))
    residual = F.when(spread > 0, (o * n - r * c).cast("double") / spread)
    return totals.select(
        "blood_type", "medical_condition", "observed_count",
        X.round_ratio(r * c, n, 2).alias("expected_count"),
        X.round_ratio(o * n, r * c, 2).alias("observed_to_expected"),
        X.round_half_up(residual, 2).alias("adjusted_residual"),
    )


def condition_seasonality(admissions: DataFrame) -> DataFrame:
    """Daily admissions of each condition per month of the year, all years pooled, against the
    condition's own daily average. The calendar runs from the table's first to its last admission, so
    months cut off at either end count with the days that were observed."""
    date = F.col("date_of_admission")
    counts = admissions.groupBy("medical_condition", F.month(date).alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("admissions"), F.min(date).alias("_first"), F.max(date).alias("_last")
    )
    counts = materialize(counts)
    span = counts.agg(F.min("_first").alias("first"), F.max("_last").alias("last")).where("first IS NOT NULL")
    months = span.withColumn("month", F.explode(F.sequence(F.trunc("first", "month"), F.col("last"), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    calendar = months.groupBy(F.month("month").alias("calendar_month"), (F.datediff("last", "first") + 1).cast("long").alias("_days")).agg(
        F.sum(days).alias("observed_days")
    )
    joined = counts.join(calendar, "calendar_month").withColumn("_total", partition_total("admissions", ["medical_condition"]))
    return joined.select(
        "medical_condition", "calendar_month", "admissions", "observed_days",
        X.round_ratio(F.col("admissions"), F.col("observed_days"), 2).alias("admissions_per_day"),
        X.round_ratio(_wide("admissions") * _wide("_days"), _wide("observed_days") * _wide("_total"), 2).alias("seasonal_index"),
    )


def risk_factor_influence(admissions: DataFrame, rules: X.RiskRules = X.STANDARD_RISK) -> DataFrame:
    """How many admissions of each risk tier would be in which tier if one factor were left out of the
    score. Rows are counted by their four score parts first, at most a few hundred combinations."""
    parts = {
        "age": X.threshold_label("age", rules.age, 0),
        "length_of_stay": X.threshold_label(X.stay_days(), rules.stay, 0),
        "test_results": X.category_score("test_results", rules.test_results, 0),
        "admission_type": X.category_score("admission_type", rules.admission_type, 0),
    }
    counts = admissions.groupBy(*[points.alias(name) for name, points in parts.items()]).agg(F.count(F.lit(1)).alias("n"))
    score = sum((F.col(name) for name in parts), F.lit(0))
    left_out = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("points")) for name in parts]))
    each = counts.select("n", score.alias("score"), left_out.alias("f"))
    moved = each.groupBy(
        "f.factor",
        X.risk_tier(F.col("score"), rules).alias("risk_tier"),
        X.risk_tier(F.col("score") - F.col("f.points"), rules).alias("tier_without_factor"),
    ).agg(F.sum("n").alias("admissions"))
    return moved.withColumn("pct_of_tier", share_of_partition("admissions", ["factor", "risk_tier"]))


# DuckDB statements over a view named `admissions`, each written from the table's rows.
BLOOD_TYPE_CONDITION_ASSOCIATION_SQL = """
WITH r AS (SELECT blood_type, count(*)::DOUBLE AS r FROM admissions GROUP BY 1),
     c AS (SELECT medical_condition, count(*)::DOUBLE AS c FROM admissions GROUP BY 1),
     n AS (SELECT count(*)::DOUBLE AS n FROM admissions),
     o AS (SELECT blood_type, medical_condition, count(*) AS o FROM admissions GROUP BY 1, 2)
SELECT blood_type, medical_condition, o,
       round(r * c / n, 2)::DECIMAL(38, 2), round(o / (r * c / n), 2)::DECIMAL(38, 2),
       round((o - r * c / n) / nullif(sqrt(r * c / n * (1 - r / n) * (1 - c / n)), 0), 2)::DECIMAL(38, 2)
FROM o JOIN r USING (blood_type) JOIN c USING (medical_condition), n
"""

CONDITION_SEASONALITY_SQL = """
WITH span AS (SELECT min(date_of_admission) AS first, max(date_of_admission) AS last FROM admissions),
     days AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM span),
     months AS (SELECT month(day) AS m, count(*) AS observed FROM days GROUP BY 1),
     rows AS (SELECT medical_condition, month(date_of_admission) AS m, count(*) AS n FROM admissions GROUP BY 1, 2)
SELECT medical_condition, m, n, observed, round(n / observed + 1e-9, 2)::DECIMAL(38, 2),
       round(n * (SELECT count(*) FROM days) / (observed * sum(n) OVER (PARTITION BY medical_condition)) + 1e-9, 2)::DECIMAL(38, 2)
FROM rows JOIN months USING (m)
"""

RISK_FACTOR_INFLUENCE_SQL = """
WITH points AS (
    SELECT CASE WHEN age >= 75 THEN 3 WHEN age >= 55 THEN 2 WHEN age >= 35 THEN 1 ELSE 0 END AS a,
           CASE WHEN discharge_date - date_of_admission > 25 THEN 3 WHEN discharge_date - date_of_admission > 15 THEN 2
                WHEN discharge_date - date_of_admission > 7 THEN 1 ELSE 0 END AS s,
           CASE test_results WHEN 'Abnormal' THEN 2 WHEN 'Inconclusive' THEN 1 ELSE 0 END AS t,
           CASE admission_type WHEN 'Emergency' THEN 2 WHEN 'Urgent' THEN 1 ELSE 0 END AS u
    FROM admissions
), without AS (
    SELECT a + s + t + u AS score, unnest(['age', 'length_of_stay', 'test_results', 'admission_type']) AS factor,
           unnest([s + t + u, a + t + u, a + s + u, a + s + t]) AS rest
    FROM points
), tiers AS (
    SELECT factor, CASE WHEN score >= 8 THEN 'CRITICAL' WHEN score >= 5 THEN 'HIGH RISK' WHEN score >= 3 THEN 'MODERATE' ELSE 'LOW RISK' END AS risk_tier,
           CASE WHEN rest >= 8 THEN 'CRITICAL' WHEN rest >= 5 THEN 'HIGH RISK' WHEN rest >= 3 THEN 'MODERATE' ELSE 'LOW RISK' END AS tier_without_factor
    FROM without
)
SELECT factor, risk_tier, tier_without_factor, count(*) AS admissions,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY factor, risk_tier) + 1e-9, 1)::DECIMAL(38, 1)
FROM tiers GROUP BY factor, risk_tier, tier_without_factor
"""
