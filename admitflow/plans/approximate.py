"""Approximate distinct counts and percentiles, trading a bounded error for speed at scale.

Distinct patients use HyperLogLog sketches, which merge partially per task and never gather a
group's names. Hospitals are many and mostly small, so theirs are of the kind that grows with its
group; percentiles use Spark's
`percentile_approx` (Greenwald–Khanna summaries, also merged partially).
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X

# Relative standard deviation of the distinct-count sketches: 5% error then lies beyond
# five standard deviations for all but a tiny share of groups.
DISTINCT_RSD = 0.01
# Percentile accuracy: the rank error is at most 1/ACCURACY of the group's values.
PERCENTILE_ACCURACY = 10_000
QUARTILES_AND_P90 = [0.25, 0.5, 0.75, 0.9]


def approx_patients_by_hospital(admissions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hospital: exact admissions and an estimate of distinct patient names."""
    precision = ceil(2 * log2(1.04 / rsd))
    # Hashed first, because the sketch passes over empty text.
    name = F.when(F.col("name").isNotNull(), F.xxhash64("name"))
    grouped = admissions.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(min(21, max(4, precision))))).alias("_estimate"),
    )
    return grouped.select("hospital", "admissions", F.least("_estimate", "admissions").alias("estimated_patients"))


def approx_monthly_distinct_patients(admissions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per calendar month of admission: exact admissions and estimated distinct patients."""
    grouped = admissions.groupBy(X.month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.approx_count_distinct("name", rsd).alias("_estimate"),
    )
    return grouped.select("month_start", "admissions", F.least("_estimate", "admissions").alias("estimated_patients")).orderBy(
        "month_start"
    )


def billing_percentiles_by_condition(admissions: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 90th percentile of the non-null bills of each condition;
    every reported value is one of the group's bills."""
    bills = admissions.where(F.col("billing_amount").isNotNull())
    grouped = bills.groupBy("medical_condition").agg(
        F.count("billing_amount").alias("bills_counted"),
        F.percentile_approx("billing_amount", QUARTILES_AND_P90, accuracy).alias("_p"),
    )
    return grouped.select(
        "medical_condition",
        "bills_counted",
        *[F.col("_p")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p25_billing", "p50_billing", "p75_billing", "p90_billing"])],
    )
