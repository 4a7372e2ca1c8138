"""Beds in use, from arrivals and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions import exprs as X


def hospital_bed_occupancy(admissions: DataFrame) -> DataFrame:
    """Per hospital and calendar month with a bed in use: bed days, mean patients in house, and the
    highest number on one day with the first such day. A stay takes a bed from the day of admission
    until the day before discharge; repeated rows count separately.

    Arrivals and departures are first reduced to one net change per hospital and day, so a hospital of
    any size has at most one row per calendar day in the running sum. Between two changes the number
    of patients is constant, and such a stretch is cut where months end."""
    change = F.explode(
        F.array(
            F.struct(F.col("date_of_admission").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("change")),
        )
    )
    moves = admissions.where("discharge_date > date_of_admission").select("hospital", change.alias("m"))
    daily = moves.groupBy("hospital", "m.day").agg(F.sum("m.change").alias("change"))
    by_day = Window.partitionBy("hospital").orderBy("day")
    level = daily.select(
        "hospital", F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"),
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("patients"),
    ).where("patients > 0")
    months = F.explode(F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH")))
    parts = level.withColumn("month_start", months)
    first_day = F.greatest("since", "month_start")
    days = F.datediff(F.least("until", F.add_months("month_start", 1)), first_day)
    peak = F.min(F.struct((-F.col("patients")).alias("patients"), first_day.alias("day")))
    monthly = parts.groupBy("hospital", "month_start").agg(F.sum(F.col("patients") * days).alias("bed_days"), peak.alias("peak"))
    return monthly.select(
        "hospital", "month_start", "bed_days",
        X.round_ratio(F.col("bed_days"), F.dayofmonth(F.last_day("month_start")), 1).alias("avg_daily_patients"),
        (-F.col("peak.patients")).alias("peak_patients"),
        F.col("peak.day").alias("peak_day"),
    )


# One row per occupied bed and day, in DuckDB SQL over a view named `admissions`.
HOSPITAL_BED_OCCUPANCY_SQL = """
WITH beds AS (
    SELECT hospital, date_of_admission + unnest(range(0, discharge_date - date_of_admission))::INTEGER AS day
    FROM admissions WHERE discharge_date > date_of_admission
), daily AS (SELECT hospital, day::DATE AS day, count(*) AS patients FROM beds GROUP BY ALL)
SELECT hospital, date_trunc('month', day)::DATE AS month_start, sum(patients)::BIGINT AS bed_days,
       round(sum(patients) / day(last_day(min(day))) + 1e-9, 1)::DECIMAL(38, 1) AS avg_daily_patients,
       max(patients) AS peak_patients, arg_min(day, (-patients, day)) AS peak_day
FROM daily GROUP BY ALL
"""
