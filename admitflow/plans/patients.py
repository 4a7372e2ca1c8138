"""The people behind the admissions: who is who, who was in two hospitals at once, and a copy of the
table that names nobody."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.functions.text import normalized_name
from admitflow.operators.aggregates import sorted_distinct_array
from admitflow.operators.materialize import broadcast_if_small, materialize
from admitflow.operators.rows import null_safe_match, row_digest
from admitflow.schema import ADMISSION_COLUMNS

# A patient's key: these columns and the first birth year of the chain.
PERSON = ["normalized_name", "patient_gender", "blood_type"]
PATIENT_KEY = [*PERSON, "first_birth_year"]


def link_patients(admissions: DataFrame, max_gap: int = 1) -> DataFrame:
    """Every admissions row with its patient's key: normalized_name, patient_gender (lower case,
    trimmed), blood_type and first_birth_year, and the row's own birth_year.

    Rows are one patient when name, gender and blood type agree and their birth years differ by at
    most `max_gap`, directly or through a chain of such rows. The chains are found among the distinct
    birth years of a name, a few dozen however common the name is, and joined back to the rows. A
    common name's rows share a join key only with others of the same birth year; beyond the broadcast
    limit adaptive execution can split them, as the other side holds one row per key."""
    rows = admissions.withColumns(
        {
            "normalized_name": normalized_name(F.col("name")),
            "patient_gender": F.trim(F.lower("gender")),
            "birth_year": (F.year("date_of_admission") - F.col("age")).cast("long"),
        }
    )
    by_year = Window.partitionBy(*PERSON).orderBy("birth_year")
    starts = F.coalesce(F.col("birth_year") - F.lag("birth_year").over(by_year) > max_gap, F.lit(True))
    years = rows.select(*PERSON, "birth_year").distinct().withColumn("_start", F.when(starts, F.col("birth_year")))
    keys = [*PERSON, "birth_year"]
    chains = years.select(*[F.col(c).alias(f"_{c}") for c in keys], F.max("_start").over(by_year).alias("first_birth_year"))
    chains = broadcast_if_small(chains, max_rows=500_000)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    return rows.join(chains, same, "left").select(*ADMISSION_COLUMNS, "normalized_name", "patient_gender", "birth_year", "first_birth_year")


def resolve_patients(linked: DataFrame) -> DataFrame:
    """One row per patient of a table written by `link_patients`: the birth years and spellings its
    rows carry, admissions, distinct admission days, and the first and last of them."""
    return linked.groupBy(*PATIENT_KEY).agg(
        F.max("birth_year").alias("last_birth_year"),
        sorted_distinct_array("name").alias("name_variants"),
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("date_of_admission").alias("admission_days"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
    ).select(
        "normalized_name", F.col("patient_gender").alias("gender"), "blood_type", "first_birth_year", "last_birth_year",
        "name_variants", "admissions", "admission_days", "first_admission", "last_admission",
    )


STAY = ["name", "hospital", "date_of_admission", "discharge_date"]


def _elapsed(events: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key and day with an event: stays that began before the day, and stays over by that day."""
    days = events.groupBy(*keys, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    until = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    began = F.sum("starts").over(until) - F.col("starts")
    return days.select(*keys, "day", began.alias(f"{prefix}_began"), F.sum("ends").over(until).alias(f"{prefix}_over"))


def _names_in_two_places(stays: DataFrame) -> DataFrame:
    """Names with stays at two hospitals in one calendar month. Stays that share a day share its month,
    so no other name has concurrent stays."""
    last = F.date_sub("discharge_date", 1)
    months = F.sequence(*[F.year(day) * 12 + F.month(day) for day in (F.col("date_of_admission"), last)])
    by_month = stays.select("name", "hospital", F.explode(months).alias("_month")).groupBy("name", "_month")
    return by_month.agg(F.min("hospital").alias("_a"), F.max("hospital").alias("_b")).where("_a != _b").select("name").distinct()


def concurrent_stays(admissions: DataFrame) -> DataFrame:
    """Stays that share a day with a stay of the same name at another hospital, with the number of
    such stays. Exact repeats of a row count once; a stay lasts until the day before discharge.

    Two stays overlap when each begins before the other is over. So the stays that overlap one are
    those that began before its discharge less those over by its admission, and these two numbers
    come from running totals over days. The totals of the stay's own hospital are taken off. No pairs
    are formed: a common name has one row per day, or per hospital and day, in the running totals.
    Names that were never at two hospitals in one month are left out first, most of a usual table."""
    others = [c for c in ADMISSION_COLUMNS if c not in (*STAY, "billing_amount")]
    rows = admissions.where("discharge_date > date_of_admission").select(*STAY, "billing_amount", row_digest(others).alias("_others"))
    stays = rows.join(broadcast_if_small(_names_in_two_places(rows), max_rows=500_000), "name", "left_semi").distinct()
    stays = materialize(stays.groupBy(*STAY).agg(X.money_total("billing_amount").alias("total_billed")))
    event = F.explode(
        F.array(
            F.struct(F.col("date_of_admission").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        )
    )
    events = stays.select("name", "hospital", event.alias("e")).select("name", "hospital", "e.*")
    own = _elapsed(events, ["name", "hospital"], "own")
    others = own.join(_elapsed(events, ["name"], "all"), ["name", "day"]).select(
        "name", "hospital", "day", (F.col("all_began") - F.col("own_began")).alias("began"), (F.col("all_over") - F.col("own_over")).alias("over")
    )
    began = others.select("name", "hospital", F.col("day").alias("discharge_date"), "began")
    over = others.select("name", "hospital", F.col("day").alias("date_of_admission"), "over")
    counted = stays.join(began, ["name", "hospital", "discharge_date"]).join(over, ["name", "hospital", "date_of_admission"])
    return counted.select(*STAY, "total_billed", (F.col("began") - F.col("over")).alias("overlapping_stays")).where("overlapping_stays > 0")


TOKEN_SECRET = "spark.admitflow.tokenSecret"
RECOGNISABLE = ["age_band", "gender", "blood_type", "medical_condition", "admission_year"]


def token_secret(spark: SparkSession) -> bytes:
    """The secret behind patient tokens, from the session's configuration. Without one, every run
    draws its own, and tokens of different runs can't be matched."""
    return (spark.conf.get(TOKEN_SECRET, None) or secrets.token_hex(32)).encode()


def keyed_token(spark: SparkSession, c: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal. The padded keys are scalar subqueries over a one-row
    table, not literals, so plans, logs and event files don't show them."""
    if not secret:
        raise ValueError("an empty secret protects nothing")
    if len(secret) > 64:
        raise ValueError("a secret has at most 64 bytes")
    padded = secret.ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))], "inner binary, outer binary")
    inner = F.unhex(F.sha2(F.concat(pads.select("inner").scalar(), c.cast("binary")), 256))
    return F.sha2(F.concat(pads.select("outer").scalar(), inner), 256)


def deidentified_admissions(admissions: DataFrame, secret: bytes, k: int = 5, age_band: Column | None = None) -> DataFrame:
    """A release copy of the table: tokens for names, bands for ages, years for dates, no doctor or
    hospital. Rows whose age band, gender, blood type, condition and year are shared by fewer than
    `k` distinct names are withheld. `age_band` replaces the standard bands."""
    rows = admissions.withColumns(
        {"age_band": X.age_band() if age_band is None else age_band, "admission_year": F.year("date_of_admission"), "length_of_stay": X.stay_days()}
    )
    groups = rows.groupBy(*RECOGNISABLE).agg(F.count_distinct("name").alias("_names")).where(F.col("_names") >= k)
    groups = broadcast_if_small(groups.drop("_names"))
    released = rows.join(groups, null_safe_match(rows, groups, RECOGNISABLE), "left_semi")
    return released.select(
        keyed_token(admissions.sparkSession, F.col("name"), secret).alias("patient_token"),
        *RECOGNISABLE, "admission_type", "length_of_stay", "insurance_provider", "billing_amount", "medication", "test_results",
    )


# Every pair of stays of one name, in DuckDB SQL over a view named `admissions`.
CONCURRENT_STAYS_SQL = """
WITH stays AS (
    SELECT name, hospital, date_of_admission, discharge_date, sum(billing_amount)::DECIMAL(38, 2) AS total_billed
    FROM (SELECT DISTINCT * FROM admissions)
    WHERE discharge_date > date_of_admission
    GROUP BY ALL
)
SELECT a.name, a.hospital, a.date_of_admission, a.discharge_date, any_value(a.total_billed), count(*) AS overlapping_stays
FROM stays a JOIN stays b ON a.name = b.name AND a.hospital != b.hospital
 AND a.date_of_admission < b.discharge_date AND b.date_of_admission < a.discharge_date
GROUP BY a.name, a.hospital, a.date_of_admission, a.discharge_date
"""
