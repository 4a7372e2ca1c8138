"""The cleaning job: raw extract records → typed, deduplicated, validated admission rows.

Steps, in this order:

1. Missing values: null, empty text and the missing-value markers all become null.
2. The room number and the lineage columns are dropped, so records differing only in
   room collapse in the next step.
3. Deduplication over the 14 remaining fields. Age and bill compare as numbers when both
   are plain numerals (`1.5` = `1.50`): they are replaced by a canonical numeral first, so
   one `distinct` (a partially aggregated shuffle) does the whole comparison.
4. Validation against the table contract. A record failing it is set aside with its
   reasons. Equal records always share validity, so validating after deduplication is the
   same as validating every copy.
5. Typing: age truncated toward zero, bill rounded to cents half away from zero, ISO dates
   parsed, text kept exactly as sent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.functions import exprs as X
from admitflow.functions import raw as R
from admitflow.operators.aggregates import sorted_distinct_array
from admitflow.schema import ADMISSION_COLUMNS, REQUIRED_COLUMNS, TEXT_LIMITS

NUMERIC_FIELDS = ["age", "billing_amount"]
DATE_FIELDS = ["date_of_admission", "discharge_date"]


def comparison_key(c: str, date_format: str | None = None) -> Column:
    """A raw field as it takes part in deduplication (see module docstring)."""
    if date_format:
        return R.date_as_iso(R.present(c), date_format)
    return R.numeric_key(c) if c in NUMERIC_FIELDS else R.present(c)


def normalized_records(extract: DataFrame, keep: list[str] | None = None, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Raw records with their 14 admission fields replaced by comparison keys.

    `keep` lists other columns to carry along (lineage, room number). `date_formats` gives the
    pattern of date columns that are not sent as yyyy-MM-dd."""
    carried, formats = [F.col(c) for c in (keep or [])], date_formats or {}
    if not formats.keys() <= {*DATE_FIELDS}:
        raise ValueError(f"date formats are for {DATE_FIELDS}, not {sorted(formats)}")
    return extract.select(*carried, *[comparison_key(c, formats.get(c)).alias(c) for c in ADMISSION_COLUMNS])


def contract_checks(field: Callable[[str], Column] = F.col) -> list[X.Check]:
    """The table contract as checks over a normalized record, labelled 'COL:missing',
    'COL:not_a_number', 'COL:not_a_date', 'COL:too_long', 'age:out_of_range' and
    'billing_amount:out_of_range'.

    With `field=R.present` the checks read a raw record directly: canonicalising a numeral
    changes none of the checked properties (presence, being a plain numeral, its integer
    part, its value in cents), so no normalising expression needs to be evaluated."""
    checks = [(field(c).isNull(), f"{c}:missing") for c in REQUIRED_COLUMNS]
    for c in NUMERIC_FIELDS:
        checks.append((field(c).isNotNull() & ~R.is_plain_numeral(field(c)), f"{c}:not_a_number"))
    for c in DATE_FIELDS:
        checks.append((field(c).isNotNull() & R.iso_date(field(c)).isNull(), f"{c}:not_a_date"))
    for c, limit in TEXT_LIMITS.items():
        checks.append((F.length(field(c)) > F.lit(limit), f"{c}:too_long"))
    age, bill = field("age"), field("billing_amount")
    checks.append((R.is_plain_numeral(age) & R.truncated_age(age).isNull(), "age:out_of_range"))
    checks.append((R.is_plain_numeral(bill) & R.bill_out_of_range(bill), "billing_amount:out_of_range"))
    return checks


def breaks_contract(field: Callable[[str], Column] = F.col) -> Column:
    """True when a record breaks the table contract (see `contract_checks`)."""
    return X.any_check(contract_checks(field))


def contract_reasons(field: Callable[[str], Column] = F.col) -> Column:
    """Sorted, distinct reasons a record breaks the table contract (empty when none)."""
    return X.check_labels(contract_checks(field))


def typed_admissions(valid: DataFrame, *others: Column) -> DataFrame:
    """Valid normalized records as typed admissions rows, in table column order, then `others`."""
    columns = []
    for c in ADMISSION_COLUMNS:
        if c == "age":
            columns.append(R.truncated_age("age").alias("age"))
        elif c == "billing_amount":
            columns.append(R.bill_in_cents("billing_amount").alias("billing_amount"))
        elif c in DATE_FIELDS:
            columns.append(R.iso_date(c).alias(c))
        else:
            columns.append(F.col(c))
    return valid.select(*columns, *others)


@dataclass
class CleanedExtract:
    """Result of cleaning: typed rows, and distinct records set aside with their reasons."""

    rows: DataFrame
    rejects: DataFrame


def distinct_records(extract: DataFrame, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """The distinct normalized records of an extract with their number of copies (`_copies`)."""
    return normalized_records(extract, date_formats=date_formats).groupBy(*ADMISSION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def split_records(distinct: DataFrame) -> CleanedExtract:
    """Splits the result of `distinct_records` into typed rows and rejects. Both halves read it, so a
    job that needs both passes it materialised.

    The validity test refers to the number of copies as well, an aggregate, so Catalyst keeps it above
    the deduplication: it runs once per distinct record, after the shuffle, on plain columns. A test on
    the keys alone would be pushed below the aggregate with every normalising expression inlined."""
    breaks = F.when(F.col("_copies") > 0, breaks_contract())
    valid = distinct.where(~breaks).drop("_copies")
    rejects = distinct.where(breaks).select(*ADMISSION_COLUMNS, contract_reasons().alias("reasons"))
    return CleanedExtract(rows=typed_admissions(valid), rejects=rejects)


def clean_records(extract: DataFrame, date_formats: Mapping[str, str] | None = None) -> CleanedExtract:
    """Clean raw extract records (any lineage columns are ignored). Dates are yyyy-MM-dd unless
    `date_formats` gives a column's pattern, such as {"discharge_date": "dd/MM/yyyy"}."""
    return split_records(distinct_records(extract, date_formats))


def clean_extract(extract: DataFrame, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """The cleaned admission rows of a batch of raw extract records."""
    return clean_records(extract, date_formats).rows


def extract_contract_violations(extract: DataFrame) -> DataFrame:
    """Every raw extract record (copies included) the table would reject, with all reasons."""
    return extract.where(breaks_contract(R.present)).select("file_name", "line_number", contract_reasons(R.present).alias("reasons"))


def extract_duplicate_groups(extract: DataFrame) -> DataFrame:
    """Classes of raw records that cleaning collapses into one (at least two members): the
    first member by (file_name, line_number), the class size and the distinct rooms seen."""
    normalized = normalized_records(extract, ["file_name", "line_number", "room_number"])
    classes = normalized.groupBy(*ADMISSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("file_name", "line_number")).alias("_first"),
        sorted_distinct_array(R.present("room_number")).alias("room_numbers"),
    )
    return classes.where(F.col("records") >= 2).select(
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.line_number").alias("first_line_number"),
        "records",
        "room_numbers",
    )


def extract_file_summary(extract: DataFrame) -> DataFrame:
    """Per extract file: arrival time, records, invalid records, records repeating an
    earlier record (in arrival, file, line order), and the range of valid admission dates.

    A record repeats an earlier one unless it is the first member of its class, so the
    repeats of a file are its records minus the class-first records it holds; the firsts
    come from one grouped minimum per class, without joining records back to classes."""
    flagged = extract.withColumn("_invalid", breaks_contract(R.present))
    normalized = normalized_records(flagged, ["file_name", "line_number", "received_at", "_invalid"])
    per_file = normalized.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("_invalid").alias("invalid_records"),
        F.min(R.iso_date("date_of_admission")).alias("first_admission"),
        F.max(R.iso_date("date_of_admission")).alias("last_admission"),
    )
    firsts = (
        normalized.groupBy(*ADMISSION_COLUMNS)
        .agg(F.min(F.struct("received_at", "file_name", "line_number")).alias("_first"))
        .groupBy(F.col("_first.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    summary = per_file.join(firsts, "file_name", "left")
    return summary.select(
        "file_name",
        "received_at",
        "records",
        "invalid_records",
        (F.col("records") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated_records"),
        "first_admission",
        "last_admission",
    )


def late_arrivals(extract: DataFrame, max_days: int = 30) -> DataFrame:
    """Records admitted more than `max_days` days before their file arrived (UTC date)."""
    admitted = R.iso_date(R.present("date_of_admission"))
    # Days since the epoch of the instant: the UTC calendar date whatever the session zone.
    received_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    dated = extract.select(
        "file_name",
        "line_number",
        "received_at",
        admitted.alias("date_of_admission"),
        F.datediff(received_day, admitted).alias("days_late"),
    )
    return dated.where(F.col("days_late") > F.lit(max_days))


# Statements of record in DuckDB SQL over a view named `admission_extract`. They share one
# normalising step, written independently of the Spark expressions above.
_NORMALIZED_EXTRACT_SQL = """
missing_free AS (
    SELECT file_name, line_number, received_at,
           CASE WHEN name IS NULL OR name = '' OR name IN ({tokens}) THEN NULL ELSE name END AS name,
           CASE WHEN age IS NULL OR age = '' OR age IN ({tokens}) THEN NULL ELSE age END AS age,
           CASE WHEN gender IS NULL OR gender = '' OR gender IN ({tokens}) THEN NULL ELSE gender END AS gender,
           CASE WHEN blood_type IS NULL OR blood_type = '' OR blood_type IN ({tokens}) THEN NULL ELSE blood_type END AS blood_type,
           CASE WHEN medical_condition IS NULL OR medical_condition = '' OR medical_condition IN ({tokens}) THEN NULL ELSE medical_condition END AS medical_condition,
           CASE WHEN date_of_admission IS NULL OR date_of_admission = '' OR date_of_admission IN ({tokens}) THEN NULL ELSE date_of_admission END AS date_of_admission,
           CASE WHEN doctor IS NULL OR doctor = '' OR doctor IN ({tokens}) THEN NULL ELSE doctor END AS doctor,
           CASE WHEN hospital IS NULL OR hospital = '' OR hospital IN ({tokens}) THEN NULL ELSE hospital END AS hospital,
           CASE WHEN insurance_provider IS NULL OR insurance_provider = '' OR insurance_provider IN ({tokens}) THEN NULL ELSE insurance_provider END AS insurance_provider,
           CASE WHEN billing_amount IS NULL OR billing_amount = '' OR billing_amount IN ({tokens}) THEN NULL ELSE billing_amount END AS billing_amount,
           CASE WHEN room_number IS NULL OR room_number = '' OR room_number IN ({tokens}) THEN NULL ELSE room_number END AS room_number,
           CASE WHEN admission_type IS NULL OR admission_type = '' OR admission_type IN ({tokens}) THEN NULL ELSE admission_type END AS admission_type,
           CASE WHEN discharge_date IS NULL OR discharge_date = '' OR discharge_date IN ({tokens}) THEN NULL ELSE discharge_date END AS discharge_date,
           CASE WHEN medication IS NULL OR medication = '' OR medication IN ({tokens}) THEN NULL ELSE medication END AS medication,
           CASE WHEN test_results IS NULL OR test_results = '' OR test_results IN ({tokens}) THEN NULL ELSE test_results END AS test_results
    FROM admission_extract
), numerals AS (
    SELECT *,
           regexp_full_match(age, '-?[0-9]+(\\.[0-9]+)?') AS age_plain,
           regexp_replace(regexp_extract(age, '^-?([0-9]+)', 1), '^0+([0-9])', '\\1') AS age_int,
           regexp_replace(regexp_extract(age, '\\.([0-9]+)$', 1), '0+$', '') AS age_frac,
           regexp_full_match(billing_amount, '-?[0-9]+(\\.[0-9]+)?') AS bill_plain,
           regexp_replace(regexp_extract(billing_amount, '^-?([0-9]+)', 1), '^0+([0-9])', '\\1') AS bill_int,
           regexp_replace(regexp_extract(billing_amount, '\\.([0-9]+)$', 1), '0+$', '') AS bill_frac
    FROM missing_free
), keyed AS (
    SELECT file_name, line_number, received_at, room_number, name,
           CASE WHEN age_plain THEN
               CASE WHEN age_int = '0' AND age_frac = '' THEN '0'
                    ELSE (CASE WHEN age LIKE '-%' THEN '-' ELSE '' END) || age_int
                         || CASE WHEN age_frac <> '' THEN '.' || age_frac ELSE '' END END
               ELSE age END AS age,
           gender, blood_type, medical_condition, date_of_admission, doctor, hospital, insurance_provider,
           CASE WHEN bill_plain THEN
               CASE WHEN bill_int = '0' AND bill_frac = '' THEN '0'
                    ELSE (CASE WHEN billing_amount LIKE '-%' THEN '-' ELSE '' END) || bill_int
                         || CASE WHEN bill_frac <> '' THEN '.' || bill_frac ELSE '' END END
               ELSE billing_amount END AS billing_amount,
           admission_type, discharge_date, medication, test_results,
           age_plain, bill_plain, age_int, bill_int, bill_frac,
           CASE WHEN age_plain THEN TRY_CAST((CASE WHEN age LIKE '-%' THEN '-' ELSE '' END) || age_int AS INTEGER) END AS age_value,
           CASE WHEN bill_plain THEN
               round(TRY_CAST(bill_int || '.' || rpad(left(bill_frac, 3), 3, '0') AS DECIMAL(38,3)), 2) END AS bill_magnitude,
           CASE WHEN regexp_full_match(date_of_admission, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(date_of_admission AS DATE) END AS admission_day,
           CASE WHEN regexp_full_match(discharge_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(discharge_date AS DATE) END AS discharge_day
    FROM numerals
), checked AS (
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
        CASE WHEN age IS NOT NULL AND NOT age_plain THEN 'age:not_a_number' END,
        CASE WHEN billing_amount IS NOT NULL AND NOT bill_plain THEN 'billing_amount:not_a_number' END,
        CASE WHEN date_of_admission IS NOT NULL AND admission_day IS NULL THEN 'date_of_admission:not_a_date' END,
        CASE WHEN discharge_date IS NOT NULL AND discharge_day IS NULL THEN 'discharge_date:not_a_date' END,
        CASE WHEN length(name) > 255 THEN 'name:too_long' END,
        CASE WHEN length(gender) > 50 THEN 'gender:too_long' END,
        CASE WHEN length(blood_type) > 10 THEN 'blood_type:too_long' END,
        CASE WHEN length(doctor) > 255 THEN 'doctor:too_long' END,
        CASE WHEN length(hospital) > 255 THEN 'hospital:too_long' END,
        CASE WHEN length(insurance_provider) > 255 THEN 'insurance_provider:too_long' END,
        CASE WHEN length(admission_type) > 50 THEN 'admission_type:too_long' END,
        CASE WHEN age_plain AND age_value IS NULL THEN 'age:out_of_range' END,
        CASE WHEN bill_plain AND (bill_magnitude IS NULL OR bill_magnitude >= 100000000) THEN 'billing_amount:out_of_range' END
    ])) AS reasons
    FROM keyed
)
"""
_MISSING_TOKENS_SQL = ", ".join("'" + token + "'" for token in [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])
NORMALIZED_EXTRACT_SQL = _NORMALIZED_EXTRACT_SQL.format(tokens=_MISSING_TOKENS_SQL)

EXTRACT_CONTRACT_VIOLATIONS_SQL = "WITH " + NORMALIZED_EXTRACT_SQL + """
SELECT file_name, line_number, reasons FROM checked WHERE len(reasons) > 0
"""

CLEAN_EXTRACT_SQL = "WITH " + NORMALIZED_EXTRACT_SQL + """
, classes AS (
    SELECT DISTINCT name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
           insurance_provider, billing_amount, admission_type, discharge_date, medication, test_results,
           age_value, bill_magnitude, admission_day, discharge_day, reasons
    FROM checked
)
SELECT name, age_value AS age, gender, blood_type, medical_condition, admission_day AS date_of_admission,
       doctor, hospital, insurance_provider,
       CAST(CASE WHEN billing_amount LIKE '-%' THEN -bill_magnitude ELSE bill_magnitude END AS DECIMAL(10,2)) AS billing_amount,
       admission_type, discharge_day AS discharge_date, medication, test_results
FROM classes WHERE len(reasons) = 0
"""

EXTRACT_DUPLICATE_GROUPS_SQL = "WITH " + NORMALIZED_EXTRACT_SQL + """
, classes AS (
    SELECT min({'f': file_name, 'l': line_number}) AS first_member, count(*) AS records,
           list_sort(list_distinct(list(room_number))) AS room_numbers
    FROM checked
    GROUP BY name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
             insurance_provider, billing_amount, admission_type, discharge_date, medication, test_results
    HAVING count(*) >= 2
)
SELECT first_member.f AS first_file_name, first_member.l AS first_line_number, records, room_numbers FROM classes
"""

EXTRACT_FILE_SUMMARY_SQL = "WITH " + NORMALIZED_EXTRACT_SQL + """
, ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
                     insurance_provider, billing_amount, admission_type, discharge_date, medication, test_results
        ORDER BY received_at, file_name, line_number) AS copy_number
    FROM checked
)
SELECT file_name, min(received_at) AS received_at, count(*) AS records,
       count(*) FILTER (WHERE len(reasons) > 0) AS invalid_records,
       count(*) FILTER (WHERE copy_number > 1) AS repeated_records,
       min(admission_day) AS first_admission, max(admission_day) AS last_admission
FROM ordered GROUP BY file_name
"""

LATE_ARRIVALS_SQL = "WITH " + NORMALIZED_EXTRACT_SQL + """
SELECT file_name, line_number, received_at, admission_day AS date_of_admission,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - admission_day AS INTEGER) AS days_late
FROM keyed
WHERE CAST(timezone('UTC', received_at) AS DATE) - admission_day > 30
"""
