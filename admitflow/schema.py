"""Column names, types and the table contract of the admissions warehouse table.

The admissions table holds one row per hospital admission. It has no key, so it is
a bag: a batch appended twice shows up as exact repeated rows. Raw extract files
carry the same fields as text, plus a room number that the cleaning job drops.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of the admissions table, in table order.
ADMISSION_COLUMNS: list[str] = [
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
]

ADMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("date_of_admission", T.DateType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DecimalType(10, 2)),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_results", T.StringType()),
    ]
)

# Columns the table declares NOT NULL.
REQUIRED_COLUMNS: list[str] = [
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "admission_type",
]

# Declared text limits, in characters.
TEXT_LIMITS: dict[str, int] = {
    "name": 255,
    "gender": 50,
    "blood_type": 10,
    "doctor": 255,
    "hospital": 255,
    "insurance_provider": 255,
    "admission_type": 50,
}

# The bill is decimal(10,2): its absolute value, rounded to cents, stays below 10^8.
BILL_LIMIT = 10**8

# The 15 fields of a raw extract record, in file order, with their CSV header names.
RAW_FIELDS: list[tuple[str, str]] = [
    ("Name", "name"),
    ("Age", "age"),
    ("Gender", "gender"),
    ("Blood Type", "blood_type"),
    ("Medical Condition", "medical_condition"),
    ("Date of Admission", "date_of_admission"),
    ("Doctor", "doctor"),
    ("Hospital", "hospital"),
    ("Insurance Provider", "insurance_provider"),
    ("Billing Amount", "billing_amount"),
    ("Room Number", "room_number"),
    ("Admission Type", "admission_type"),
    ("Discharge Date", "discharge_date"),
    ("Medication", "medication"),
    ("Test Results", "test_results"),
]
RAW_COLUMNS: list[str] = [column for _, column in RAW_FIELDS]
HEADER_TO_COLUMN: dict[str, str] = dict(RAW_FIELDS)
COLUMN_TO_HEADER: dict[str, str] = {column: header for header, column in RAW_FIELDS}

# Lineage columns of an extract record: the file it came in, its line, and its arrival time.
EXTRACT_LINEAGE: list[str] = ["file_name", "line_number", "received_at"]

# Text that means "missing" in a raw field, besides null and the empty string. These are
# the default missing-value markers of a pandas CSV read; matching is exact and untrimmed.
MISSING_TOKENS: list[str] = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
