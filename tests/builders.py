"""Small admissions tables built inside tests. All names, hospitals and values are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from admitflow.schema import ADMISSION_COLUMNS, ADMISSIONS_SCHEMA

BASE_DAY = datetime.date(2023, 1, 10)


def admission(**fields) -> tuple:
    """One admissions row: defaults for every column, overridden by `fields`.

    `stay` (days) sets the discharge date relative to the admission date; `bill` takes a
    number or text and becomes decimal(10,2)."""
    day = fields.pop("date_of_admission", BASE_DAY)
    stay = fields.pop("stay", 3)
    bill = fields.pop("bill", "100.00")
    row = {
        "name": "Test Patient",
        "age": 40,
        "gender": "Female",
        "blood_type": "A+",
        "medical_condition": "Asthma",
        "date_of_admission": day,
        "doctor": "Dr Test",
        "hospital": "Test Hospital",
        "insurance_provider": "Test Insurer",
        "billing_amount": None if bill is None else Decimal(str(bill)),
        "admission_type": "Elective",
        "discharge_date": None if stay is None else day + datetime.timedelta(days=stay),
        "medication": "Aspirin",
        "test_results": "Normal",
    }
    row.update(fields)
    return tuple(row[c] for c in ADMISSION_COLUMNS)


def admissions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ADMISSIONS_SCHEMA)
