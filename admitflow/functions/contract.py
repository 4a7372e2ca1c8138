"""The admissions table contract as column expressions over typed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.exprs import Check, any_check, check_labels
from admitflow.schema import REQUIRED_COLUMNS, TEXT_LIMITS


def table_row_checks() -> list[Check]:
    """'COL:missing' for a null required column, 'COL:too_long' for text over its limit in
    characters (code points). Empty strings are values, not missing."""
    checks = [(F.col(c).isNull(), f"{c}:missing") for c in REQUIRED_COLUMNS]
    checks += [(F.length(c) > F.lit(limit), f"{c}:too_long") for c, limit in TEXT_LIMITS.items()]
    return checks


def breaks_table_contract() -> Column:
    """True when a typed admissions row breaks the table contract."""
    return any_check(table_row_checks())


def table_row_reasons() -> Column:
    """Sorted reasons a typed admissions row breaks the table contract; empty array when the
    row is fine."""
    return check_labels(table_row_checks())
