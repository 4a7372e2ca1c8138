"""Expressions over raw extract text: missing values, plain numerals and ISO dates.

A raw field is *missing* when it is null, empty or exactly one of the missing-value
markers in `schema.MISSING_TOKENS`. Age and bill compare as numbers when both sides are
plain decimal numerals (optional minus, digits, optional point and digits), so `1.5`
equals `1.50`; this module turns such a numeral into one canonical text so that plain
string equality, grouping and joins give the numeric comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.exprs import col
from admitflow.schema import BILL_LIMIT, MISSING_TOKENS

PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def present(c: str | Column) -> Column:
    """The text itself, or null when the field is missing (null input stays null)."""
    c = col(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def is_plain_numeral(c: str | Column) -> Column:
    return col(c).rlike(PLAIN_NUMERAL)


def canonical_numeral(c: str | Column) -> Column:
    """One text per number for a plain numeral ('007.50' → '7.5', '-0.0' → '0'); any other
    text is returned unchanged. Each step is a regular expression anchored to the whole
    numeral, applied in a chain, so the expression stays linear in size."""
    c = col(c)
    no_leading_zeros = F.regexp_replace(c, r"^(-?)0+([0-9]+(\.[0-9]+)?)\z", "$1$2")
    no_zero_fraction = F.regexp_replace(no_leading_zeros, r"^(-?[0-9]+)\.0+\z", "$1")
    no_trailing_zeros = F.regexp_replace(no_zero_fraction, r"^(-?[0-9]+\.[0-9]*[1-9])0+\z", "$1")
    return F.regexp_replace(no_trailing_zeros, r"^-0\z", "0")


def numeric_key(c: str | Column) -> Column:
    """Comparison key of an age or bill field: null when missing, the canonical numeral when
    the text is a plain numeral, else the exact text (a non-numeral never equals a numeral)."""
    return canonical_numeral(present(c))


def truncated_age(numeral: str | Column) -> Column:
    """Integer part of a plain numeral as int (truncation toward zero); null outside 32 bits."""
    return F.regexp_extract(col(numeral), r"^(-?[0-9]+)", 1).try_cast("int")


def _cents_magnitude(numeral: Column) -> Column:
    """Absolute value of a plain numeral cut to three fraction digits, as decimal(38,3).

    Rounding to cents half away from zero depends on the first three fraction digits only,
    so the cut loses nothing. Null when the integer part has more than 35 digits."""
    return F.regexp_extract(numeral, r"^-?([0-9]+(\.[0-9]{1,3})?)", 1).try_cast("decimal(38,3)")


def bill_out_of_range(numeral: str | Column) -> Column:
    """True when a plain numeral, rounded to cents, has absolute value ≥ 10^8."""
    magnitude = _cents_magnitude(col(numeral))
    return magnitude.isNull() | (F.round(magnitude, 2) >= F.lit(BILL_LIMIT))


def bill_in_cents(numeral: str | Column) -> Column:
    """A plain numeral rounded to cents, half away from zero, as decimal(10,2); null when
    its rounded absolute value reaches the limit of 10^8."""
    numeral = col(numeral)
    rounded = F.round(_cents_magnitude(numeral), 2)
    signed = F.when(numeral.startswith("-"), -rounded).otherwise(rounded)
    return F.when(rounded < F.lit(BILL_LIMIT), signed.cast("decimal(10,2)"))


def date_as_iso(c: str | Column, date_format: str) -> Column:
    """A date text in `date_format` (a Spark datetime pattern, such as dd/MM/yyyy) written as
    yyyy-MM-dd; any other text stays as it is."""
    c = col(c)
    return F.coalesce(F.date_format(F.try_to_date(c, date_format), "yyyy-MM-dd"), c)


def iso_date(c: str | Column) -> Column:
    """The date of a real yyyy-MM-dd text, else null ('2021-02-30' and '03/10/2024' give null)."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
