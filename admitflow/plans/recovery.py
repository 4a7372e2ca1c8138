"""A second pass over the records that cleaning sets aside, with more ways to write dates and bills."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.functions import raw as R
from admitflow.operators.materialize import materialize
from admitflow.operators.rows import anti_join_rows
from admitflow.plans import cleaning, loading
from admitflow.schema import ADMISSION_COLUMNS

DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")
# A dollar sign, up to three digits, groups of a comma and three digits, and an optional fraction.
DOLLARS = r"^\$[0-9]{1,3}(,[0-9]{3})*(\.[0-9]+)?\z"


def _whole_text(date_format: str) -> str:
    """A pattern for texts with exactly the digits and signs of a numeric date format."""
    if re.search("[A-Za-z]", re.sub("[yMd]", "", date_format)) or re.search("M{3}", date_format):
        raise ValueError(f"date formats are made of yyyy, MM, dd and signs, not {date_format!r}")
    parts = re.findall("y+|M+|d+|[^yMd]+", date_format)
    return "^" + "".join(f"[0-9]{{{len(p)}}}" if p[0] in "yMd" else "".join(f"\\x{{{ord(c):x}}}" for c in p) for p in parts) + r"\z"


def any_date_as_iso(c: Column, date_formats: Sequence[str]) -> Column:
    """A date text as yyyy-MM-dd by the first format that fits the whole text and gives a real day;
    other texts stay as they are."""
    read = [F.when(c.rlike(_whole_text(f)), F.date_format(F.try_to_date(c, f), "yyyy-MM-dd")) for f in date_formats]
    return F.coalesce(*read, c)


def dollars_as_numeral(c: Column) -> Column:
    return F.when(c.rlike(DOLLARS), F.regexp_replace(c, "[$,]", "")).otherwise(c)


def recover_rejected_records(extract: DataFrame, date_formats: Mapping[str, Sequence[str]] | None = None) -> cleaning.CleanedExtract:
    """Judges the records that the cleaning job rejects once more. `date_formats` lists the formats of
    each date column, tried in order (DATE_FORMATS where a column is not named).

    `rows` are the distinct admissions won back that cleaning doesn't return itself, so an admission
    sent again in another format isn't doubled. `rejects` are the records that still fail, as sent,
    with their reasons. The extract is parsed and deduplicated once."""
    formats = {c: DATE_FORMATS for c in cleaning.DATE_FIELDS} | dict(date_formats or {})
    if unknown := formats.keys() - {*cleaning.DATE_FIELDS}:
        raise ValueError(f"date formats are for {cleaning.DATE_FIELDS}, not {sorted(unknown)}")
    first = cleaning.split_records(materialize(cleaning.distinct_records(extract)))
    read = {c: any_date_as_iso(F.col(c), f) for c, f in formats.items()} | {"billing_amount": dollars_as_numeral(F.col("billing_amount"))}
    sent = F.struct(*ADMISSION_COLUMNS).alias("_sent")
    again = materialize(first.rejects.select(sent, *[read.get(c, F.col(c)).alias(c) for c in ADMISSION_COLUMNS]))
    breaks = cleaning.breaks_contract()
    won = materialize(cleaning.typed_admissions(again.where(~breaks)).distinct())
    rows = anti_join_rows(won, loading.rows_like(first.rows, won), ADMISSION_COLUMNS)
    return cleaning.CleanedExtract(rows=rows, rejects=again.where(breaks).select("_sent.*", cleaning.contract_reasons().alias("reasons")))
