"""Patient-name normalisation for finding spelling variants of one name.

Spark has no Unicode normalisation (NFC) function, so names with a character outside
ASCII are normalised by an Arrow-batched pandas UDF over distinct names. A pure-ASCII name
is already in NFC and its lower case is the ASCII one, so those names are normalised by
Spark's own string functions and reach Python only as nulls.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_WHITESPACE = re.compile(r"\s+")
# The ASCII characters that Python counts as white space (str.isspace): tab, line feed,
# vertical tab, form feed, carriage return, the four separators 0x1C-0x1F, and space.
_ASCII_WHITESPACE_RUN = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+"
_ASCII_ONLY = "^[\\x00-\\x7F]*\\z"


def normalize_name_text(name: str | None) -> str | None:
    """NFC form, then Unicode default lower case, then outer white space removed and inner
    runs of white space collapsed to one space."""
    if name is None:
        return None
    lowered = unicodedata.normalize("NFC", name).lower()
    return _WHITESPACE.sub(" ", lowered).strip()


@pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def _normalized_ascii_name(c: Column) -> Column:
    """`normalize_name_text` for a name made only of ASCII characters, in Spark."""
    return F.trim(F.regexp_replace(F.lower(c), _ASCII_WHITESPACE_RUN, " "))


def normalized_name(c: Column) -> Column:
    """Column expression: the normalised form of a name (see `normalize_name_text`).

    A pure-ASCII (or null) name is normalised in Spark and reaches the pandas UDF as a
    null, which costs nothing there; only the other names are normalised in Python."""
    ascii_only = F.coalesce(c.rlike(_ASCII_ONLY), F.lit(True))
    return F.when(ascii_only, _normalized_ascii_name(c)).otherwise(_normalize_names(F.when(~ascii_only, c)))
