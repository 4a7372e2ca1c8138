"""Parse raw CSV extract files, held as text lines, into records of 15 text fields.

Each file is one CSV file: line 1 is its header and names the fields, so fields are taken
by header name and files may order their columns differently. Data lines are split with
Spark's own CSV parser (`from_csv`): commas separate fields, a double-quoted field may hold
commas, and a doubled quote inside it stands for one quote. One trailing carriage return
is dropped and empty lines are skipped. A line whose field count differs from the
header's is malformed and set aside with its file and line number. Values are not trimmed.

Lines are parsed where they are read. When all files share one header layout (the usual
case, checked with a query that returns at most two rows) field positions are constants
and nothing is shuffled; otherwise each line is joined to its file's field positions,
broadcast after a count of the files (a shuffle join beyond `max_broadcast_files`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.raw import present
from admitflow.operators.materialize import broadcast_if_small, materialize
from admitflow.schema import HEADER_TO_COLUMN, RAW_COLUMNS, RAW_FIELDS

_WIDTH = len(RAW_FIELDS)
_TOKEN_SCHEMA = ", ".join(f"f{i} STRING" for i in range(_WIDTH)) + ", _malformed STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_malformed", "mode": "PERMISSIVE"}


@dataclass
class ParsedExtract:
    """Records parsed from extract files, and the lines that could not be parsed."""

    records: DataFrame
    malformed: DataFrame


def _tokens(line: F.Column) -> F.Column:
    """A struct of the line's fields f0…f14, with _malformed set when the count is not 15."""
    return F.from_csv(line, _TOKEN_SCHEMA, _CSV_OPTIONS)


def parse_extract_lines(lines: DataFrame, max_broadcast_files: int = 100_000) -> ParsedExtract:
    """Split extract lines (file_name, line_number, line) into raw records.

    `records` has file_name, line_number and the 15 raw fields under their column names,
    with missing-value markers turned into null. `malformed` lists (file_name, line_number,
    line) of data lines whose field count differs from the header's. Raises ValueError when
    a file's header does not name the 15 known fields (a file without 'Room Number' fails).
    """
    text = lines.select(
        "file_name",
        "line_number",
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )
    # One row per file, a file without a line 1 included: that one has no header to go by.
    first_lines = text.groupBy("file_name").agg(F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("line"))
    headers = materialize(
        first_lines.select("file_name", _tokens(F.coalesce("line", F.lit(""))).alias("h"))
        .select(
            "file_name",
            F.array(*[F.col(f"h.f{i}") for i in range(_WIDTH)]).alias("_header"),
            F.col("h._malformed").alias("_bad_header"),
        )
    )
    check_headers(headers)
    layouts = [row["_header"] for row in headers.select("_header").distinct().limit(2).collect()]

    # `inline` turns the parsed struct into columns. As a generator it is evaluated once per
    # line, so filters pushed down later cannot copy the parse into every field reference.
    data = (
        text.where((F.col("line_number") > 1) & (F.col("line") != F.lit("")))
        .select("file_name", "line_number", "line", F.inline(F.array(_tokens(F.col("line")))))
    )
    malformed = data.where(F.col("_malformed").isNotNull()).select("file_name", "line_number", "line")
    parsed = data.where(F.col("_malformed").isNull())
    if len(layouts) == 1:
        # Every file has the same header: field positions are constants and no line moves.
        at = {header: layouts[0].index(header) for header, _ in RAW_FIELDS}
        fields = [present(F.col(f"f{at[header]}")).alias(column) for header, column in RAW_FIELDS]
    else:
        # Files differ in layout: join each line to its file's field positions. That table
        # has one row per file, so it is broadcast after counting it and the lines stay
        # where they are read, however many of them one file holds.
        positions = headers.select(
            "file_name",
            *[F.array_position(F.col("_header"), F.lit(header)).cast("int").alias(f"_at_{column}") for header, column in RAW_FIELDS],
        )
        parsed = parsed.join(broadcast_if_small(positions, max_broadcast_files), "file_name", "inner")
        tokens = F.array(*[F.col(f"f{i}") for i in range(_WIDTH)])
        fields = [present(F.element_at(tokens, F.col(f"_at_{column}"))).alias(column) for _, column in RAW_FIELDS]
    records = parsed.select("file_name", "line_number", *fields)
    return ParsedExtract(records=records.select("file_name", "line_number", *RAW_COLUMNS), malformed=malformed)


def check_headers(headers: DataFrame) -> None:
    """Fail when any file's header is not exactly the 15 known field names in some order.

    The check reads one row per file; it lists at most ten offending files in the error.
    """
    names = F.array(*[F.lit(h) for h in HEADER_TO_COLUMN])
    wrong = headers.where(
        F.col("_bad_header").isNotNull()
        | (F.size(F.array_distinct(F.array_compact("_header"))) != F.lit(_WIDTH))
        | (F.size(F.array_except(names, F.col("_header"))) > 0)
    )
    bad = [row["file_name"] for row in wrong.select("file_name").limit(10).collect()]
    if bad:
        raise ValueError(f"extract files without the expected header (for example a missing 'Room Number'): {bad}")
