"""Parsing extract files held as text lines, against Python's csv module."""

from __future__ import annotations

import csv

import pytest

from admitflow.schema import HEADER_TO_COLUMN, MISSING_TOKENS, RAW_COLUMNS, RAW_FIELDS
from admitflow.sources.csv_lines import parse_extract_lines

HEADER = ",".join(h for h, _ in RAW_FIELDS)
REORDERED = [h for h, _ in RAW_FIELDS][::-1]


def made_up_line(i: int, name: str = "Pat Example", bill: str = "123.40") -> list[str]:
    # Made-up field values for one line of a test file.
    return [name, str(30 + i), "Female", "B+", "Asthma", "2023-03-01", "Dr Who", "Some Hospital", "NA", bill, "201", "Urgent", "", "Aspirin", "Normal"]


def csv_text(fields: list[str]) -> str:
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
    return ",".join(out)


def build_lines():
    lines = [("a.csv", 1, HEADER)]
    lines.append(("a.csv", 2, csv_text(made_up_line(1, name='Lee, "Kim"'))))
    lines.append(("a.csv", 3, csv_text(made_up_line(2)) + "\r"))
    lines.append(("a.csv", 4, csv_text(made_up_line(3))[:40]))  # cut short
    lines.append(("a.csv", 5, csv_text(made_up_line(4)) + ",extra"))  # one field too many
    lines.append(("a.csv", 6, csv_text(made_up_line(5, name="  padded  "))))
    lines.append(("a.csv", 7, ""))
    lines.append(("b.csv", 1, ",".join(REORDERED)))
    lines.append(("b.csv", 2, csv_text(made_up_line(6, bill="#N/A")[::-1])))
    return lines


def expected(lines):
    headers, records, malformed = {}, [], []
    for f, n, line in lines:
        line = line[:-1] if line.endswith("\r") else line
        if n == 1:
            headers[f] = next(csv.reader([line]))
            continue
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != len(headers[f]):
            malformed.append((f, n))
            continue
        rec = dict(zip([HEADER_TO_COLUMN[h] for h in headers[f]], fields))
        records.append((f, n, *[None if rec[c] in MISSING_TOKENS or rec[c] == "" else rec[c] for c in RAW_COLUMNS]))
    return sorted(records), sorted(malformed)


@pytest.mark.parametrize("max_broadcast_files", [100_000, 0])  # broadcast and shuffle join of the field positions
def test_parse_matches_python_csv(spark, max_broadcast_files):
    lines = build_lines()
    parsed = parse_extract_lines(spark.createDataFrame(lines, "file_name string, line_number bigint, line string"), max_broadcast_files)
    records, malformed = expected(lines)
    assert sorted(tuple(r) for r in parsed.records.collect()) == records
    assert sorted((r.file_name, r.line_number) for r in parsed.malformed.collect()) == malformed


def test_file_without_room_number_fails(spark):
    header = ",".join(h for h, _ in RAW_FIELDS if h != "Room Number")
    lines = [("c.csv", 1, header), ("c.csv", 2, "x")]
    with pytest.raises(ValueError, match="c.csv"):
        parse_extract_lines(spark.createDataFrame(lines, "file_name string, line_number bigint, line string"))
