"""Finds licences in a corpus by the digest of their canonical text.

The canonical form drops case, punctuation, white space and copyright lines, and unites spellings
that licences use interchangeably. A document's whole text and each of its lines are brought to
that form, digested and hash-joined to the digests of known licences and licence notices.

Null and blank texts have the digest of the empty text and no licence. Repeated rows of one
doc_id are one document, with the licences of all.
"""

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.licence_texts import LICENCES
from admitflow.operators.materialize import broadcast_if_small

# A line that claims a copyright: with a year, a sign after the word, or a name after it. Sentences
# about copyright notices or holders may start a line too, and stay.
COPYRIGHT_LINE = (
    r"(?m)^\W*(?:(?i:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*|(?i:copyright)\s*(?:\([cC]\)|©)[^\n]*|Copyright[ \t]+(?:by[ \t]+)?\p{Lu}[^\n]*)$"
    r"|(?i:all rights reserved)\.?"
)

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "organisation": "organization",
    "whilst": "while",
    "wilful": "willful",
    "https:": "http:",
}


def canonical(text: Column) -> Column:
    """The canonical form of a licence text."""
    out = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    for spelling, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def licence_files(folder: str) -> list[tuple[str, str]]:
    """The licences of a folder with one whole text a file, by file name; none if there is no such
    folder. A single digit as version becomes the usual one (GPL-3: GPL-3.0)."""
    files = sorted(Path(folder).iterdir()) if Path(folder).is_dir() else []
    return [(re.sub(r"-(\d)$", r"-\1.0", f.name), f.read_text("utf-8", "replace")) for f in files if f.is_file() and not f.is_symlink()]


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """Digests of known licence texts: digest, license_id."""
    rows = spark.createDataFrame(licences, "license_id string, text string")
    return rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license_id").alias("license_id"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per doc_id: text_digest, the whole text's; text_license, the licence that it equals; and
    licenses, the sorted licences that the whole text or any line equals. `known` is a table of
    digests (known_licences), broadcast if it is small."""
    text = F.coalesce("text", F.lit(""))
    units = docs.select("doc_id", F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias("unit", "part"))
    digests = units.select("doc_id", "unit", F.sha2(canonical(F.col("part")), 256).alias("digest"))
    whole = F.col("unit") == 0
    return (
        digests.join(broadcast_if_small(known), "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(whole, F.col("digest"))).alias("text_digest"),
            F.max(F.when(whole, F.col("license_id"))).alias("text_license"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
        )
    )
