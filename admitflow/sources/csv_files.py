"""Raw extract CSV files read straight from storage.

Spark's CSV reader splits each file across tasks and maps fields by position, so every file
must carry the standard header in the standard order. `enforceSchema=false` makes Spark
check each file's header against the expected names and fail on a file that differs,
a missing Room Number column included. Files whose columns come in another order are read
with `parse_extract_lines` from text lines instead. Lines with too few or too many fields are
kept apart, as there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.raw import present
from admitflow.schema import RAW_FIELDS
from admitflow.sources.csv_lines import ParsedExtract


def read_extract_csv(spark: SparkSession, path: str) -> ParsedExtract:
    """Header CSV files under `path`. `records`: file_name plus the 15 raw fields as text, with
    missing-value markers turned into null and nothing trimmed. `malformed`: file_name, line and the
    `fields` found in lines that don't have 15."""
    schema = ", ".join(f"`{header}` STRING" for header, _ in RAW_FIELDS) + ", _malformed STRING"
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_malformed")
        # Fields are counted on whole lines only, whatever columns a query needs.
        .option("columnPruning", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    ).withColumn("file_name", F.col("_metadata.file_path"))
    fields = [F.col(f"`{header}`") for header, _ in RAW_FIELDS]
    # Spark refuses queries that need no field beside the malformed text, a plain count for example.
    # A length is never negative, so naming a field in the filter changes nothing else.
    whole = F.col("_malformed").isNull() | (F.length(fields[0]) < 0)
    return ParsedExtract(
        records=raw.where(whole).select("file_name", *[present(f).alias(column) for f, (_, column) in zip(fields, RAW_FIELDS)]),
        malformed=raw.where("_malformed IS NOT NULL").select("file_name", F.col("_malformed").alias("line"), F.array(*fields).alias("fields")),
    )
