"""Prepares a corpus for training, in stages that each read what the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the
columns of `documents`; the last adds token ids. A stage's result is written as Parquet and read
again as the next one's input, so a lost executor costs at most the running stage.

A doc_id may be null or repeated, so stages find rows again by a digest of all their columns. The
near-duplicate stage leaves no two rows with the same text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm import bpe, jobs, simhash_dedup, source_mixing, substring_dedup, toxicity
from admitflow.llm.tables import documents, tokenizer_file
from admitflow.operators.materialize import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects."""
    score = toxicity.score(jobs.toxicity_model(spark, data_dir), F.col("text"))
    return docs.where(score < jobs.TOXIC_FROM)


# The stages' own columns; `documents` has no such names.
ROW, LEFT = "__row_digest", "__text_left"


def digested(docs: DataFrame) -> DataFrame:
    """The documents with a 64-bit digest of all columns."""
    return docs.withColumn(ROW, F.xxhash64(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row, one with the smallest id, of each group of near duplicates. Rows without an
    id come last."""
    rows = digested(docs).withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW)))
    groups = simhash_dedup.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that several documents hold. Texts without one stay as they are; documents of
    which nothing is left go."""
    rows = digested(docs)
    remaining = substring_dedup.remove_repeats(rows.select(F.col(ROW).alias("doc_id"), "text")).where("n_removed > 0")
    joined = rows.join(remaining.select(F.col("doc_id").alias(ROW), F.col("kept").alias(LEFT)), ROW, "left")
    changed = {"text": F.coalesce(LEFT, "text"), "n_chars": F.coalesce(F.length(LEFT).cast("long"), "n_chars")}
    whole = F.col(LEFT).isNull() | (F.col(LEFT) != "")
    return joined.where(whole).select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents so that sources and languages meet their target shares."""
    rows = digested(docs)
    kept = source_mixing.keep_probabilities(rows.withColumn("doc_id", F.col(ROW))).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids (packed 32-bit integers) and their number."""
    ids = bpe.encoder(spark, tokenizer_file("byte_bpe_50k.json"))("text")
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", bpe.n_ids(F.col("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the corpus folder's documents, under the shared work folder."""
    docs, folder = documents(spark, data_dir), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
