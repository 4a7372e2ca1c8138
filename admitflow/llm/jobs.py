"""The corpus jobs: each takes a session and the folder that holds the corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm import (
    bpe,
    collocations,
    licence_scan,
    neighbours,
    quality_rules,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    token_files,
    toxicity,
    whitening,
)
from admitflow.llm.licence_texts import LICENCES
from admitflow.llm.tables import documents, read, tokenizer_file
from admitflow.operators.materialize import materialize, work_path

TOXIC_FROM = 0.7


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: token count and digests of ids and text."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(documents(spark, data_dir), tokenizer), tokenizer)
    return decoded.select("doc_id", bpe.n_ids(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes passages that the corpus holds more than once: words before, words removed and a
    digest of what is left."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, a third of all by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier, trained on labelled documents that are not held out."""
    return toxicity.train(documents(spark, data_dir), read(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity."""
    scored = documents(spark, data_dir).select("doc_id", held_out().alias("held_out"), toxicity.score(toxicity_model(spark, data_dir), F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    statistics = materialize(quality_rules.text_statistics(documents(spark, data_dir)))
    rules = quality_rules.learn(statistics, read(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select("*", failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def text_topic(text: Column) -> Column:
    """What a text is about, where the corpus doesn't say, by marks that are cheap to find: legal
    notices, contact details, tables and markup, or else prose."""
    return (
        F.when(F.lower(text).contains("licens"), "legal")
        .when(text.contains("@"), "contact")
        .when(text.contains(" | ") | text.contains("***") | text.contains("</"), "markup")
        .otherwise("prose")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep probabilities that even out sources, languages and topics, and the sample drawn."""
    topic = text_topic(F.coalesce("text", F.lit("")))
    return source_mixing.keep_probabilities(documents(spark, data_dir), {"source": F.col("source"), "lang": F.col("lang"), "topic": topic})


def licences(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The known licences that each document's whole text or any of its lines equals. Whole licence
    texts are read from `folder`, else from the one that LICENCE_DIR names, else from where Debian
    systems keep them."""
    folder = folder or os.environ.get("LICENCE_DIR", "/usr/share/common-licenses")
    return licence_scan.scan(documents(spark, data_dir), licence_scan.known_licences(spark, [*LICENCES, *licence_scan.licence_files(folder)]))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash_dedup.near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as compressed token ids under the shared work folder, and reads every
    document back: its place among all ids, its length and a checksum."""
    folder = work_path(spark, "tokens")
    token_files.write(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read(spark, folder).select("doc_id", "start", bpe.n_ids(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two to four words."""
    return collocations.collocations(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the four leading components. A deviation too large
    for 64 bits is null; `whitening.whiten` gives it as a decimal."""
    rows = whitening.whiten(read(spark, data_dir, "embeddings"))
    return rows.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
