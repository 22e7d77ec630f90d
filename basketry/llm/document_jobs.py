"""Cleaning, deduplication, mixing and labelling jobs on the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.languages import fit_languages, label_languages
from basketry.llm.personal_data import KINDS, personal_data, written_spans
from basketry.llm.quality_rules import judged_texts
from basketry.llm.shingle_join import similar_texts
from basketry.llm.site_lines import drop_boilerplate
from basketry.llm.source_mix import mixed_documents
from basketry.llm.tables import read_table
from basketry.sources.storage import Workspace


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text without the lines that more than a twentieth of its source's documents hold, each of which stays in one."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"), Workspace(spark, "site-lines"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between texts that share 80% of their five-word sequences, and the groups these links form."""
    found = similar_texts(read_table(spark, data_dir, "documents"), Workspace(spark, "similar-texts"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a training mix whose sources weigh 5, 2 and 1 in turn."""
    return mixed_documents(read_table(spark, data_dir, "documents"), Workspace(spark, "source-mix"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labelled = label_languages(docs, fit_languages(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every text and whether it is kept, by rules learned from the labelled documents."""
    return judged_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                        Workspace(spark, "text-quality"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every text holds personal data; a digest of the checked formats shows whether two runs agree on them."""
    found = personal_data(read_table(spark, data_dir, "documents"), Workspace(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("checked", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
                        F.sha2(written_spans(F.col("checked")).cast("binary"), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
