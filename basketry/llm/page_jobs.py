"""Jobs on the ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.cross_polytope import similar_vectors
from basketry.llm.tables import read_table
from basketry.llm.web_archive import RECORD_URI, read_archives, write_archives
from basketry.sources.storage import Workspace


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records found on reading these back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), Workspace(spark, "page-archives"))
    page = lambda column: F.substring_index(column, RECORD_URI, -1).cast("long")
    return read_archives(spark, archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "verified")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and the groups these links form."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), Workspace(spark, "similar-vectors"))
