"""Streaming source of raw review deliveries: files of numbered lines arriving in a landing folder.

A landing folder holds Parquet files of ``(file, line_no, line)`` rows, so a
delivery of any size is read in parallel, a file's name is plain data, and the
batch parser applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.reviews import parse_review_lines, review_line_rejects

LINES = "file string, line_no int, line string"


def land_review_lines(lines: DataFrame, landing_dir: str) -> None:
    """Add ``(file, line_no, line)`` rows to the landing folder; an empty delivery leaves an empty file."""
    lines.select("file", F.col("line_no").cast("int").alias("line_no"), "line").write.mode("append").parquet(landing_dir)


def review_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``(file, line_no, line)`` rows of every delivery that lands in ``landing_dir``."""
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def parsed_review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed review records of the arriving lines (lines that are JSON objects)."""
    return parse_review_lines(review_line_stream(spark, landing_dir, max_files_per_trigger))


def rejected_review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving lines that are not JSON objects, with file and line number."""
    return review_line_rejects(review_line_stream(spark, landing_dir, max_files_per_trigger))
