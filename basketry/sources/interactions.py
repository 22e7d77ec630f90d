"""Interaction CSV: raw lines to (user_id, business_id) rows, quarantine, and headed CSV files.

Raw interaction files arrive as text lines (one row per line, with file name
and line number). Every file starts with the header ``user_id,business_id``
and the header may repeat inside a file. Parsing follows CSV rules without
trimming: a field enclosed in double quotes may hold commas, a doubled quote
inside it is one quote, and fields after the second are ignored.

Each line either yields one interaction row or one quarantine row with the
reason it was dropped; the two outputs partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.itemsets import drop_final_cr
from basketry.sources.storage import Workspace

INTERACTION_HEADER = ["user_id", "business_id"]
INTERACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

# Possessive repeats never backtrack, so a quoted field may have any length.
_QUOTED_BODY = '"([^"]*+(?:""[^"]*+)*+)"'
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


def _leading_field(text: Column) -> tuple[Column, Column]:
    """Split ``text`` into its first CSV field and the remainder after it.

    The remainder starts with a comma when another field follows.
    """
    quoted = text.rlike("^" + _QUOTED_FIELD + "(,|\\z)")
    value = F.when(quoted, F.regexp_replace(F.regexp_extract(text, "^" + _QUOTED_BODY, 1), '""', '"')) \
        .otherwise(F.regexp_extract(text, "^([^,]*)", 1))
    rest = F.when(quoted, F.regexp_replace(text, "^" + _QUOTED_FIELD, "")) \
        .otherwise(F.regexp_replace(text, "^[^,]*", ""))
    return value, rest


def first_field(text: Column) -> Column:
    """The first CSV field of a line, unquoted."""
    return _leading_field(text)[0]


def classify_interaction_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``business_id`` and ``reason`` to raw lines.

    ``reason`` is null for a line that yields an interaction row, else one of
    ``header`` (equal to its file's first line), ``empty``, ``short`` (fewer
    than two fields) or ``empty_field``. Line numbers start at 1 in every
    file, so the header of each file is its line 1.

    The files' headers are written first, a table of known size, and joined on
    file and text. Only header lines find a match, so no file is a hot key.
    """
    text = drop_final_cr(F.col("line"))
    firsts = (lines.where(F.col("line_no") == 1)
              .groupBy("file").agg(F.min(text).alias("_header")))
    headers = Workspace(lines.sparkSession, "csv-headers").save(firsts, "headers")
    with_text = lines.withColumn("_text", text).join(
        headers.select("file", F.col("_header").alias("_text"), F.lit(True).alias("_is_header")), ["file", "_text"], "left")
    f1, rest1 = _leading_field(F.col("_text"))
    tail = F.substring(F.col("_rest1"), F.lit(2), F.length(F.col("_rest1")))
    f2, _ = _leading_field(tail)
    staged = with_text.withColumn("_f1", f1).withColumn("_rest1", rest1).withColumn("_f2", f2)
    reason = (F.when(F.col("_is_header"), F.lit("header"))
              .when(F.col("_text") == "", F.lit("empty"))
              .when(~F.col("_rest1").startswith(","), F.lit("short"))
              .when((F.col("_f1") == "") | (F.col("_f2") == ""), F.lit("empty_field")))
    ok = reason.isNull()
    return staged.select(
        "file", "line_no", "line",
        F.when(ok, F.col("_f1")).alias("user_id"),
        F.when(ok, F.col("_f2")).alias("business_id"),
        reason.alias("reason"),
    )


def parse_interaction_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, user_id, business_id) for every line that holds an interaction."""
    classified = classify_interaction_lines(lines)
    return classified.where(F.col("reason").isNull()).select("file", "line_no", "user_id", "business_id")


def interaction_line_rejects(lines: DataFrame) -> DataFrame:
    """(file, line_no, reason, line) for every line that yields no interaction row."""
    classified = classify_interaction_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line")


def interactions(lines: DataFrame) -> DataFrame:
    """Just the (user_id, business_id) rows of the parsed lines."""
    return parse_interaction_lines(lines).select("user_id", "business_id")


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
}
# A file whose fields hold line breaks is read by one task, so its rows are bounded.
ROWS_PER_FILE = 5_000_000


def write_interactions_csv(rows: DataFrame, path: str) -> None:
    """Write (user_id, business_id) as headed CSV, keeping white space and quoting where needed.

    Fields with commas or quotes are enclosed in quotes with doubled inner
    quotes, the form the reader below parses back exactly.
    """
    (rows.select(*INTERACTION_HEADER).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
     .options(**_CSV_OPTIONS).csv(path))


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed interaction CSV written by :func:`write_interactions_csv` (explicit schema)."""
    return (spark.read.schema(INTERACTIONS).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
