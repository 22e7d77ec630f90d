"""Jobs that turn raw delivered lines into rows, with quarantine tables for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.common import workspace
from basketry.sources import interactions as csv_lines
from basketry.sources import reviews as json_lines
from basketry.sources.tables import read_table

# Reference SQL (DuckDB, input tables as views): raw interaction lines classified
# into rows or quarantine reasons, by the same CSV rules as the Spark parser.
INTERACTION_LINES_CTE = """
interaction_text AS (
    SELECT file, line_no, line,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
    FROM interaction_lines
),
interaction_headers AS (
    SELECT file, arg_min(txt, line_no) AS header FROM interaction_text GROUP BY file
),
interaction_first AS (
    SELECT t.*, h.header, regexp_matches(t.txt, '^"(?:[^"]|"")*"(,|$)') AS q1
    FROM interaction_text t LEFT JOIN interaction_headers h USING (file)
),
interaction_split AS (
    SELECT *,
           CASE WHEN q1 THEN replace(regexp_extract(txt, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE regexp_extract(txt, '^([^,]*)', 1) END AS f1,
           CASE WHEN q1 THEN regexp_replace(txt, '^"(?:[^"]|"")*"', '')
                ELSE regexp_replace(txt, '^[^,]*', '') END AS rest1
    FROM interaction_first
),
interaction_second AS (
    SELECT *, substr(rest1, 2) AS tail, regexp_matches(substr(rest1, 2), '^"(?:[^"]|"")*"(,|$)') AS q2
    FROM interaction_split
),
classified_interactions AS (
    SELECT file, line_no, line, f1 AS user_id,
           CASE WHEN q2 THEN replace(regexp_extract(tail, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE regexp_extract(tail, '^([^,]*)', 1) END AS business_id,
           txt, header, rest1
    FROM interaction_second
),
reasoned_interactions AS (
    SELECT file, line_no, line, user_id, business_id,
           CASE WHEN txt = header THEN 'header'
                WHEN txt = '' THEN 'empty'
                WHEN NOT starts_with(rest1, ',') THEN 'short'
                WHEN user_id = '' OR business_id = '' THEN 'empty_field' END AS reason
    FROM classified_interactions
),
interactions AS (
    SELECT file, line_no, user_id, business_id FROM reasoned_interactions WHERE reason IS NULL
)"""

PARSE_INTERACTION_LINES_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT file, line_no, user_id, business_id FROM interactions"""

INTERACTION_LINE_REJECTS_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT file, line_no, reason, line FROM reasoned_interactions WHERE reason IS NOT NULL"""

INTERACTIONS_CSV_ROUNDTRIP_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT user_id, business_id FROM interactions"""

# Reference SQL: raw review JSON lines to typed records (wrong JSON types give null).
REVIEW_LINES_CTE = """
review_text AS (
    SELECT file, line_no, line,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
    FROM review_lines
),
review_checked AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt::JSON) = 'OBJECT' ELSE false END AS is_object
    FROM review_text
),
review_records AS (
    SELECT file, line_no,
        CASE WHEN json_type(txt, '$.review_id') = 'VARCHAR' THEN json_extract_string(txt, '$.review_id') END AS review_id,
        CASE WHEN json_type(txt, '$.user_id') = 'VARCHAR' THEN json_extract_string(txt, '$.user_id') END AS user_id,
        CASE WHEN json_type(txt, '$.business_id') = 'VARCHAR' THEN json_extract_string(txt, '$.business_id') END AS business_id,
        CASE WHEN json_type(txt, '$.stars') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, '$.stars') AS INTEGER) END AS stars,
        CASE WHEN json_type(txt, '$.useful') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, '$.useful') AS INTEGER) END AS useful,
        CASE WHEN json_type(txt, '$.funny') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, '$.funny') AS INTEGER) END AS funny,
        CASE WHEN json_type(txt, '$.cool') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, '$.cool') AS INTEGER) END AS cool,
        CASE WHEN json_type(txt, '$.text') = 'VARCHAR' THEN json_extract_string(txt, '$.text') END AS text,
        CASE WHEN json_type(txt, '$.date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(txt, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN timezone('UTC', try_strptime(json_extract_string(txt, '$.date'), '%Y-%m-%d %H:%M:%S')) END AS date
    FROM review_checked WHERE is_object
)"""

PARSE_REVIEW_LINES_SQL = "WITH " + REVIEW_LINES_CTE + """
SELECT * FROM review_records"""

REVIEW_LINE_REJECTS_SQL = "WITH " + REVIEW_LINES_CTE + """
SELECT file, line_no, line FROM review_checked WHERE NOT is_object"""


def parse_interaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line_no, user_id, business_id) for every raw CSV line holding an interaction.

    Header lines (equal to their file's first line), empty lines, lines with
    one field and lines with an empty id are dropped; quoted fields are
    unquoted and no white space is trimmed.
    """
    return csv_lines.parse_interaction_lines(read_table(spark, data_dir, "interaction_lines"))


def interaction_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw CSV lines that hold no interaction, with the reason; written as a table."""
    ws = workspace(spark, "interaction-rejects")
    rejects = csv_lines.interaction_line_rejects(read_table(spark, data_dir, "interaction_lines"))
    return ws.save(rejects, "quarantine")


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records, one per raw JSON line that is an object (explicit schema)."""
    return json_lines.parse_review_lines(read_table(spark, data_dir, "review_lines"))


def review_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw JSON lines that are not one JSON object; written as a table."""
    ws = workspace(spark, "review-rejects")
    rejects = json_lines.review_line_rejects(read_table(spark, data_dir, "review_lines"))
    return ws.save(rejects, "quarantine")


def interactions_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed interactions written as headed CSV and read back unchanged."""
    ws = workspace(spark, "interactions-csv")
    rows = csv_lines.interactions(read_table(spark, data_dir, "interaction_lines"))
    path = ws.path("interactions.csv")
    csv_lines.write_interactions_csv(rows, path)
    return csv_lines.read_interactions_csv(spark, path)
