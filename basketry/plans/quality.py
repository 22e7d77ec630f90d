"""Data-quality jobs: repeated ingestion, orphans, conflicting records, state spellings, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.plans.common import STATE, workspace
from basketry.sources import reviews as json_lines
from basketry.plans.parsing import REVIEW_LINES_CTE
from basketry.sources.storage import Workspace
from basketry.sources.tables import REVIEWS, read_table

# Reference SQL (DuckDB) of the data-quality jobs.
DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS n_rows FROM reviews GROUP BY review_id HAVING count(*) > 1"""

DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews"""

ORPHAN_REVIEWS_SQL = """
SELECT DISTINCT review_id, business_id FROM reviews
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)"""

BUSINESS_RECORD_CONFLICTS_SQL = """
SELECT business_id, sum(copies)::BIGINT AS n_records, count(*) AS n_versions
FROM (SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count,
             is_open, attributes, categories, count(*) AS copies
      FROM businesses GROUP BY ALL)
GROUP BY business_id HAVING sum(copies) > 1"""

STATE_FILTER_MISSES_SQL = """
WITH spelled AS (
    SELECT DISTINCT state, business_id FROM businesses
    WHERE state IS NOT NULL AND state <> 'NV' AND upper(trim(state)) = 'NV'
)
SELECT s.state, count(*) AS n_businesses,
       (SELECT count(*) FROM reviews r WHERE r.business_id IN (SELECT business_id FROM spelled t WHERE t.state = s.state))
           AS n_reviews
FROM spelled s GROUP BY s.state"""

LATEST_REVIEW_LINES_CTE = REVIEW_LINES_CTE + """,
latest_records AS (
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date
    FROM review_records WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file DESC, line_no DESC) = 1
)"""

LATEST_REVIEW_LINES_SQL = "WITH " + LATEST_REVIEW_LINES_CTE + """
SELECT * FROM latest_records"""

MERGE_REVIEW_DROP_SQL = "WITH " + LATEST_REVIEW_LINES_CTE + """,
deduped AS (""" + DEDUPE_REVIEWS_SQL + """)
SELECT *, 'drop' AS source FROM latest_records
UNION ALL
SELECT *, 'table' AS source FROM deduped WHERE review_id NOT IN (SELECT review_id FROM latest_records)"""



def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, n_rows) for review ids ingested more than once."""
    return cleaning.duplicate_reviews(read_table(spark, data_dir, "reviews", ["review_id"]))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_reviews(read_table(spark, data_dir, "reviews"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table with one row per review id, written as a table."""
    ws = workspace(spark, "dedupe-reviews")
    return ws.save(_deduped(spark, data_dir), "reviews")


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, business_id) of reviews whose business has no record."""
    return cleaning.orphan_reviews(read_table(spark, data_dir, "reviews", ["review_id", "business_id"]),
                                   read_table(spark, data_dir, "businesses", ["business_id"]))


def business_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_records, n_versions) for business ids with several records."""
    return cleaning.business_record_conflicts(read_table(spark, data_dir, "businesses"))


def state_filter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, n_businesses, n_reviews) for spellings of NV that the exact filter misses."""
    return cleaning.state_filter_misses(read_table(spark, data_dir, "businesses", ["business_id", "state"]),
                                        read_table(spark, data_dir, "reviews", ["business_id"]), STATE)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    records = json_lines.parse_review_lines(read_table(spark, data_dir, "review_lines"))
    return cleaning.latest_versions(records).select(*[f.name for f in REVIEWS.fields])


def latest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived version of every review in the raw JSON delivery."""
    return _latest(spark, data_dir)


def merged_reviews(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """The reviews table after the delivery, with the ``source`` of each row, written as a table."""
    merged = cleaning.merge_by_key(_deduped(spark, data_dir), _latest(spark, data_dir))
    return ws.save(merged, "reviews").select(*[f.name for f in REVIEWS.fields], F.col("source"))


def merge_review_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reviews upserted with the latest delivered versions; written as a table."""
    return merged_reviews(spark, data_dir, workspace(spark, "merge-review-drop"))
