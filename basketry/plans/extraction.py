"""Extraction of (user_id, business_id) interactions for businesses listed in one state.

The review facts are inner-joined with the business records whose state
equals the target exactly, so repeated reviews and repeated business records
both multiply, as a relational join does. When the filtered business side is
small, adaptive execution broadcasts it; otherwise the join shuffles and a
very busy business is split across tasks by skew-join handling.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.plans.common import STATE, review_pairs, state_businesses, workspace
from basketry.sources import reviews as json_lines
from basketry.sources.interactions import read_interactions_csv, write_interactions_csv
from basketry.sources.reviews import read_json_records
from basketry.plans.parsing import REVIEW_LINES_CTE
from basketry.sources.tables import read_table

# Reference SQL (DuckDB): reviews of businesses listed in NV, repeats on both sides multiplying.
EXTRACT_STATE_INTERACTIONS_SQL = """
SELECT r.user_id, r.business_id
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state = 'NV' AND r.user_id IS NOT NULL"""

EXTRACT_DROP_INTERACTIONS_SQL = "WITH " + REVIEW_LINES_CTE + """
SELECT r.user_id, r.business_id
FROM review_records r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state = 'NV' AND r.user_id IS NOT NULL"""

# Reference SQL: the outcome of each delivered line and the interaction rows it gives.
REVIEW_DROP_AUDIT_SQL = "WITH " + REVIEW_LINES_CTE + """,
listed AS (
    SELECT business_id, count(CASE WHEN state = 'NV' THEN 1 END) AS n FROM businesses
    WHERE business_id IS NOT NULL GROUP BY business_id
),
outcomes AS (
    SELECT c.file, coalesce(b.n, 0) AS n,
           CASE WHEN NOT c.is_object THEN 'rejected'
                WHEN r.user_id IS NULL OR r.business_id IS NULL THEN 'incomplete'
                WHEN b.business_id IS NULL THEN 'unlisted'
                WHEN b.n = 0 THEN 'other_state' ELSE 'extracted' END AS outcome
    FROM review_checked c LEFT JOIN review_records r ON r.file = c.file AND r.line_no = c.line_no
    LEFT JOIN listed b ON b.business_id = r.business_id
)
SELECT file, outcome, count(*) AS n_lines,
       sum(CASE WHEN outcome = 'extracted' THEN n ELSE 0 END)::BIGINT AS n_interactions
FROM outcomes GROUP BY file, outcome"""


def extract_interactions(facts: DataFrame, businesses_in_state: DataFrame) -> DataFrame:
    """(user_id, business_id) per pair of a fact row and a matching business record."""
    clean = facts.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    return clean.select("user_id", "business_id").join(businesses_in_state.select("business_id"), "business_id") \
        .select("user_id", "business_id")


def extract_state_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of reviews of NV businesses, written as headed CSV and read back."""
    ws = workspace(spark, "extract-state")
    rows = extract_interactions(review_pairs(spark, data_dir), state_businesses(spark, data_dir, STATE))
    path = ws.path("interactions.csv")
    write_interactions_csv(rows, path)
    return read_interactions_csv(spark, path)


def extract_drop_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of NV businesses from a raw JSON review delivery; bad lines quarantined.

    Every line is parsed against the explicit review schema; lines that are
    not JSON objects go to a quarantine table with file and line number, and
    the extracted rows are written as headed CSV.
    """
    ws = workspace(spark, "extract-drop")
    lines = read_table(spark, data_dir, "review_lines")
    ws.save(json_lines.review_line_rejects(lines), "quarantine")
    records = json_lines.parse_review_lines(lines)
    rows = extract_interactions(records, state_businesses(spark, data_dir, STATE))
    path = ws.path("interactions.csv")
    write_interactions_csv(rows, path)
    return read_interactions_csv(spark, path)


def review_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, outcome, n_lines, n_interactions): what became of every line of a raw delivery in the extraction.

    A line is ``rejected`` (not one JSON object), ``incomplete`` (no user or
    business), ``unlisted`` (no record of its business), of an ``other_state``
    or ``extracted``. The first two are written to a quarantine table with
    their text. Each file's lines add up to its length, and all interactions to
    the rows of :func:`extract_drop_interactions`.
    """
    ws = workspace(spark, "review-drop-audit")
    keys = T.StructType([f for f in json_lines.REVIEW_RECORD if f.name in ("user_id", "business_id")])
    lines = json_lines.classified_review_lines(read_table(spark, data_dir, "review_lines"), keys)
    broken = (F.when(~F.col("is_record"), "rejected")
              .when(F.col("user_id").isNull() | F.col("business_id").isNull(), "incomplete"))
    checked = ws.save(lines.select("file", "line_no", "business_id", broken.alias("outcome"),
                                   F.when(broken.isNotNull(), F.col("line")).alias("line")), "lines")
    ws.save(checked.where(F.col("outcome").isNotNull()).select("file", "line_no", "outcome", "line"), "quarantine")

    listed = (read_table(spark, data_dir, "businesses", ["business_id", "state"]).where(F.col("business_id").isNotNull())
              .groupBy("business_id").agg(F.count(F.when(F.col("state") == STATE, 1)).alias("n")))
    counted = (checked.groupBy("file", "outcome", "business_id").agg(F.count(F.lit(1)).alias("lines"))
               .join(listed, "business_id", "left"))
    outcome = F.coalesce("outcome", F.when(F.col("n").isNull(), "unlisted").when(F.col("n") == 0, "other_state"),
                         F.lit("extracted"))
    given = F.when(outcome == "extracted", F.col("n") * F.col("lines")).otherwise(0)
    return (counted.groupBy("file", outcome.alias("outcome"))
            .agg(F.sum("lines").alias("n_lines"), F.sum(given).alias("n_interactions")))


# Only these keys of the JSON records are read; every other key is ignored.
BUSINESS_KEYS = "business_id string, state string"
REVIEW_KEYS = "business_id string, user_id string"


def extract_from_json(spark: SparkSession, business_path: str, review_path: str, output_path: str,
                      state: str = STATE) -> DataFrame:
    """Interactions of reviews of ``state`` businesses from JSON-lines files of records.

    Both files are read with explicit schemas of the two keys each needs
    (the filter on ``state`` reaches the JSON scan); the rows are written as
    headed CSV at ``output_path`` and read back. Records that can't be read or
    lack one of the keys go to ``<output_path>.rejected`` as Parquet, with
    their ``source`` and text, so none is lost unnoticed.
    """
    businesses = read_json_records(spark, business_path, BUSINESS_KEYS)
    reviews = read_json_records(spark, review_path, REVIEW_KEYS)
    rejected = [
        records.where(F.col("_broken").isNotNull() | reduce(or_, (F.col(key).isNull() for key in keys)))
        .select(F.lit(name).alias("source"), F.coalesce("_broken", F.to_json(F.struct(*keys))).alias("record"))
        for name, records, keys in (("businesses", businesses, ["business_id", "state"]),
                                    ("reviews", reviews, ["business_id", "user_id"]))]
    rejected[0].unionByName(rejected[1]).write.mode("overwrite").parquet(f"{output_path}.rejected")
    rows = extract_interactions(reviews, businesses.where(F.col("state") == state))
    write_interactions_csv(rows, output_path)
    return read_interactions_csv(spark, output_path)
