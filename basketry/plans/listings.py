"""Business records and submitted listings that describe the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.listings import same_places
from basketry.plans.common import workspace
from basketry.sources.tables import read_table

_FOLDED = r"trim(regexp_replace(lower(strip_accents({})), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"

# Reference SQL (DuckDB): all records compared with all others, then chains of links followed.
DUPLICATE_LISTINGS_SQL = f"""WITH RECURSIVE records AS (
    SELECT DISTINCT kind || ' ' || id AS listing, kind, id, {_FOLDED.format("name")} AS name,
           nullif({_FOLDED.format("address")}, '') AS address, postal_code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM (SELECT 'business' AS kind, business_id AS id, * FROM businesses
          UNION ALL BY NAME SELECT 'submission' AS kind, submission_id AS id, * EXCLUDE (source) FROM listing_submissions)
),
links AS (
    SELECT DISTINCT a.listing AS a, b.listing AS b FROM records a JOIN records b
    ON a.listing <> b.listing AND a.name <> '' AND b.name <> ''
       AND 5 * abs(length(a.name) - length(b.name)) <= greatest(length(a.name), length(b.name))
       AND ((a.postal_code = b.postal_code AND a.address = b.address)
            OR 12742000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                                             + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 150)
       AND 5 * levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name))
),
reached(a, b) AS (SELECT a, a FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT split_part(a, ' ', 1) AS kind, split_part(a, ' ', 2) AS listing_id, min(split_part(b, ' ', 2)) AS group_id,
       count(*) AS group_size
FROM reached GROUP BY a"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of business records and submissions for one place, whose reviews would otherwise be split."""
    columns = ["name", "address", "postal_code", "latitude", "longitude"]
    businesses = read_table(spark, data_dir, "businesses", ["business_id", *columns])
    submissions = read_table(spark, data_dir, "listing_submissions", ["submission_id", *columns])
    records = (businesses.withColumnRenamed("business_id", "listing_id").withColumn("kind", F.lit("business"))
               .unionByName(submissions.withColumnRenamed("submission_id", "listing_id")
                            .withColumn("kind", F.lit("submission"))))
    return same_places(records, workspace(spark, "duplicate-listings"))
