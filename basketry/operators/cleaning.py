"""Data-quality jobs on the review and business tables.

Reviews may be ingested more than once (exact copies share a review id),
business ids may be listed by several records that agree or not, state
codes may be misspelled, and a raw delivery may carry several versions of a
review. Each job below is one aggregate or join; repeated keys are combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.reviews import REVIEW_COLUMNS

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, n_rows) for review ids held by more than one row."""
    return (reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (rows sharing an id are copies, so any one is kept)."""
    return reviews.dropDuplicates(["review_id"]).select(*REVIEW_COLUMNS)


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(review_id, business_id) of reviews naming a business no record lists."""
    known = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return (reviews.where(F.col("business_id").isNotNull())
            .select("review_id", "business_id")
            .join(known, "business_id", "left_anti")
            .dropDuplicates(["review_id"])
            .select("review_id", "business_id"))


def business_record_conflicts(businesses: DataFrame) -> DataFrame:
    """(business_id, n_records, n_versions) for ids listed by more than one record.

    Versions are distinct whole records (nulls equal, struct fields compared
    one by one): a first aggregate groups identical records, a second counts
    them per id.
    """
    columns = businesses.columns
    versions = businesses.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("business_id")
            .agg(F.sum("_copies").cast("long").alias("n_records"),
                 F.count(F.lit(1)).cast("long").alias("n_versions"))
            .where(F.col("n_records") > 1))


def normalized_state(state) -> F.Column:
    """Trim spaces and upper-case ASCII letters."""
    return F.translate(F.trim(state), _LOWER, _UPPER)


def state_filter_misses(businesses: DataFrame, reviews: DataFrame, state: str = "NV") -> DataFrame:
    """(state, n_businesses, n_reviews) for spellings equal to ``state`` only after normalizing."""
    spelled = (businesses.where(F.col("state").isNotNull() & (F.col("state") != state)
                                & (normalized_state(F.col("state")) == state))
               .select("state", "business_id").distinct())
    per_state = spelled.groupBy("state").agg(F.count(F.lit(1)).cast("long").alias("n_businesses"))
    review_rows = (reviews.where(F.col("business_id").isNotNull()).select("business_id")
                   .join(spelled, "business_id")
                   .groupBy("state").agg(F.count(F.lit(1)).cast("long").alias("n_reviews")))
    return (per_state.join(review_rows, "state", "left")
            .select("state", "n_businesses", F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews")))


def latest_versions(records: DataFrame, key_col: str = "review_id",
                    order_cols: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """The last-arrived record of every key, arrival ordered by ``order_cols``.

    ``max_by`` is a partial aggregate, so a key delivered many times is
    reduced map-side.
    """
    values = [c for c in records.columns if c not in order_cols]
    latest = (records.where(F.col(key_col).isNotNull())
              .groupBy(key_col)
              .agg(F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_r")))
    return latest.select("_r.*")


def merge_by_key(old: DataFrame, new: DataFrame, key_col: str = "review_id") -> DataFrame:
    """Upsert: every ``new`` row, plus the ``old`` rows whose key ``new`` lacks, with ``source``.

    Rows from ``new`` are tagged ``drop``, kept ``old`` rows ``table``.
    Merging the result again with the same ``new`` gives the same table.
    The incoming keys are made distinct first (reduced map-side), so a key
    delivered many times crosses the shuffle of the anti join once.
    """
    columns = [c for c in old.columns if c != "source"]
    incoming = new.select(*columns).withColumn("source", F.lit("drop"))
    kept = (old.select(*columns).join(new.select(key_col).distinct(), key_col, "left_anti")
            .select(*columns).withColumn("source", F.lit("table")))
    return incoming.unionByName(kept)
