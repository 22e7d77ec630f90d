"""Runs of days on which a business gets far more reviews than usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.times import utc_date

# A burst day has at least this many reviews, and this many times the daily mean of the days before.
MIN_REVIEWS, TIMES_USUAL, USUAL_DAYS = 5, 4, 28


def review_bursts(reviews: DataFrame, since: dt.date) -> DataFrame:
    """(business_id, first_day, last_day, n_reviews, mean_stars): each unbroken run of burst days from ``since`` on.

    ``reviews`` has ``business_id``, ``date`` and ``stars``, a row per review.
    Days are UTC days; those without reviews count as 0 in the mean. Reviews are
    first added up by business and day, so a busy business is a few rows.
    """
    days = (reviews.groupBy("business_id", utc_date(F.col("date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
            .withColumn("number", F.unix_date("day")))
    by_day = Window.partitionBy("business_id").orderBy("number")
    earlier = F.coalesce(F.sum("n").over(by_day.rangeBetween(-USUAL_DAYS, -1)), F.lit(0))
    burst = (days.withColumn("earlier", earlier)
             .where((F.col("day") >= F.lit(since)) & (F.col("n") >= MIN_REVIEWS)
                    & (F.col("n") * USUAL_DAYS >= F.col("earlier") * TIMES_USUAL))
             .withColumn("run", F.col("number") - F.row_number().over(by_day)))
    return burst.groupBy("business_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_stars")).drop("run")
