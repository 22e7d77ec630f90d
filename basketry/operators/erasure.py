"""Removal of all rows that belong to given users, with an account of what was removed.

Every table brings its rows with ``owners``: the users that a row belongs to.
That is one user or none, but for broken lines, which may name several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import drop_final_cr
from basketry.sources.interactions import first_field
from basketry.sources.reviews import USER_KEY, classified_review_lines


def requested_users(requests: DataFrame) -> DataFrame:
    """(user_id): each user to erase once, without surrounding spaces; null and empty ids are no users."""
    return requests.select(F.trim("user_id").alias("user_id")).where(F.col("user_id") != "").distinct()


def _only(user: Column) -> Column:
    return F.when(user.isNotNull(), F.array(user)).otherwise(F.array().cast("array<string>"))


def owned_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("owners", _only(F.col("user_id")))


def owned_interaction_lines(lines: DataFrame) -> DataFrame:
    """A CSV line belongs to the user in its first field, whatever else is wrong with it."""
    return lines.withColumn("owners", _only(first_field(drop_final_cr(F.col("line")))))


def owned_review_lines(lines: DataFrame) -> DataFrame:
    """A JSON line belongs to its ``user_id``; one that can't be parsed to every text in double quotes."""
    between_quotes = F.split("line", '"')
    quoted = F.array_distinct(F.slice(between_quotes, F.lit(2), F.greatest(F.size(between_quotes) - 2, F.lit(0))))
    return classified_review_lines(lines, USER_KEY).select(
        "file", "line_no", "line", F.when(F.col("is_record"), _only(F.col("user_id"))).otherwise(quoted).alias("owners"))


def rows_of_users(owned: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, n_rows) for the users that have rows."""
    return (owned.select(F.explode("owners").alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .join(users, "user_id", "left_semi"))


def without_users(owned: DataFrame, users: DataFrame) -> DataFrame:
    """The rows that belong to none of ``users``, without ``owners``; other rows stay as they are.

    Only rows that name several users need a second look: these few are told
    apart by all their columns. Tables of rows with a ``user_id`` have none.
    """
    columns = [c for c in owned.columns if c != "owners"]
    gone = users.select(F.col("user_id").alias("_owner"))
    if "user_id" in columns:
        return owned.withColumn("_owner", F.get("owners", F.lit(0))).join(gone, "_owner", "left_anti").select(*columns)
    several = F.size("owners") > 1
    single = owned.where(~several).withColumn("_owner", F.get("owners", F.lit(0))).join(gone, "_owner", "left_anti")
    listed = owned.where(several)
    named = (listed.select(*columns, F.explode("owners").alias("_owner")).join(gone, "_owner", "left_semi")
             .select(*columns).distinct())
    return single.select(*columns).unionByName(listed.select(*columns).join(named, columns, "left_anti"))
