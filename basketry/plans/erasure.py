"""Erasure requests carried out on every table that holds users' rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.erasure import (owned_interaction_lines, owned_review_lines, owned_reviews, requested_users,
                                        rows_of_users, without_users)
from basketry.plans.common import workspace
from basketry.sources.tables import read_table

# Tables with users' rows and how to tell whose a row is.
OWNED_TABLES = {
    "reviews": owned_reviews,
    "review_lines": owned_review_lines,
    "review_feed": owned_review_lines,
    "interaction_lines": owned_interaction_lines,
}


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, source, n_rows): rows of each user to erase in each table, 0 where there are none.

    Writes every table without these rows and reads it back; a row of such a
    user left there is an error. Raw lines are parsed once to find their owners
    and once more, as written, for that check.
    """
    ws = workspace(spark, "erase-users")
    users = ws.save(requested_users(read_table(spark, data_dir, "erasure_requests")), "users")
    found = []
    for name, owned in OWNED_TABLES.items():
        rows = owned(read_table(spark, data_dir, name))
        if "line" in rows.columns:
            rows = ws.save(rows, f"{name}-owners")
        found.append(rows_of_users(rows, users).withColumn("source", F.lit(name)))
        cleaned = ws.save(without_users(rows, users), name)
        if not rows_of_users(owned(cleaned), users).isEmpty():
            raise RuntimeError(f"rows of erased users are left in {ws.path(name)}")
    removed = ws.save(reduce(DataFrame.unionByName, found), "removed")
    sources = F.explode(F.array(*map(F.lit, OWNED_TABLES)))
    return (users.select("user_id", sources.alias("source")).join(removed, ["user_id", "source"], "left")
            .select("user_id", "source", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
