"""Recommendations learned from what each user thought of the items they know.

Alternating least squares gives users and items vectors whose product is high
where a user is likely to care for an item. An item rated above the middle
counts as liked, one below as disliked, both the more surely the further from
it; an unrated contact counts a little.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.nearest import best_products
from basketry.operators.ordering import with_rank
from basketry.sources.storage import Workspace

MIDDLE, UNRATED = 2.5, 0.5
RANK, ROUNDS, CONFIDENCE, PENALTY = 16, 10, 4.0, 0.2
RECOMMENDATIONS = "user string, rank int, item string, score double"


def _numbered(values: DataFrame, column: str, workspace: Workspace) -> DataFrame:
    """(column, number): distinct values with consecutive integers, as the factorization needs them."""
    ranked = with_rank(values.select(column).distinct(), [F.col(column)], workspace, f"{column}-numbers", "number")
    return ranked.select(column, F.col("number").cast("int").alias("number"))


def unseen_favourites(ratings: DataFrame, user_col: str, item_col: str, stars_col: str, k: int,
                      workspace: Workspace) -> DataFrame:
    """(user, rank, item, score): the ``k`` best items for each user among those the user has no row for.

    Repeated ratings of one item add up. Rows without a user or an item are
    ignored. Fewer than ``k`` items are given to users who know nearly all.
    """
    spark = ratings.sparkSession
    value = F.coalesce(F.col(stars_col) - F.lit(MIDDLE), F.lit(UNRATED))
    known = workspace.save(
        ratings.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), value.alias("value"))
        .dropna(subset=["user", "item"]).groupBy("user", "item").agg(F.sum("value").alias("value")), "tastes")
    users = _numbered(known, "user", workspace).withColumnRenamed("number", "user_no")
    items = _numbered(known, "item", workspace).withColumnRenamed("number", "item_no")
    tastes, n = workspace.save_counted(
        known.join(users, "user").join(items, "item").select("user_no", "item_no", F.col("value").cast("float")), "numbered")
    if not n:
        return spark.createDataFrame([], RECOMMENDATIONS)
    model = ALS(rank=RANK, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=1,
                userCol="user_no", itemCol="item_no", ratingCol="value").fit(tastes)

    top = workspace.save(best_products(model.userFactors, model.itemFactors, tastes, k), "best")
    return (top.join(users, "user_no").join(items, "item_no")
            .select("user", "rank", "item", F.col("score").cast("double").alias("score")))
