"""Sets of items that earn much together.

The revenue of a set is no guide to that of larger sets: a set may earn more
than each of its subsets, as more of every order's rows count. What can only
fall as a set grows is its prospect: the revenue of its own rows plus that of
all later items in the same orders. So sets grow by one larger item at a time,
and only while their prospect is high enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

EARNING_SETS = "itemset array<string>, size int, support bigint, revenue double"
# Prospects are sums of the same numbers in another order; this part of them is left for rounding.
ROUNDING = 1e-9


def _merged_orders(earned: DataFrame) -> DataFrame:
    """(n_orders, rest): orders with equal item sets as one row, with the revenue of each item summed.

    ``rest`` is an array of (item, revenue) in item order.
    """
    orders = (earned.groupBy("order", "item").agg(F.sum("revenue").alias("revenue"))
              .groupBy("order").agg(F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("rest")))
    items = F.col("rest.item").alias("items")
    return (orders.select(items, F.explode("rest").alias("row"))
            .groupBy("items", "row.item").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("row.revenue").alias("revenue"))
            .groupBy("items").agg(F.first("n_orders").alias("n_orders"),
                                  F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("rest"))
            .select("n_orders", "rest"))


def earning_sets(rows: DataFrame, order_col: str, item_col: str, revenue_col: str, part: int,
                 workspace: Workspace) -> DataFrame:
    """(itemset, size, support, revenue): sets whose revenue is at least a ``part``-th of all revenue.

    The revenue of a set is that of its items' rows in the orders that hold all
    of them; ``support`` counts these orders. Repeated rows all count. Rows
    with a null, or with a revenue that is negative or not finite, are ignored.
    Without revenue there are no sets.

    Orders with the same items are merged first, so the work follows the
    number of different item sets rather than that of orders.
    """
    spark = rows.sparkSession
    revenue = F.col(revenue_col).cast("double")
    earned = (rows.select(F.col(order_col).alias("order"), F.col(item_col).alias("item"), revenue.alias("revenue"))
              .dropna().where((F.col("revenue") >= 0) & (F.col("revenue") < float("inf"))))
    worth = F.aggregate("rest", F.lit(0.0), lambda total, row: total + row["revenue"])
    merged, sums = workspace.save_observed(_merged_orders(earned), "orders", F.sum(worth).alias("total"))
    if not sums["total"]:
        return spark.createDataFrame([], EARNING_SETS)
    least = sums["total"] / part

    level = merged.select(F.array().cast("array<string>").alias("itemset"), F.lit(0.0).alias("revenue"), "n_orders", "rest")
    found, size = None, 0
    while True:
        size += 1
        grown = level.select("itemset", "revenue", "n_orders", "rest", F.posexplode("rest").alias("place", "row")).select(
            F.array_append("itemset", F.col("row.item")).alias("itemset"),
            (F.col("revenue") + F.col("row.revenue")).alias("revenue"), "n_orders",
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"))
        sets, n_sets = workspace.save_counted(
            grown.groupBy("itemset").agg(F.sum("n_orders").alias("support"), F.sum("revenue").alias("revenue"),
                                         F.sum(F.col("revenue") + worth).alias("prospect"))
            .where(F.col("prospect") >= least * (1 - ROUNDING)), f"sets-{size}")
        if not n_sets:
            break
        earning = sets.where(F.col("revenue") >= least).select(
            "itemset", F.lit(size).alias("size"), "support", "revenue")
        found = earning if found is None else found.unionByName(earning)
        level = workspace.save(grown.where(F.size("rest") > 0).join(sets.select("itemset"), "itemset", "left_semi"),
                               f"level-{size}")
    return found if found is not None else spark.createDataFrame([], EARNING_SETS)
