"""Comparison of two itemset results: counts, set intersection and positional matches.

Positional matching pairs the i-th itemset of one list with the i-th of the
other, so one missing or extra line shifts every later pair; the set
intersection does not depend on order. Both are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_itemsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """(itemset, size): distinct itemsets, items sorted, present on both sides."""
    a = left.select(F.array_sort("itemset").alias("itemset"))
    b = right.select(F.array_sort("itemset").alias("itemset"))
    return a.intersect(b).select("itemset", F.size("itemset").cast("int").alias("size"))


def positional_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """(position, itemset) where both sides hold the same itemset at the same position.

    Both inputs carry ``position``; pairing stops at the shorter side.
    """
    a = left.select("position", F.col("itemset").alias("_left"))
    b = right.select("position", F.col("itemset").alias("_right"))
    return (a.join(b, "position").where(F.col("_left") == F.col("_right"))
            .select(F.col("position").cast("long").alias("position"), F.col("_left").alias("itemset")))


def compare_itemsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: left_count, right_count, intersection and positional_matches.

    Inputs are ``(position, itemset)``. The four counts come from one final
    aggregate over tagged rows, so no side is ever collected.
    """
    tagged = (left.select(F.lit("l").alias("kind"))
              .unionByName(right.select(F.lit("r").alias("kind")))
              .unionByName(common_itemsets(left, right).select(F.lit("i").alias("kind")))
              .unionByName(positional_matches(left, right).select(F.lit("p").alias("kind"))))

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1)).cast("long")

    return tagged.agg(n("l").alias("left_count"), n("r").alias("right_count"),
                      n("i").alias("intersection"), n("p").alias("positional_matches"))
