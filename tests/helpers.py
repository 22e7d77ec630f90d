"""Small-input builders and brute-force references used by the tests."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.baskets import build_baskets


def interaction_frame(spark: SparkSession, spec: str) -> DataFrame:
    """Rows from ``"u1: a b; u2: a"`` (each item one (user_id, business_id) row, repeats kept)."""
    rows = []
    for part in spec.split(";"):
        part = part.strip()
        if not part:
            continue
        user, items = part.split(":")
        rows.extend((user.strip(), item) for item in items.split())
    return spark.createDataFrame(rows, "user_id string, business_id string")


def baskets_of(spark: SparkSession, spec: str, basket_col: str = "user_id", item_col: str = "business_id") -> DataFrame:
    return build_baskets(interaction_frame(spark, spec), basket_col, item_col)


def brute_force_frequent(baskets: list[set[str]], min_support: int) -> dict[tuple[str, ...], int]:
    """Every itemset of every size held by at least ``min_support`` baskets, by enumeration."""
    counts: Counter = Counter()
    for basket in baskets:
        items = sorted(basket)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return {itemset: n for itemset, n in counts.items() if n >= min_support}


def as_support_map(df: DataFrame) -> dict[tuple[str, ...], int]:
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}
