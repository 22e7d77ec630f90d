"""How often two items would meet in baskets by chance.

By chance means: among all ways to fill the baskets that keep the size of every
basket and the number of baskets of every item, one is picked blindly. Popular
items then meet often without having anything to do with each other.

How likely an item is to be in a basket depends only on how many baskets hold
the item and how many items the basket holds. So no baskets are shuffled:
basket sizes and item counts are put into classes, and the likelihoods are
solved for once per pair of classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.counting import basket_items, pair_counts
from basketry.sources.storage import Workspace

# Counts up to EXACT have a class each; above, a class spans STEP of its counts. This makes 1,200 classes of counts up to 10^12.
EXACT, STEP = 50, 0.02
# A pair is beyond chance when its support exceeds the expected one by more than this many standard deviations.
DEVIATIONS = 3
PAIRS = "item_a string, item_b string, support bigint, expected double, spread double, beyond_chance boolean"
_TINY = 1e-12


def _count_class(count: Column) -> Column:
    above = F.floor(F.log(count / F.lit(EXACT)) / F.lit(STEP)) + F.lit(EXACT + 1)
    return F.when(count <= EXACT, count).otherwise(above).cast("int")


def _classes(counted: DataFrame) -> pd.DataFrame:
    """(class, members, count): how many rows fall into each class, and their mean count."""
    return (counted.groupBy("class").agg(F.count(F.lit(1)).alias("members"), F.avg("count").alias("count"))
            .orderBy("class").toPandas())


def likelihoods(sizes: np.ndarray, n_sizes: np.ndarray, counts: np.ndarray, n_counts: np.ndarray) -> np.ndarray:
    """How likely a basket of each size holds an item of each count.

    The log odds are a number of the size plus a number of the count. Newton
    steps set them so that baskets and items keep their totals on average.
    """
    total = (sizes * n_sizes).sum()
    by_size, by_count = np.log(sizes / np.sqrt(total)), np.log(counts / np.sqrt(total))
    held = lambda: 1 / (1 + np.exp(-(by_size[:, None] + by_count)))
    for _ in range(2000):
        p = held()
        by_size += np.clip((sizes - p @ n_counts) / np.maximum((p * (1 - p)) @ n_counts, _TINY), -1, 1)
        p = held()
        missing = counts - n_sizes @ p
        if (np.abs(missing) <= 1e-6 * counts).all():
            break
        by_count += np.clip(missing / np.maximum(n_sizes @ (p * (1 - p)), _TINY), -1, 1)
    return p


def chance_support(p: np.ndarray, n_sizes: np.ndarray, n_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mean, standard deviation) of the baskets that two items share, for every two classes of items.

    A basket of fixed size that holds one item has less room for the other,
    which lowers the mean. The deviation adds up the baskets' own variances
    and what comes from either item falling into larger or smaller baskets.
    """
    varied = p * (1 - p)
    room = np.maximum(varied @ n_counts, _TINY)
    weighted = n_sizes[:, None] * varied
    mean = p.T @ (n_sizes[:, None] * p) - varied.T @ (weighted / room[:, None])
    sizes_met = (p ** 2).T @ weighted - (p.T @ weighted) ** 2 / np.maximum(weighted.sum(axis=0), _TINY)
    variance = varied.T @ weighted + sizes_met + sizes_met.T
    return np.maximum(mean, 0), np.sqrt(np.maximum(variance, 0))


def pairs_beyond_chance(baskets: DataFrame, key_col: str, min_support: int, workspace: Workspace) -> DataFrame:
    """Pairs of items held by at least ``min_support`` baskets, with the support that chance would give them.

    Returns (item_a, item_b, support, expected, spread, beyond_chance), with
    ``item_a < item_b``. Support is exact; the other two are estimates, within
    a few percent of what shuffling the baskets many times gives.
    """
    spark = baskets.sparkSession
    items = workspace.save(
        basket_items(baskets, key_col).groupBy("item").agg(F.count(F.lit(1)).alias("count"))
        .withColumn("class", _count_class(F.col("count"))), "item-counts")
    of_baskets = _classes(baskets.where(F.size("items") > 0).select(F.size("items").alias("count"))
                          .withColumn("class", _count_class(F.col("count"))))
    of_items = _classes(items)
    if of_items.empty:
        return spark.createDataFrame([], PAIRS)
    n_sizes, n_counts = (found["members"].to_numpy(float) for found in (of_baskets, of_items))
    p = likelihoods(of_baskets["count"].to_numpy(float), n_sizes, of_items["count"].to_numpy(float), n_counts)
    mean, deviation = chance_support(p, n_sizes, n_counts)
    names = of_items["class"].to_numpy()
    by_class = spark.createDataFrame(pd.DataFrame({
        "class_a": np.repeat(names, len(names)), "class_b": np.tile(names, len(names)),
        "expected": mean.ravel(), "spread": deviation.ravel()}))

    pairs = pair_counts(baskets, key_col, min_support).where(F.col("support") >= min_support)
    for side in "ab":
        pairs = pairs.join(items.select(F.col("item").alias(f"item_{side}"), F.col("class").alias(f"class_{side}")),
                           f"item_{side}")
    beyond = F.col("support") - F.col("expected") > DEVIATIONS * F.col("spread")
    return pairs.join(by_class, ["class_a", "class_b"]).select(
        "item_a", "item_b", "support", "expected", "spread", beyond.alias("beyond_chance"))
