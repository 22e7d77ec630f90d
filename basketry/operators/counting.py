"""Support counting: items, pairs, fixed-size itemsets and arbitrary itemsets.

Support is always per basket: a basket that holds an item many times counts
once. Occurrences (raw rows) are reported separately where they matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import contains_all
from basketry.operators.baskets import non_null_pairs
from basketry.sources.storage import Workspace


def item_counts(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """(item_col, occurrences, support): raw rows and distinct baskets per item.

    Distinct (item, basket) pairs are formed by a partial aggregate first, so
    a heavily repeated pair or a very common item is combined map-side.
    """
    pairs = non_null_pairs(rows, basket_col, item_col)
    per_pair = pairs.groupBy(item_col, basket_col).agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy(item_col).agg(
        F.sum("c").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("support"))


def basket_items(baskets: DataFrame, key_col: str) -> DataFrame:
    """(key_col, item): one row per distinct item of each basket."""
    return baskets.select(key_col, F.explode("items").alias("item"))


def frequent_items(baskets: DataFrame, key_col: str, min_support: int) -> DataFrame:
    """(item, support) for items held by at least ``min_support`` baskets."""
    return (basket_items(baskets, key_col).groupBy("item").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support))


def restrict_baskets(baskets: DataFrame, key_col: str, keep: DataFrame) -> DataFrame:
    """(key_col, items, n_items): baskets cut down to the items in ``keep`` (column ``item``).

    Baskets left empty are dropped. The basket is exploded, semi-joined to
    the kept items and regrouped, so a large basket is filtered across tasks.
    """
    kept = basket_items(baskets, key_col).join(keep.select("item").distinct(), "item", "left_semi")
    return (kept.groupBy(key_col).agg(F.array_sort(F.collect_list("item")).alias("items"))
            .withColumn("n_items", F.size("items").cast("int")))


def pairs_of(baskets: DataFrame, key_col: str | None = None) -> DataFrame:
    """(item_a, item_b) for every ascending pair of items inside each basket."""
    exploded = baskets.select(F.posexplode("items").alias("pos", "item_a"), "items")
    return exploded.select(
        "item_a",
        F.explode(F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1)).alias("item_b"))


def pair_counts(baskets: DataFrame, key_col: str, min_support: int) -> DataFrame:
    """(item_a, item_b, support) for co-occurring pairs of frequent items, ``item_a < item_b``.

    Baskets are first cut down to frequent items (the A-Priori principle), so
    infrequent items never enter the pair enumeration. The remaining (basket,
    item) rows are dealt out by both columns and joined with themselves on the
    basket key; a huge basket so comes from many tasks, and adaptive execution
    splits it again.
    """
    frequent = frequent_items(baskets, key_col, min_support)
    rows = (basket_items(baskets, key_col).join(frequent.select("item"), "item", "left_semi")
            .repartition(key_col, "item"))
    pairs = rows.withColumnRenamed("item", "item_a").join(rows.withColumnRenamed("item", "item_b"), key_col)
    return (pairs.where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support")))


def match_itemsets(baskets: DataFrame, key_col: str, itemsets: DataFrame) -> DataFrame:
    """(key_col, itemset): every basket paired with every given itemset it contains.

    A containment join expressed as equi-joins. Each itemset is anchored on
    its rarest item (fewest baskets), the baskets holding that item become
    candidates, and candidates are checked against the whole basket. An
    itemset with an item no basket holds matches nothing. Items compare as
    exact strings, so ``['12']`` never matches a basket of ``1`` and ``2``.
    """
    pairs = basket_items(baskets, key_col)
    targets = itemsets.select(F.array_sort("itemset").alias("itemset")).distinct()
    item_support = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("item_support"))
    members = (targets.select("itemset", F.explode("itemset").alias("item"))
               .join(item_support, "item", "left")
               .fillna(0, subset=["item_support"]))
    anchors = (members.groupBy("itemset")
               .agg(F.min_by("item", F.struct("item_support", "item")).alias("item"),
                    F.min("item_support").alias("anchor_support"))
               .where(F.col("anchor_support") > 0)
               .select("itemset", "item"))
    candidates = pairs.join(anchors, "item").select(key_col, "itemset")
    return (candidates.join(baskets.select(key_col, "items"), key_col)
            .where(contains_all(F.col("items"), F.col("itemset")))
            .select(key_col, "itemset"))


def count_support(baskets: DataFrame, key_col: str, itemsets: DataFrame) -> DataFrame:
    """(itemset, size, support) for every distinct given itemset, 0 where no basket holds it.

    Single items take their count from one aggregate. Only larger itemsets
    enter the containment join, on baskets cut down to their items, which are
    written once for the join's three uses.
    """
    targets = itemsets.select(F.array_sort("itemset").alias("itemset")).distinct()
    items = basket_items(baskets, key_col).groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    singles = (targets.where(F.size("itemset") == 1).withColumn("item", F.col("itemset")[0])
               .join(items, "item").select("itemset", "support"))
    larger = targets.where(F.size("itemset") > 1)
    held = Workspace(baskets.sparkSession, "counted-baskets").save(
        restrict_baskets(baskets, key_col, larger.select(F.explode("itemset").alias("item"))), "baskets")
    counts = match_itemsets(held, key_col, larger).groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))
    return (targets.join(singles.unionByName(counts), "itemset", "left")
            .select("itemset", F.size("itemset").cast("int").alias("size"),
                    F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support")))
