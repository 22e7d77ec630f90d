"""Similar items by the members they share, and groups of members with similar item sets.

Similarity is the share of common members among those that either side has
(Jaccard). Both operators work from distinct (member, item) rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.baskets import non_null_pairs
from basketry.operators.components import linked_groups
from basketry.sources.storage import Workspace


def most_similar(rows: DataFrame, item_col: str, member_col: str, k: int, workspace: Workspace) -> DataFrame:
    """(item, rank, similar, n_common, similarity): the ``k`` items that share most members with each item.

    Only items with a common member are compared. Equal similarities rank by
    item. Rows are dealt out by member and item before they meet on the member,
    so one very active member comes from many tasks and its pairs are split
    again; each task keeps only ``k`` partners an item before these are
    shuffled.
    """
    held = non_null_pairs(rows, member_col, item_col).select(
        F.col(member_col).alias("member"), F.col(item_col).alias("item")).distinct()
    sizes = held.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    held = workspace.save(held.join(sizes, "item").repartition("member", "item"), "members")
    left, right = (held.select("member", F.col("item").alias(f"item_{side}"), F.col("size").alias(f"size_{side}"))
                   for side in "ab")
    pairs = (left.join(right, "member").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("n_common")))
    scored = workspace.save(pairs.select(
        "item_a", "item_b", "n_common",
        (F.col("n_common") / (F.col("size_a") + F.col("size_b") - F.col("n_common"))).alias("similarity")), "pairs")
    both = scored.select(F.col("item_a").alias("item"), F.col("item_b").alias("similar"), "n_common", "similarity") \
        .unionByName(scored.select(F.col("item_b").alias("item"), F.col("item_a").alias("similar"), "n_common", "similarity"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", "similar", "n_common", "similarity"))


def similar_members(rows: DataFrame, member_col: str, item_col: str, min_common: int, min_share: Fraction,
                    workspace: Workspace) -> DataFrame:
    """(member, group_id, group_size): members joined by links between similar item sets.

    Two members are linked when they share ``min_common`` items and these are
    at least ``min_share`` of all items that either has. ``group_id`` is the
    smallest member that a chain of links reaches. Members without a link have
    no row.

    Equal item sets are compared once, however many members have them. Of the
    others, only those meet that share one of their rarest items: two sets that
    overlap enough must do so even among the few items left when the required
    overlap is taken off the commonest end (prefix filtering). So a very popular
    item brings almost no candidates.
    """
    share = F.lit(min_share.numerator), F.lit(min_share.denominator)
    held = non_null_pairs(rows, member_col, item_col).select(
        F.col(member_col).alias("member"), F.col(item_col).alias("item")).distinct()
    rarity = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "item")))
    baskets = workspace.save(held.join(rarity, "item").groupBy("member").agg(ranked.alias("ranked"))
                             .where(F.size("ranked") >= min_common)
                             .select("member", F.col("ranked.item").alias("items")), "item-sets")
    sets = workspace.save(baskets.groupBy("items").agg(F.min("member").alias("owner"))
                          .withColumn("size", F.size("items")), "distinct-sets")

    needed = F.greatest(F.lit(min_common), F.ceil(F.col("size") * share[0] / share[1]).cast("int"))
    prefixes = sets.select("owner", "size", F.posexplode(F.slice("items", F.lit(1), F.col("size") - needed + 1))
                           .alias("place", "item"))
    left, right = (prefixes.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("owner", "size", "place")])
                   for side in "ab")
    possible = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    union = F.col("size_a") + F.col("size_b")
    enough = lambda common: (common >= min_common) & (common * share[1] >= (union - common) * share[0])
    candidates = (left.join(right, "item").where((F.col("owner_a") < F.col("owner_b")) & enough(possible))
                  .select("owner_a", "owner_b").distinct())
    items = {side: sets.select(F.col("owner").alias(f"owner_{side}"), F.col("items").alias(f"items_{side}"),
                               F.col("size").alias(f"size_{side}")) for side in "ab"}
    links = (candidates.join(items["a"], "owner_a").join(items["b"], "owner_b")
             .where(enough(F.size(F.array_intersect("items_a", "items_b"))))
             .select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b")))
    copies = (baskets.join(sets, "items").where(F.col("member") != F.col("owner"))
              .select(F.col("owner").alias("a"), F.col("member").alias("b")))
    return linked_groups(links.unionByName(copies), workspace).withColumnRenamed("node", "member")
