"""Frequent itemsets and rules compared over time: after a delivery, or in a later period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.counting import match_itemsets
from basketry.sources.storage import Workspace


def changed_baskets(before: DataFrame, after: DataFrame, key_col: str) -> DataFrame:
    """(change, items): baskets that differ, with their old items (``change.sign`` -1) and their new ones (+1)."""
    old, new = (side.select(key_col, F.col("items").alias(name)) for side, name in ((before, "old"), (after, "new")))
    differ = old.join(new, key_col, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.array(*[F.struct(F.struct(F.lit(sign).alias("sign"), F.col(key_col).alias("key")).alias("change"),
                               F.col(name).alias("items")) for sign, name in ((-1, "old"), (1, "new"))])
    return differ.select(F.inline(sides)).where(F.col("items").isNotNull())


def compare_supports(known: DataFrame, mined: DataFrame, before: DataFrame, after: DataFrame, key_col: str,
                     workspace: Workspace) -> DataFrame:
    """(itemset, size, support_before, support_after, change) of all itemsets frequent before or after.

    ``known`` and ``mined`` are the frequent itemsets of the baskets ``before``
    and ``after``. ``change`` is ``new``, ``lost`` or ``kept``. An itemset that
    is frequent on one side only gets its other support from the baskets that
    changed; all others hold it as often as before.
    """
    both = workspace.save(
        known.select("itemset", F.col("support").alias("old"))
        .join(mined.select("itemset", F.col("support").alias("new")), "itemset", "full_outer"), "both")
    one_sided = both.where(F.col("old").isNull() | F.col("new").isNull())
    changed = workspace.save(changed_baskets(before, after, key_col), "changed-baskets")
    gains = (match_itemsets(changed, "change", one_sided).groupBy("itemset")
             .agg(F.sum("change.sign").alias("gain")))
    gain = F.coalesce("gain", F.lit(0))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "lost").otherwise("kept")
    return both.join(gains, "itemset", "left").select(
        "itemset", F.size("itemset").alias("size"), F.coalesce("old", F.col("new") - gain).alias("support_before"),
        F.coalesce("new", F.col("old") + gain).alias("support_after"), change.alias("change"))


def rule_hits(baskets: DataFrame, key_col: str, rules: DataFrame, later: DataFrame, item_col: str) -> DataFrame:
    """``rules`` with ``n_hits``: baskets that a rule applies to and whose key has the consequent in ``later``.

    A rule applies to baskets that hold its antecedent but not its consequent.
    Only keys that return in ``later``, with something new, are looked at.
    """
    held = baskets.select(key_col, F.explode("items").alias(item_col))
    fresh = later.select(key_col, item_col).distinct().join(held, [key_col, item_col], "left_anti")
    fresh = fresh.join(rules.select(F.col("consequent").alias(item_col)).distinct(), item_col, "left_semi")
    returning = baskets.join(fresh.select(key_col).distinct(), key_col, "left_semi")
    applies = match_itemsets(returning, key_col, rules.select(F.col("antecedent").alias("itemset")))
    hits = (applies.withColumnRenamed("itemset", "antecedent")
            .join(rules.select("antecedent", F.col("consequent").alias(item_col)), "antecedent")
            .join(fresh, [key_col, item_col])
            .groupBy("antecedent", F.col(item_col).alias("consequent")).agg(F.count(F.lit(1)).alias("n_hits")))
    return rules.join(hits, ["antecedent", "consequent"], "left").fillna(0, ["n_hits"])
