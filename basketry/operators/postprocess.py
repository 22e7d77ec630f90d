"""Results derived from frequent itemsets: maximal and closed itemsets, rules, recommendations.

Frequent itemsets are closed under subsets, so every test against larger
itemsets only needs the next size up: an itemset is non-maximal exactly
when a frequent itemset one item larger contains it, and non-closed exactly
when such an itemset has the same support. Those supersets are found by
enumerating, for each itemset, its subsets with one item removed; no pair of
itemsets is ever compared blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import drop_one_subsets
from basketry.operators.counting import basket_items, match_itemsets


def _one_smaller(frequent: DataFrame) -> DataFrame:
    """(itemset, support): every one-item-smaller subset with its superset's support."""
    return (frequent.where(F.col("size") >= 2)
            .select(F.explode(drop_one_subsets(F.col("itemset"))).alias("itemset"), "support"))


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets that no larger frequent itemset contains."""
    covered = _one_smaller(frequent).select("itemset").distinct()
    return frequent.join(covered, "itemset", "left_anti").select("itemset", "size", "support")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets whose every frequent superset has a lower support."""
    same_support = _one_smaller(frequent).distinct()
    return frequent.join(same_support, ["itemset", "support"], "left_anti").select("itemset", "size", "support")


def association_rules(frequent: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) for one-item consequents.

    For each frequent Z of size >= 2 and y in Z, X = Z without y; the
    rule X -> y has confidence support(Z) / support(X) and lift
    confidence * N / support({y}). X and {y} are frequent, so both
    supports come from equi-joins with the frequent table.
    """
    split = (frequent.where(F.col("size") >= 2)
             .select("support", F.explode(F.transform(
                 F.col("itemset"),
                 lambda y, i: F.struct(y.alias("consequent"),
                                       F.filter(F.col("itemset"), lambda _, j: j != i).alias("antecedent"))
             )).alias("r"))
             .select(F.col("r.antecedent").alias("antecedent"), F.col("r.consequent").alias("consequent"), "support"))
    antecedent_support = frequent.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_sx"))
    item_support = frequent.where(F.col("size") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("support").alias("_sy"))
    rules = (split.join(antecedent_support, "antecedent").join(item_support, "consequent")
             .withColumn("confidence", F.col("support") / F.col("_sx")))
    return (rules.where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", F.col("support").cast("long").alias("support"),
                    F.col("confidence").cast("double").alias("confidence"),
                    (F.col("confidence") * F.lit(float(n_baskets)) / F.col("_sy")).cast("double").alias("lift")))


def rule_recommendations(baskets: DataFrame, key_col: str, rules: DataFrame, item_col: str = "item") -> DataFrame:
    """(key_col, item_col, confidence): consequents of rules whose antecedent the basket holds.

    A rule applies when the basket holds every antecedent item and not the
    consequent; the best confidence among applying rules is kept.
    """
    antecedents = rules.select(F.col("antecedent").alias("itemset")).distinct()
    holders = match_itemsets(baskets, key_col, antecedents)
    suggested = (holders.join(rules.withColumnRenamed("antecedent", "itemset"), "itemset")
                 .select(key_col, F.col("consequent").alias("item"), "confidence"))
    owned = basket_items(baskets, key_col)
    return (suggested.join(owned, [key_col, "item"], "left_anti")
            .groupBy(key_col, "item").agg(F.max("confidence").alias("confidence"))
            .select(key_col, F.col("item").alias(item_col), "confidence"))
