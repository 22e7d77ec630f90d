"""Frequent itemsets estimated on a random sample of baskets, then verified on all baskets.

Mining a Bernoulli sample at a lowered threshold finds likely frequent
itemsets cheaply; their exact support over the whole data is then counted
with the containment join, and only truly frequent itemsets are kept.
Itemsets frequent overall but missed by the sample can be absent: sampling
is the point of this job, and its output reports both supports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.counting import count_support
from basketry.operators.mining import apriori
from basketry.sources.storage import Workspace


def sampled_frequent_itemsets(baskets: DataFrame, key_col: str, min_support: int, n_baskets: int,
                              workspace: Workspace, fraction: float = 0.5, slack: float = 0.8,
                              seed: int = 7) -> DataFrame:
    """(itemset, size, support, sample_support) for sample candidates frequent in all baskets."""
    sample, n_sample = workspace.save_counted(baskets.sample(fraction=fraction, seed=seed), "sample")
    if not n_sample:
        return count_support(baskets, key_col, sample.select(F.array().cast("array<string>").alias("itemset"))) \
            .withColumn("sample_support", F.lit(0).cast("long")).where(F.lit(False))
    lowered = max(1, int(slack * min_support * n_sample / max(n_baskets, 1)))
    candidates = apriori(sample, lowered, workspace.child("sample-mining"), key_col=key_col)
    verified = count_support(baskets, key_col, candidates.select("itemset"))
    return (verified.where(F.col("support") >= min_support)
            .join(candidates.select("itemset", F.col("support").alias("sample_support")), "itemset")
            .select("itemset", "size", "support", "sample_support"))
