"""Groups of nodes joined by chains of links.

Alternates two steps on the table of links: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones and itself. Chains
fold up until each node is linked to the smallest of its group alone. Both
steps are an aggregate and a join, so the neighbours of a hub are never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace


def _pass_smallest(links: DataFrame) -> DataFrame:
    """(``node``, ``near``): each ``near`` linked to the smallest node that its ``node`` knows, itself included."""
    smallest = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (links.join(smallest, "node").select(F.col("near").alias("node"), F.col("least").alias("near"), "node", "near")
            .toDF("node", "near", "from", "to"))


def linked_groups(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, group_id, group_size) for every node of ``links`` (``a``, ``b``: any type that can be sorted).

    ``group_id`` is the smallest node of the group. Direction, repeated links
    and links of a node to itself don't matter; links with a null are ignored.
    An empty table gives no rows.
    """
    sum_of_hashes = F.sum(F.pmod(F.xxhash64("node", "near"), F.lit(2 ** 31)))
    named = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = named.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        outward = (_pass_smallest(both).where(F.col("to") > F.col("from")).select("node", "near").distinct())
        inward = _pass_smallest(outward)
        folded = (inward.select("node", "near")
                  .unionByName(inward.select(F.col("from").alias("node"), "near"))
                  .where(F.col("node") > F.col("near")).distinct())
        edges, seen = workspace.save_observed(folded, f"links-{turn}", F.count(F.lit(1)).alias("n"),
                                              sum_of_hashes.alias("hashes"))
        if seen == before:
            break
        before = seen
    rooted = edges.select("node", F.col("near").alias("group_id"))
    roots = rooted.select(F.col("group_id").alias("node"), "group_id").distinct()
    alone = (named.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
             .join(rooted.unionByName(roots).select("node"), "node", "left_anti")
             .withColumn("group_id", F.col("node")))
    groups = rooted.unionByName(roots).unionByName(alone)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("node", "group_id", "group_size")
