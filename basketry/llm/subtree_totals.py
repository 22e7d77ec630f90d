"""Totals over the subtrees of a forest, by parallel tree contraction.

Every round rakes all leaves into their parents and bypasses some of the nodes
with a single child that isn't a leaf, so that wide trees and long chains both
shrink by a constant share. A bypassed node leaves its amount on the link of
its child. Once nothing is left, the rounds are replayed backwards: a bypassed
node's total is that of its child plus what was set aside.

Each round is one aggregate and two joins on unique nodes, written to shared
storage. Only the number of nodes left reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

RAKED, BYPASSED, LEFT = "raked", "bypassed", "left"


def _coin(node: Column, turn: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 1


def _contracted(live: DataFrame, values: list[str], turn: int) -> DataFrame:
    """``live`` after one round, with the ``fate`` of each node and the only child of those bypassed."""
    inner = F.col("n_children") > 0
    raked = {v: F.coalesce(F.sum(F.when(~inner, F.col(v) + F.col(f"link_{v}"))), F.lit(0)) for v in values}
    below = (live.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node"))
             .agg(F.count(F.when(inner, 1)).alias("_inner"),
                  F.min(F.when(inner, F.struct("node", *[f"link_{v}" for v in values]))).alias("child"),
                  *[amount.alias(f"_{v}") for v, amount in raked.items()]))
    single = ((F.col("_inner") == 1) & F.col("parent").isNotNull()
              & _coin(F.col("node"), turn) & ~_coin(F.col("child.node"), turn))
    fate = F.when(~inner, RAKED).when(single, BYPASSED).otherwise(LEFT)
    return (live.join(below, "node", "left")
            .select("node", "parent", F.coalesce("_inner", F.lit(0)).alias("n_children"), fate.alias("fate"),
                    F.when(single, F.col("child")).alias("child"), *[f"link_{v}" for v in values],
                    *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]))


def _relinked(after: DataFrame, values: list[str]) -> DataFrame:
    """The nodes left, the children of bypassed nodes linked to their grandparents."""
    moved = after.where(F.col("fate") == BYPASSED).select(
        F.col("child.node").alias("node"), F.col("parent").alias("_parent"),
        *[(F.col(v) + F.col(f"link_{v}")).alias(f"_{v}") for v in values])
    return (after.where(F.col("fate") == LEFT).join(moved, "node", "left")
            .select("node", F.coalesce("_parent", "parent").alias("parent"), "n_children", *values,
                    *[(F.col(f"link_{v}") + F.coalesce(f"_{v}", F.lit(0))).alias(f"link_{v}") for v in values]))


def subtree_totals(nodes: DataFrame, values: list[str], workspace: Workspace) -> DataFrame:
    """(``node``, *``values``): each node's values summed over the node and all below it.

    ``nodes`` has a unique, non-null ``node`` of any type that can be sorted,
    its ``parent`` (null for a root; otherwise a node of the table),
    ``n_children`` and the ``values`` (long, null counts as 0). Other columns
    are ignored. An empty table gives no rows.
    """
    live = nodes.select("node", "parent", "n_children", *[F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values],
                        *[F.lit(0).cast("long").alias(f"link_{v}") for v in values])
    rounds, left = [], 1
    while left:
        after, seen = workspace.save_observed(
            _contracted(live, values, len(rounds)), f"contracted-{len(rounds)}",
            F.count(F.when(F.col("fate") == LEFT, 1)).alias("left"),
            F.count(F.when(F.col("fate") == BYPASSED, 1)).alias("bypassed"))
        rounds.append((after, seen["bypassed"]))
        left, live = seen["left"], _relinked(after, values)

    known: DataFrame | None = None
    for turn in reversed(range(len(rounds))):
        after, bypassed = rounds[turn]
        parts = [after.where(F.col("fate") == RAKED).select("node", *values)]
        if known is not None:
            parts.append(known)
        if bypassed:
            below = known.select(F.col("node").alias("_child"), *[F.col(v).alias(f"_{v}") for v in values])
            parts.append(workspace.save(
                after.where(F.col("fate") == BYPASSED).join(below, F.col("child.node") == F.col("_child"))
                .select("node", *[(F.col(v) + F.col(f"child.link_{v}") + F.col(f"_{v}")).alias(v) for v in values]),
                f"expanded-{turn}"))
        known = reduce(DataFrame.unionByName, parts)
    return known
