"""Connected components of link tables, by repeated contraction.

In each round every node moves to its neighbour of lowest priority, links are
renamed accordingly, and links within one node vanish. Priorities change from
round to round, so that long chains shrink by a constant share too. Rounds are
written to shared storage; nothing but the number of links left reaches the
driver.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``: long); ``component`` is its smallest node.

    Repeated links, loops and either direction are allowed. An empty table
    gives no rows.
    """
    priorities = random.Random(7)
    edges, left = workspace.save_counted(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    labels, turn = None, 0
    while labels is None or left:
        mask = priorities.getrandbits(62)
        ranked = lambda column: F.col(column).bitwiseXOR(F.lit(mask))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = workspace.save(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.least(ranked("a"), ranked("b"))).alias("to"))
            .select("node", F.col("to").bitwiseXOR(F.lit(mask)).alias("to")), f"moves-{turn}")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("label"))
        else:
            step = moves.select(F.col("node").alias("label"), "to")
            labels = workspace.save(
                labels.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label")),
                f"labels-{turn}")
        moved: Column = F.col("to")
        renamed = (edges.join(moves.select(F.col("node").alias("a"), moved.alias("to_a")), "a")
                   .join(moves.select(F.col("node").alias("b"), moved.alias("to_b")), "b")
                   .where("to_a <> to_b")
                   .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        turn += 1
        edges, left = workspace.save_counted(renamed, f"links-{turn}")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return workspace.save(labels.join(smallest, "label").select("node", "component"), "components")
