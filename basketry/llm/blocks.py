"""Comparing all members of a group with one another without listing pairs.

A group is dealt into blocks of bounded size, and every pair of its blocks is
compared in a task of its own, so a group of any size spreads over the
cluster. What leaves a task is one row per member: its number of links and one
link that keeps linked members together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256


def dealt(members: DataFrame, group_size: Column, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Repeat each member for every pair of blocks with its own: adds ``block``, ``left`` and ``right``."""
    n_blocks = F.ceil(group_size / block_rows)
    block = F.pmod(F.xxhash64(member), n_blocks)
    return (members.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("other"))


def compared(blocks: np.ndarray) -> np.ndarray:
    """Which pairs of rows this pair of blocks compares: within one block all, else only across."""
    if blocks.min() == blocks.max():
        return ~np.eye(len(blocks), dtype=bool)
    return blocks[:, None] != blocks[None, :]


def anchors(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row the smallest id that its links reach within these rows."""
    labels = ids.copy()
    a, b = np.nonzero(linked)
    while len(a):
        smaller = labels.copy()
        np.minimum.at(smaller, a, labels[b])
        if (smaller == labels).all():
            break
        labels = smaller
    return labels
