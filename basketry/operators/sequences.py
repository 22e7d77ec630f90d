"""Frequent sequences: items that many keys hold one after the other.

A sequence grows by one item at a time and only while frequent. For every key
and sequence the earliest time at which the sequence can end is kept; whatever
the key has later may extend it. This is exact, and the rows of a very active
key spread over tasks like any others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.thresholds import check_min_support
from basketry.sources.storage import Workspace

SEQUENCES = "sequence array<string>, length int, support bigint"


def frequent_sequences(events: DataFrame, key_col: str, item_col: str, time_col: str, min_support: int,
                       workspace: Workspace) -> DataFrame:
    """(sequence, length, support): every sequence that at least ``min_support`` keys hold, of any length.

    A key holds a sequence when it has rows for its items at strictly
    increasing times; other rows may lie between. Rows of equal time don't
    follow each other, and repeated rows add nothing. Rows with a null are
    ignored.
    """
    check_min_support(min_support)
    rows = (events.select(F.col(key_col).alias("key"), F.col(item_col).alias("item"), F.col(time_col).alias("time"))
            .dropna().distinct())
    items = (rows.select("key", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_support).select("item"))
    rows = workspace.save(rows.join(items, "item").select("key", "item", "time").repartition("key", "item"), "events")

    held = rows.groupBy("key", F.array("item").alias("sequence")).agg(F.min("time").alias("end"))
    levels = []
    while True:
        held = workspace.save(held, f"held-{len(levels) + 1}")
        level, n = workspace.save_counted(
            held.groupBy("sequence").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support),
            f"level-{len(levels) + 1}")
        if not n:
            break
        levels.append(level)
        held = (held.join(level.select("sequence"), "sequence", "left_semi").join(rows, "key")
                .where(F.col("time") > F.col("end"))
                .groupBy("key", F.array_append("sequence", F.col("item")).alias("sequence"))
                .agg(F.min("time").alias("end")))
    if not levels:
        return events.sparkSession.createDataFrame([], SEQUENCES)
    return reduce(DataFrame.unionByName, levels).select(
        "sequence", F.size("sequence").cast("int").alias("length"), "support")
