"""Report order and distributed ranking.

Itemsets are ordered by size, then element by element in binary string
order. Ranks are computed without a window over the whole input: the data is
range-partitioned and sorted, each row gets Spark's monotonically increasing
id (partition index and position), the sorted rows are written once so the
ids stay fixed, and per-partition row counts (one row per partition, a
bounded table) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

_POSITION_BITS = 33


def report_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.size("itemset"), F.col("itemset"))


def with_rank(df: DataFrame, order: list[Column | str], workspace: Workspace, name: str = "ranked",
              rank_col: str = "rank") -> DataFrame:
    """``df`` plus ``rank_col``: 1-based, distinct and consecutive positions in ``order``.

    ``order`` must be a total order of the rows for ranks to be reproducible.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    saved = workspace.save(sorted_rows, name)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = sorted(
        (row["_part"], row["n"])
        for row in saved.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p, n in counts:
        offsets.extend([F.lit(p), F.lit(running)])
        running += n
    if not offsets:
        return saved.drop("_mid").withColumn(rank_col, F.lit(None).cast("long"))
    position = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    rank = F.element_at(F.create_map(*offsets), part) + position + 1
    return saved.withColumn(rank_col, rank.cast("long")).drop("_mid")


def positions_within(df: DataFrame, partition_col: str, order_col: str, workspace: Workspace,
                     name: str = "positions", position_col: str = "position") -> DataFrame:
    """``df`` plus 1-based consecutive positions by ``order_col`` within each ``partition_col`` value."""
    ranked = with_rank(df, [partition_col, order_col], workspace, name, "_rank")
    starts = ranked.groupBy(partition_col).agg(F.min("_rank").alias("_start"))
    return (ranked.join(starts, partition_col)
            .withColumn(position_col, (F.col("_rank") - F.col("_start") + 1).cast("long"))
            .drop("_rank", "_start"))
