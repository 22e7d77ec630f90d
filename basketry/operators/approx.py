"""Approximate statistics: distinct reviewers, busiest businesses, basket-size quantiles.

These use Spark's mergeable sketches (HyperLogLog and the
Greenwald-Khanna quantile summary), which are built per partition and
merged, so their memory does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a distinct-count sketch's registers; 12 keeps the standard error below 2%.
SKETCH_PRECISION = 12
# Accuracy of the quantile summary: rank error at most 1 / accuracy of the input size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(rows: DataFrame, group_col: str, value_col: str, precision: int = SKETCH_PRECISION) -> DataFrame:
    """(group_col, approx): estimated distinct count of ``value_col`` per group, from one sketch each."""
    clean = rows.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_col, F.lit(precision)))
    return clean.groupBy(group_col).agg(estimate.cast("double").alias("approx"))


def heavy_hitters(rows: DataFrame, key_col: str, fraction: float) -> DataFrame:
    """(key_col, rows): keys holding at least ``fraction`` of all non-null rows.

    Per-key counts are combined map-side, so the shuffle carries at most one
    row per key and partition; the total comes from summing those counts.
    """
    counts = rows.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(fraction * total)).select(key_col, F.col("n").cast("double").alias("rows"))


def approx_quantiles(df: DataFrame, value_col: str, quantiles: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, value): approximate quantiles of ``value_col``; each value occurs in the input."""
    summary = df.agg(F.percentile_approx(value_col, quantiles, accuracy).alias("v"))
    return summary.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))
