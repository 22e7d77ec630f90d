"""What is ordered together, by what it earns.

Jobs on the order tables ``lineitem`` and ``part``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.revenue import earning_sets
from basketry.plans.common import workspace
from basketry.sources.tables import read_table

# A set of brands is reported when it earns at least this part of all revenue.
REVENUE_PART = 1000

# Reference SQL (DuckDB): every set of brands within every order, then the revenue of each set.
HIGH_REVENUE_BRAND_SETS_SQL = """WITH RECURSIVE earned AS (
    SELECT l_orderkey AS o, p_brand AS b, sum(revenue) AS revenue
    FROM (SELECT *, l_extendedprice * (1 - l_discount) AS revenue FROM lineitem) JOIN part ON p_partkey = l_partkey
    WHERE p_brand IS NOT NULL AND revenue >= 0 AND isfinite(revenue) GROUP BY ALL
),
held(o, itemset, revenue) AS (
    SELECT o, [b], revenue FROM earned
    UNION ALL
    SELECT h.o, list_append(h.itemset, e.b), h.revenue + e.revenue FROM held h JOIN earned e ON e.o = h.o AND e.b > h.itemset[-1]
)
SELECT itemset, len(itemset)::INTEGER AS size, count(*) AS support, sum(revenue) AS revenue
FROM held GROUP BY itemset
HAVING sum(revenue) >= (SELECT sum(revenue) FROM earned) / 1000 AND (SELECT sum(revenue) FROM earned) > 0"""


def high_revenue_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of brands that earn most when ordered together, which mining by frequency overlooks."""
    brands = read_table(spark, data_dir, "part").where(F.col("p_brand").isNotNull())
    rows = read_table(spark, data_dir, "lineitem").join(brands, F.col("l_partkey") == F.col("p_partkey")).select(
        "l_orderkey", "p_brand", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    return earning_sets(rows, "l_orderkey", "p_brand", "revenue", REVENUE_PART, workspace(spark, "brand-sets"))
