"""Jobs that build and describe baskets and count items, pairs and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.thresholds import ceil_div_column
from basketry.operators import baskets as basket_ops
from basketry.operators import counting
from basketry.operators.mining import apriori, ITEMSETS
from basketry.plans.common import (QUALIFY_MORE_THAN, SON_CHUNKS, USER_FLOOR, USER_PER, baskets_cte, interaction_rows, levelwise_sql,
                                   saved_baskets,
                                   user_support, workspace)
from basketry.plans.parsing import INTERACTION_LINES_CTE

# Length of the busiest-items ranking.
TOP_ITEMS = 20

# Reference SQL (DuckDB): user baskets of distinct items and their threshold.
USER_BASKETS_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "user", "interactions", "user_id", "business_id", USER_FLOOR, USER_PER)

BASKETS_BY_USER_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT user_id, count(*) AS n_rows, list_sort(list(business_id)) AS items,
       count(DISTINCT business_id)::INTEGER AS n_items
FROM interactions GROUP BY user_id"""

BASKETS_BY_BUSINESS_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT business_id, count(*) AS n_rows, list_sort(list(DISTINCT user_id)) AS items,
       count(DISTINCT user_id)::INTEGER AS n_items
FROM interactions GROUP BY business_id"""

QUALIFIED_BASKETS_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT user_id, count(*) AS n_rows, list_sort(list(DISTINCT business_id)) AS items,
       count(DISTINCT business_id)::INTEGER AS n_items
FROM interactions GROUP BY user_id HAVING count(*) > 5"""

BASKET_COUNT_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_baskets,
       (SELECT count(*) FROM (SELECT user_id FROM interactions GROUP BY user_id HAVING count(*) > 5)) AS n_qualified,
       count(DISTINCT business_id) AS n_items
FROM interactions"""

BASKET_SIZE_HISTOGRAM_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT n_rows, n_items, count(*) AS n_users
FROM (SELECT user_id, count(*) AS n_rows, count(DISTINCT business_id)::INTEGER AS n_items
      FROM interactions GROUP BY user_id)
GROUP BY n_rows, n_items"""

ITEM_COUNTS_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT business_id, count(*) AS occurrences, count(DISTINCT user_id) AS support
FROM interactions GROUP BY business_id"""

TOP_ITEMS_SQL = "WITH " + INTERACTION_LINES_CTE + """
SELECT row_number() OVER (ORDER BY support DESC, business_id)::INTEGER AS rank, business_id, support
FROM (SELECT business_id, count(DISTINCT user_id) AS support FROM interactions GROUP BY business_id)
QUALIFY rank <= 20"""

PAIR_COUNTS_SQL = "WITH " + USER_BASKETS_CTE + """,
frequent_pairs_input AS (
    SELECT * FROM user_pairs
    WHERE i IN (SELECT i FROM user_pairs GROUP BY i HAVING count(*) >= (SELECT s FROM user_params))
)
SELECT a.i AS item_a, b.i AS item_b, count(*) AS support
FROM frequent_pairs_input a JOIN frequent_pairs_input b ON a.b = b.b AND a.i < b.i
GROUP BY a.i, b.i"""

RESTRICTED_BASKETS_SQL = "WITH " + USER_BASKETS_CTE + """,
frequent_pairs_input AS (
    SELECT * FROM user_pairs
    WHERE i IN (SELECT i FROM user_pairs GROUP BY i HAVING count(*) >= (SELECT s FROM user_params))
),
pair_members AS (
    SELECT a.i AS item_a, b.i AS item_b
    FROM frequent_pairs_input a JOIN frequent_pairs_input b ON a.b = b.b AND a.i < b.i
    GROUP BY a.i, b.i HAVING count(*) >= (SELECT s FROM user_params)
),
members AS (SELECT item_a AS i FROM pair_members UNION SELECT item_b FROM pair_members)
SELECT b AS user_id, list_sort(list(i)) AS items, count(*)::INTEGER AS n_items
FROM user_pairs WHERE i IN (SELECT i FROM members) GROUP BY b"""

CHUNK_THRESHOLDS_SQL = "WITH " + USER_BASKETS_CTE + """,
chunk_sizes AS (
    SELECT (('0x' || left(md5(b), 8))::BIGINT % 2)::INTEGER AS chunk_id, count(DISTINCT b) AS n_baskets
    FROM user_pairs GROUP BY 1
)
SELECT chunk_id, n_baskets,
       (n_baskets * (SELECT s FROM user_params) + (SELECT n FROM user_params) - 1) // (SELECT n FROM user_params)
           AS local_support
FROM chunk_sizes"""

FREQUENT_TRIPLES_SQL = "SELECT * FROM (" + levelwise_sql(USER_BASKETS_CTE, "user_pairs", "user_params") + \
    ") WHERE size = 3"


def baskets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, n_rows, items, n_items): each user's businesses with repeats kept."""
    rows = interaction_rows(spark, data_dir)
    return basket_ops.build_baskets(rows, "user_id", "business_id", keep_repeats=True)


def baskets_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, n_rows, items, n_items): each business's distinct users."""
    rows = interaction_rows(spark, data_dir)
    return basket_ops.build_baskets(rows, "business_id", "user_id")


def qualified_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """User baskets with more than five raw rows, items deduplicated."""
    rows = interaction_rows(spark, data_dir)
    baskets = basket_ops.build_baskets(rows, "user_id", "business_id")
    return basket_ops.filter_baskets(baskets, QUALIFY_MORE_THAN)


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: interaction rows, user baskets, qualified baskets and distinct businesses."""
    return basket_ops.basket_stats(interaction_rows(spark, data_dir), "user_id", "business_id", QUALIFY_MORE_THAN)


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_rows, n_items, n_users): distribution of raw and distinct user basket sizes."""
    return basket_ops.basket_size_histogram(interaction_rows(spark, data_dir), "user_id", "business_id")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, occurrences, support) for every business."""
    return counting.item_counts(interaction_rows(spark, data_dir), "user_id", "business_id")


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, business_id, support): the 20 businesses in the most user baskets.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps
    its best 20); the ranking window then sees at most 20 rows.
    """
    counts = counting.item_counts(interaction_rows(spark, data_dir), "user_id", "business_id")
    top = counts.orderBy(F.col("support").desc(), F.col("business_id").asc()).limit(TOP_ITEMS)
    order = Window.orderBy(F.col("support").desc(), F.col("business_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "business_id", "support")


def _user_baskets(spark: SparkSession, data_dir: str, job: str):
    ws = workspace(spark, job)
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    return ws, baskets, n


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_a, item_b, support) for co-occurring pairs of frequent businesses."""
    _, baskets, n = _user_baskets(spark, data_dir, "pair-counts")
    if not n:
        return spark.createDataFrame([], "item_a string, item_b string, support bigint")
    return counting.pair_counts(baskets, "user_id", user_support(n))


def frequent_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size, support) of frequent itemsets of exactly three businesses."""
    ws, baskets, n = _user_baskets(spark, data_dir, "frequent-triples")
    if not n:
        return spark.createDataFrame([], ITEMSETS)
    found = apriori(baskets, user_support(n), ws, key_col="user_id", max_size=3)
    return found.where(F.col("size") == 3)


def restricted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, items, n_items): baskets cut down to businesses in some frequent pair."""
    _, baskets, n = _user_baskets(spark, data_dir, "restricted-baskets")
    if not n:
        return spark.createDataFrame([], "user_id string, items array<string>, n_items int")
    pairs = counting.pair_counts(baskets, "user_id", user_support(n)).where(F.col("support") >= user_support(n))
    members = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item"))
    return counting.restrict_baskets(baskets, "user_id", members)


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(chunk_id, n_baskets, local_support) of the two SON chunks of user baskets."""
    _, baskets, n = _user_baskets(spark, data_dir, "chunk-thresholds")
    chunked = basket_ops.assign_chunks(baskets, "user_id", SON_CHUNKS)
    if not n:
        return spark.createDataFrame([], "chunk_id int, n_baskets bigint, local_support bigint")
    s = user_support(n)
    sizes = chunked.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    return sizes.select("chunk_id", "n_baskets",
                        ceil_div_column(F.col("n_baskets") * F.lit(s), n).alias("local_support"))
