"""Analyses built on the miners: grouped mining, derived itemsets, rules and approximate statistics.

Grouped jobs (per state, per year) mine every group in the same level-wise
passes: the group joins the aggregation key and each basket carries its
group's threshold, so a thousand groups cost no more jobs than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import approx, counting, postprocess
from basketry.operators.baskets import build_baskets
from basketry.operators.mining import ITEMSETS, frequent_levels
from basketry.operators.sampling import sampled_frequent_itemsets as sample_and_verify
from basketry.plans.common import (USER_FLOOR, USER_PER, baskets_cte, grouped_levelwise_sql, interaction_rows,
                                   levelwise_cte, levelwise_sql, mine, review_pairs, saved_baskets, user_support, workspace)
from basketry.plans.mining_jobs import USER_CTE
from basketry.functions.thresholds import ceil_div_column
from basketry.functions.times import utc_date
from basketry.sources.tables import read_table

# Quantiles of raw user basket sizes.
SIZE_QUANTILES = [0.5, 0.9, 0.99]
# Share of all review rows that makes a business a heavy hitter.
HEAVY_SHARE = 0.01
# Support thresholds of the sweep: s * 2^j for j in 0..4.
SWEEP_STEPS = 5
# Smallest confidence of a reported rule.
MIN_CONFIDENCE = 0.5

# Reference SQL (DuckDB): per-state mining; a business belongs to each exact state its records name.
FREQUENT_ITEMSETS_PER_STATE_SQL = grouped_levelwise_sql("""membership AS (
    SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL
),
state_pairs AS (
    SELECT DISTINCT m.state AS g, r.user_id AS b, r.business_id AS i
    FROM reviews r JOIN membership m ON r.business_id = m.business_id WHERE r.user_id IS NOT NULL
),
state_input AS (
    SELECT p.*, t.s FROM state_pairs p JOIN (
        SELECT g, greatest(4, CAST(ceil(count(DISTINCT b) / 1000.0) AS BIGINT)) AS s FROM state_pairs GROUP BY g
    ) t USING (g)
)""", "state_input", "state")

# Reference SQL: pairs per UTC calendar year of the review date.
YEARLY_FREQUENT_PAIRS_SQL = """SELECT year, itemset[1] AS item_a, itemset[2] AS item_b, support FROM (
""" + grouped_levelwise_sql("""year_pairs AS (
    SELECT DISTINCT year(timezone('UTC', date))::INTEGER AS g, user_id AS b, business_id AS i FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
),
year_input AS (
    SELECT p.*, t.s FROM year_pairs p JOIN (
        SELECT g, greatest(4, CAST(ceil(count(DISTINCT b) / 1000.0) AS BIGINT)) AS s FROM year_pairs GROUP BY g
    ) t USING (g)
)""", "year_input", "year", max_size=2) + ") WHERE size = 2"

# Reference SQL: category names of each business as baskets.
FREQUENT_CATEGORY_SETS_SQL = levelwise_sql("""category_rows AS (
    SELECT business_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS name FROM businesses
          WHERE business_id IS NOT NULL AND categories IS NOT NULL)
),
category_input AS (SELECT * FROM category_rows WHERE category <> ''),
""" + baskets_cte("category", "category_input", "business_id", "category", USER_FLOOR, USER_PER),
    "category_pairs", "category_params")

# Reference SQL: baskets of four- and five-star reviews.
POSITIVE_REVIEW_ITEMSETS_SQL = levelwise_sql("""positive_rows AS (
    SELECT user_id, business_id FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars >= 4
),
""" + baskets_cte("user", "positive_rows", "user_id", "business_id", USER_FLOOR, USER_PER),
    "user_pairs", "user_params")

# Reference SQL: frequent user-basket itemsets with supports, and the basket count and threshold.
USER_FREQUENT_CTE = USER_CTE + ",\n" + levelwise_cte("mined", "user_pairs", "user_params") + """,
frequent AS (SELECT itemset, k, count(*) AS support FROM mined GROUP BY itemset, k)"""

SUPPORT_THRESHOLD_SWEEP_SQL = "WITH RECURSIVE " + USER_FREQUENT_CTE + """
SELECT min_support, k::INTEGER AS size, count(*) AS n_itemsets
FROM (SELECT k, support, unnest([1, 2, 4, 8, 16]) * (SELECT s FROM user_params) AS min_support FROM frequent)
WHERE support >= min_support GROUP BY min_support, k"""

MAXIMAL_ITEMSETS_SQL = "WITH RECURSIVE " + USER_FREQUENT_CTE + """
SELECT itemset, k::INTEGER AS size, support FROM frequent f
WHERE NOT EXISTS (SELECT 1 FROM frequent g WHERE g.k = f.k + 1 AND list_has_all(g.itemset, f.itemset))"""

CLOSED_ITEMSETS_SQL = "WITH RECURSIVE " + USER_FREQUENT_CTE + """
SELECT itemset, k::INTEGER AS size, support FROM frequent f
WHERE NOT EXISTS (SELECT 1 FROM frequent g WHERE g.k = f.k + 1 AND g.support = f.support
                                            AND list_has_all(g.itemset, f.itemset))"""

RULES_CTE = USER_FREQUENT_CTE + """,
splits AS (
    SELECT support, y AS consequent, list_filter(itemset, lambda x: x <> y) AS antecedent
    FROM (SELECT itemset, support, unnest(itemset) AS y FROM frequent WHERE k >= 2)
),
rules AS (
    SELECT s.antecedent, s.consequent, s.support, s.support::DOUBLE / a.support AS confidence,
           s.support::DOUBLE / a.support * (SELECT n FROM user_params) / c.support AS lift
    FROM splits s JOIN frequent a ON a.itemset = s.antecedent
                  JOIN frequent c ON c.k = 1 AND c.itemset[1] = s.consequent
    WHERE s.support::DOUBLE / a.support >= 0.5
)"""

ASSOCIATION_RULES_SQL = "WITH RECURSIVE " + RULES_CTE + """
SELECT antecedent, consequent, support, confidence, lift FROM rules"""

RULE_RECOMMENDATIONS_SQL = "WITH RECURSIVE " + RULES_CTE + """,
user_lists AS (SELECT b, list(i) AS items FROM user_pairs GROUP BY b)
SELECT u.b AS user_id, r.consequent AS business_id, max(r.confidence) AS confidence
FROM user_lists u JOIN rules r ON list_has_all(u.items, r.antecedent) AND NOT list_contains(u.items, r.consequent)
GROUP BY u.b, r.consequent"""

ITEMSETS_WITH_TOP_ITEM_SQL = "WITH RECURSIVE " + USER_FREQUENT_CTE + """,
top_item AS (SELECT i FROM user_pairs GROUP BY i ORDER BY count(*) DESC, i LIMIT 1)
SELECT itemset, k::INTEGER AS size, support FROM frequent WHERE list_contains(itemset, (SELECT i FROM top_item))"""



def _grouped_mining(baskets: DataFrame, group_col: str, key_col: str, ws, max_size: int | None = None) -> DataFrame:
    """Frequent itemsets per group, with threshold max(4, ceil(N_group / 1000))."""
    per_group = baskets.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    threshold = F.greatest(F.lit(USER_FLOOR).cast("long"), ceil_div_column(F.col("_n"), USER_PER))
    with_threshold = baskets.join(per_group.select(group_col, threshold.alias("_threshold")), group_col)
    return frequent_levels(with_threshold, ws, key_col=key_col, threshold_col="_threshold",
                           group_cols=[group_col], max_size=max_size)


def frequent_itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, itemset, size, support): frequent business itemsets of each state's user baskets.

    A business belongs to every exact state spelling its records carry.
    """
    ws = workspace(spark, "per-state")
    membership = (read_table(spark, data_dir, "businesses", ["business_id", "state"])
                  .where(F.col("state").isNotNull()).distinct())
    rows = review_pairs(spark, data_dir).join(membership, "business_id")
    baskets = ws.save(
        rows.groupBy("state", "user_id").agg(F.array_sort(F.collect_set("business_id")).alias("items")),
        "baskets")
    return _grouped_mining(baskets, "state", "user_id", ws)


def yearly_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, item_a, item_b, support): pairs co-reviewed by enough users within each UTC year."""
    ws = workspace(spark, "yearly-pairs")
    rows = review_pairs(spark, data_dir, ["date"]).where(F.col("date").isNotNull()) \
        .withColumn("year", F.year(utc_date(F.col("date"))).cast("int"))
    baskets = ws.save(
        rows.groupBy("year", "user_id").agg(F.array_sort(F.collect_set("business_id")).alias("items")),
        "baskets")
    found = _grouped_mining(baskets, "year", "user_id", ws, max_size=2)
    return found.where(F.col("size") == 2).select(
        "year", F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"), "support")


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent combinations of category names listed together on businesses."""
    ws = workspace(spark, "category-sets")
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "categories"])
    names = (businesses.where(F.col("business_id").isNotNull() & F.col("categories").isNotNull())
             .select("business_id", F.explode(F.split("categories", ",")).alias("raw"))
             .select("business_id", F.regexp_replace("raw", "^\\s+|\\s+$", "").alias("category"))
             .where(F.col("category") != ""))
    baskets, n = saved_baskets(names, "business_id", "category", ws)
    if not n:
        return spark.createDataFrame([], ITEMSETS)
    return mine(baskets, user_support(n), ws, "business_id")


def positive_review_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of businesses the same users rated four or five stars."""
    ws = workspace(spark, "positive-reviews")
    rows = review_pairs(spark, data_dir, ["stars"]).where(F.col("stars") >= 4)
    baskets, n = saved_baskets(rows, "user_id", "business_id", ws)
    if not n:
        return spark.createDataFrame([], ITEMSETS)
    return mine(baskets, user_support(n), ws, "user_id")


def _user_frequent(spark: SparkSession, data_dir: str, job: str, miner: str = "fpgrowth"):
    ws = workspace(spark, job)
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    if not n:
        return ws, baskets, n, 0, spark.createDataFrame([], ITEMSETS)
    s = user_support(n)
    return ws, baskets, n, s, mine(baskets, s, ws, "user_id", miner, n_baskets=n)


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """(min_support, size, n_itemsets) at thresholds s, 2s, 4s, 8s and 16s, from one mining run."""
    _, _, _, s, frequent = _user_frequent(spark, data_dir, "threshold-sweep")
    thresholds = F.array(*[F.lit(s * 2 ** j).cast("long") for j in range(SWEEP_STEPS)])
    return (frequent.select("size", "support", F.explode(thresholds).alias("min_support"))
            .where(F.col("support") >= F.col("min_support"))
            .groupBy("min_support", "size").agg(F.count(F.lit(1)).alias("n_itemsets")))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user-basket itemsets contained in no larger frequent itemset."""
    return postprocess.maximal_itemsets(_user_frequent(spark, data_dir, "maximal")[4])


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user-basket itemsets whose every larger frequent superset has lower support."""
    return postprocess.closed_itemsets(_user_frequent(spark, data_dir, "closed")[4])


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules X -> y with confidence >= 0.5 and their lift, from frequent user-basket itemsets."""
    _, _, n, _, frequent = _user_frequent(spark, data_dir, "rules")
    return postprocess.association_rules(frequent, n, MIN_CONFIDENCE)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, business_id, confidence): consequents of rules whose antecedent the user holds."""
    ws, baskets, n, _, frequent = _user_frequent(spark, data_dir, "recommendations")
    rules = ws.save(postprocess.association_rules(frequent, n, MIN_CONFIDENCE), "rules")
    return postprocess.rule_recommendations(baskets, "user_id", rules, "business_id")


def itemsets_with_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user-basket itemsets that contain the business held by the most baskets."""
    _, baskets, n, _, frequent = _user_frequent(spark, data_dir, "top-item-itemsets")
    if not n:
        return frequent
    support = counting.basket_items(baskets, "user_id").groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    top = support.orderBy(F.col("n").desc(), F.col("item").asc()).limit(1).first()["item"]
    return frequent.where(F.array_contains("itemset", top)).select("itemset", "size", "support")


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, approx_users): HyperLogLog++ estimate of distinct reviewers per business."""
    counted = approx.approx_distinct(review_pairs(spark, data_dir), "business_id", "user_id")
    return counted.withColumnRenamed("approx", "approx_users")


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(business_id, approx_rows): businesses holding at least 1% of all review rows."""
    reviews = read_table(spark, data_dir, "reviews", ["business_id"])
    return approx.heavy_hitters(reviews, "business_id", HEAVY_SHARE).withColumnRenamed("rows", "approx_rows")


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(q, value): approximate median, 90th and 99th percentile of raw user basket sizes."""
    baskets = build_baskets(interaction_rows(spark, data_dir), "user_id", "business_id")
    return approx.approx_quantiles(baskets, "n_rows", SIZE_QUANTILES)


def approx_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_a, item_b, approx_support) for co-occurring pairs of frequent businesses.

    The pair counts are combined map-side from per-basket pairs of frequent
    items only; they are exact, so they never underestimate.
    """
    ws = workspace(spark, "approx-pairs")
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    if not n:
        return spark.createDataFrame([], "item_a string, item_b string, approx_support bigint")
    return counting.pair_counts(baskets, "user_id", user_support(n)).withColumnRenamed("support", "approx_support")


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets found frequent on half of the user baskets, verified on all of them."""
    ws = workspace(spark, "sampled-itemsets")
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    if not n:
        return spark.createDataFrame([], "itemset array<string>, size int, support bigint, sample_support bigint")
    return sample_and_verify(baskets, "user_id", user_support(n), n, ws)
