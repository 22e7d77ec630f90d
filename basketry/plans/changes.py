"""How frequent itemsets and rules hold up when new reviews come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.changes import compare_supports, rule_hits
from basketry.operators.mining import ITEMSETS, fpgrowth
from basketry.operators.postprocess import association_rules
from basketry.plans.common import (baskets_cte, levelwise_cte, review_pairs, saved_baskets, user_support, workspace)
from basketry.plans.quality import MERGE_REVIEW_DROP_SQL, merged_reviews

MIN_CONFIDENCE = 0.5
# Length of the period that rules are tested on.
TEST_DAYS = 365

_USER_ROWS = "SELECT user_id, business_id FROM {} WHERE user_id IS NOT NULL AND business_id IS NOT NULL"


def _mined_cte(name: str, source: str) -> str:
    """DuckDB CTEs ending in ``<name>_frequent(itemset, k, support)`` over ``source(user_id, business_id)``."""
    return (baskets_cte(name, source, "user_id", "business_id", 4, 1000) + ",\n"
            + levelwise_cte(f"{name}_mined", f"{name}_pairs", f"{name}_params")
            + f""",
{name}_frequent AS (SELECT itemset, k, count(*) AS support FROM {name}_mined GROUP BY itemset, k),
{name}_lists AS (SELECT b, list(i) AS items FROM {name}_pairs GROUP BY b)""")


# Reference SQL (DuckDB): both sides mined in full, each itemset counted on the side where it isn't frequent.
REFRESH_ITEMSETS_AFTER_DROP_SQL = f"""WITH RECURSIVE merged AS ({MERGE_REVIEW_DROP_SQL}),
old_rows AS ({_USER_ROWS.format("reviews")}),
new_rows AS ({_USER_ROWS.format("merged")}),
{_mined_cte("old", "old_rows")},
{_mined_cte("new", "new_rows")}
SELECT itemset, len(itemset)::INTEGER AS size,
       coalesce(o.support, (SELECT count(*) FROM old_lists WHERE list_has_all(items, itemset))) AS support_before,
       coalesce(n.support, (SELECT count(*) FROM new_lists WHERE list_has_all(items, itemset))) AS support_after,
       CASE WHEN o.support IS NULL THEN 'new' WHEN n.support IS NULL THEN 'lost' ELSE 'kept' END AS change
FROM old_frequent o FULL JOIN new_frequent n USING (itemset)"""

# Reference SQL: rules of the reviews before the last year, and the users who later did what they say.
RULE_BACKTEST_SQL = f"""WITH RECURSIVE dated AS (
    SELECT user_id, business_id, date < max(date) OVER () - INTERVAL 8760 HOUR AS past
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
history AS (SELECT user_id, business_id FROM dated WHERE past),
{_mined_cte("old", "history")},
rules AS (
    SELECT s.antecedent, s.consequent, s.support, s.support::DOUBLE / a.support AS confidence
    FROM (SELECT list_filter(itemset, lambda x: x <> y) AS antecedent, y AS consequent, support
          FROM (SELECT itemset, support, unnest(itemset) AS y FROM old_frequent WHERE k >= 2)) s
    JOIN old_frequent a ON a.itemset = s.antecedent WHERE s.support::DOUBLE / a.support >= 0.5
),
applied AS (
    SELECT r.antecedent, r.consequent, l.b FROM rules r JOIN old_lists l
    ON list_has_all(l.items, r.antecedent) AND NOT list_contains(l.items, r.consequent)
),
later AS (SELECT DISTINCT user_id, business_id FROM dated WHERE NOT past)
SELECT r.antecedent, r.consequent, r.support, r.confidence, count(a.b) AS n_users, count(t.user_id) AS n_hits
FROM rules r LEFT JOIN applied a USING (antecedent, consequent)
LEFT JOIN later t ON t.user_id = a.b AND t.business_id = a.consequent
GROUP BY ALL"""


def refresh_itemsets_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of user baskets before and after a review delivery, and which are new or lost.

    Writes the merged reviews table and the itemsets frequent after the
    delivery with their supports.
    """
    ws = workspace(spark, "refresh-itemsets")
    merged = merged_reviews(spark, data_dir, ws)
    sides = []
    for name, rows in (("before", review_pairs(spark, data_dir)), ("after", merged)):
        side = ws.child(name)
        baskets, n = saved_baskets(rows, "user_id", "business_id", side)
        sides.append((baskets, fpgrowth(baskets, user_support(n), side, n_baskets=n)))
    (before, known), (after, mined) = sides
    return compare_supports(known, ws.save(mined, "itemsets"), before, after, "user_id", ws)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined from all but the last year of reviews, with how often the last year bears them out.

    ``n_users`` had the antecedent and not the consequent; ``n_hits`` of them
    reviewed the consequent in the last year.
    """
    ws = workspace(spark, "rule-backtest")
    rows = review_pairs(spark, data_dir, ["date"])
    latest = F.max(F.unix_micros("date")).alias("latest")
    cutoff = (rows.select(latest).first()["latest"] or 0) - TEST_DAYS * 24 * 3600 * 1_000_000
    past = F.coalesce(F.unix_micros("date") < F.lit(cutoff), F.lit(False))
    baskets, n = saved_baskets(rows.where(past), "user_id", "business_id", ws)
    frequent = fpgrowth(baskets, user_support(n), ws, n_baskets=n) if n else spark.createDataFrame([], ITEMSETS)
    rules = ws.save(association_rules(frequent, n, MIN_CONFIDENCE), "rules")
    tested = rule_hits(baskets, "user_id", rules, rows.where(~past), "business_id")
    missed = F.round(F.col("support") / F.col("confidence")).cast("long") - F.col("support")
    return tested.select("antecedent", "consequent", "support", "confidence", missed.alias("n_users"), "n_hits")
