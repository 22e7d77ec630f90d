"""Mining jobs: SON, A-Priori and FP-Growth in both basket orientations, reports and comparisons.

User baskets hold the businesses a user interacted with (support
``max(4, ceil(N / 1000))``); business baskets hold the users of a business
(support ``max(8, ceil(N / 500))``). The qualified runs keep baskets with
more than five raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import compare
from basketry.operators.counting import count_support
from basketry.operators.mining import CANDIDATES, ITEMSETS, apriori, fpgrowth, son, son_candidates
from basketry.operators.ordering import with_rank
from basketry.plans.common import (BUSINESS_FLOOR, BUSINESS_PER, QUALIFY_MORE_THAN, SON_CHUNKS, USER_FLOOR, USER_PER,
                                   baskets_cte, business_support, chunk_candidates_cte, interaction_rows,
                                   levelwise_cte, levelwise_sql, review_pairs, saved_baskets, saved_chunked_baskets,
                                   state_businesses, user_support, workspace)
from basketry.plans.parsing import INTERACTION_LINES_CTE
from basketry.sources import itemset_text
from basketry.sources.interactions import read_interactions_csv, write_interactions_csv
from basketry.sources.reports import comparison_report, report_lines as group_lines, son_report, write_report
from basketry.sources.storage import Workspace

# Reference SQL (DuckDB): baskets of each orientation, all or qualified, with their support threshold.
USER_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "user", "interactions", "user_id", "business_id", USER_FLOOR, USER_PER)
BUSINESS_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "business", "interactions", "business_id", "user_id", BUSINESS_FLOOR, BUSINESS_PER)
QUALIFIED_USER_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "user", "interactions", "user_id", "business_id", USER_FLOOR, USER_PER, QUALIFY_MORE_THAN)
QUALIFIED_BUSINESS_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "business", "interactions", "business_id", "user_id", BUSINESS_FLOOR, BUSINESS_PER, QUALIFY_MORE_THAN)

# Reference SQL: all frequent itemsets (SON, FP-Growth and A-Priori agree row for row).
FREQUENT_BY_USER_SQL = levelwise_sql(USER_CTE, "user_pairs", "user_params")
FREQUENT_BY_BUSINESS_SQL = levelwise_sql(BUSINESS_CTE, "business_pairs", "business_params")
FREQUENT_QUALIFIED_USERS_SQL = levelwise_sql(QUALIFIED_USER_CTE, "user_pairs", "user_params")
FREQUENT_QUALIFIED_BUSINESSES_SQL = levelwise_sql(QUALIFIED_BUSINESS_CTE, "business_pairs", "business_params")

# Reference SQL: first-phase SON candidates over two md5 chunks.
CANDIDATES_BY_USER_SQL = ("WITH RECURSIVE " + USER_CTE + ",\n"
                          + chunk_candidates_cte("candidates", "user_pairs", "user_params")
                          + "\nSELECT itemset, k::INTEGER AS size FROM candidates")
CANDIDATES_BY_BUSINESS_SQL = ("WITH RECURSIVE " + BUSINESS_CTE + ",\n"
                              + chunk_candidates_cte("candidates", "business_pairs", "business_params")
                              + "\nSELECT itemset, k::INTEGER AS size FROM candidates")

# Reference SQL: the qualified-user itemsets numbered in report order.
ITEMSETS_RANKED_SQL = """SELECT row_number() OVER (ORDER BY size, itemset) AS rank, itemset, size, support
FROM (""" + FREQUENT_QUALIFIED_USERS_SQL + ")"

# Reference SQL: an itemset in report form, ('a', 'b').
RENDERED_ITEMSET_SQL = "'(' || chr(39) || array_to_string(itemset, chr(39) || ', ' || chr(39)) || chr(39) || ')'"

# Reference SQL: one rendered line per size of the qualified-user itemsets.
REPORT_LINES_SQL = ("SELECT size, count(*) AS n_itemsets, string_agg(" + RENDERED_ITEMSET_SQL
                    + ", ',' ORDER BY itemset) AS line\nFROM (" + FREQUENT_QUALIFIED_USERS_SQL + ") GROUP BY size")

# Reference SQL: both exact miners give the same list, so all four counts are equal.
COMPARE_SON_FPGROWTH_SQL = """SELECT count(*) AS left_count, count(*) AS right_count, count(*) AS intersection,
       count(*) AS positional_matches
FROM (""" + FREQUENT_QUALIFIED_USERS_SQL + ")"

# Reference SQL: the Candidates / Frequent Itemsets report of user baskets, line by line.
SON_REPORT_BY_USER_SQL = "WITH RECURSIVE " + USER_CTE + ",\n" + chunk_candidates_cte(
    "candidates", "user_pairs", "user_params") + ",\n" + levelwise_cte("mined", "user_pairs", "user_params") + """,
frequent AS (SELECT DISTINCT itemset, k FROM mined),
candidate_groups AS (
    SELECT k, string_agg(""" + RENDERED_ITEMSET_SQL + """, ',' ORDER BY itemset) AS line FROM candidates GROUP BY k
    UNION ALL SELECT 1, '' WHERE NOT EXISTS (SELECT 1 FROM candidates)
),
frequent_groups AS (
    SELECT k, string_agg(""" + RENDERED_ITEMSET_SQL + """, ',' ORDER BY itemset) AS line FROM frequent GROUP BY k
    UNION ALL SELECT 1, '' WHERE NOT EXISTS (SELECT 1 FROM frequent)
),
sizes AS (SELECT (SELECT max(k) FROM candidate_groups) AS kc, (SELECT max(k) FROM frequent_groups) AS kf)
SELECT 1 AS line_no, 'Candidates:' AS line
UNION ALL SELECT (2 * k)::INTEGER, line FROM candidate_groups
UNION ALL SELECT (2 * k + 1)::INTEGER, '' FROM candidate_groups
UNION ALL SELECT (2 * kc + 2)::INTEGER, 'Frequent Itemsets:' FROM sizes
UNION ALL SELECT (2 * (SELECT kc FROM sizes) + 1 + 2 * k)::INTEGER, line FROM frequent_groups
UNION ALL SELECT (2 * (SELECT kc FROM sizes) + 2 + 2 * k)::INTEGER, '' FROM frequent_groups
    WHERE k < (SELECT kf FROM sizes)"""

# Reference SQL: the same report for business baskets.
SON_REPORT_BY_BUSINESS_SQL = SON_REPORT_BY_USER_SQL.replace(USER_CTE, BUSINESS_CTE).replace(
    "user_pairs", "business_pairs").replace("user_params", "business_params")

# Reference SQL: the same report for qualified user baskets.
SON_REPORT_QUALIFIED_USERS_SQL = SON_REPORT_BY_USER_SQL.replace(USER_CTE, QUALIFIED_USER_CTE)

# Reference SQL: each user-basket candidate with its exact support over all baskets.
CANDIDATE_SUPPORT_SQL = "WITH RECURSIVE " + USER_CTE + ",\n" + chunk_candidates_cte(
    "candidates", "user_pairs", "user_params") + """,
user_lists AS (SELECT b, list(i) AS items FROM user_pairs GROUP BY b),
counted AS (
    SELECT c.itemset, count(u.b) AS support
    FROM candidates c LEFT JOIN user_lists u ON list_has_all(u.items, c.itemset) GROUP BY c.itemset
)
SELECT itemset, len(itemset)::INTEGER AS size, support, support >= (SELECT s FROM user_params) AS frequent
FROM counted"""

# Reference SQL: each qualified-user candidate with its exact support over the qualified baskets.
CANDIDATE_SUPPORT_QUALIFIED_USERS_SQL = CANDIDATE_SUPPORT_SQL.replace(USER_CTE, QUALIFIED_USER_CTE)

# Reference SQL: A-Priori over user baskets of the typed reviews table.
APRIORI_ITEMSETS_SQL = levelwise_sql(
    "review_rows AS (SELECT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),\n"
    + baskets_cte("user", "review_rows", "user_id", "business_id", USER_FLOOR, USER_PER),
    "user_pairs", "user_params")

# Reference SQL: extraction of NV reviews, qualification and mining in one query.
NV_CHAIN_ITEMSETS_SQL = levelwise_sql(
    """nv_rows AS (
    SELECT r.user_id, r.business_id FROM reviews r JOIN businesses b ON r.business_id = b.business_id
    WHERE b.state = 'NV' AND r.user_id IS NOT NULL
),\n""" + baskets_cte("user", "nv_rows", "user_id", "business_id", USER_FLOOR, USER_PER, QUALIFY_MORE_THAN),
    "user_pairs", "user_params")

_ORIENTATIONS = {
    "user": ("user_id", "business_id", user_support),
    "business": ("business_id", "user_id", business_support),
}


def _baskets(spark: SparkSession, data_dir: str, ws: Workspace, orientation: str, qualified: bool):
    """Saved baskets, their count, support threshold, key column and baskets per SON chunk."""
    basket_col, item_col, support = _ORIENTATIONS[orientation]
    baskets, n, chunk_sizes = saved_chunked_baskets(interaction_rows(spark, data_dir), basket_col, item_col, ws,
                                                    SON_CHUNKS, more_than=QUALIFY_MORE_THAN if qualified else None)
    return baskets, n, support(n), basket_col, chunk_sizes


def _son_run(spark: SparkSession, data_dir: str, job: str, orientation: str, qualified: bool = False):
    ws = workspace(spark, job)
    baskets, n, s, key, chunk_sizes = _baskets(spark, data_dir, ws, orientation, qualified)
    if not n:
        empty_c = spark.createDataFrame([], CANDIDATES)
        return ws, empty_c, spark.createDataFrame([], ITEMSETS)
    candidates, frequent = son(baskets, s, ws, key_col=key, n_chunks=SON_CHUNKS, known_chunk_sizes=chunk_sizes)
    return ws, candidates, frequent


def _write_son_report(ws: Workspace, candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    lines = ws.save(son_report(candidates, frequent), "report-lines")
    write_report(lines, ws.path("report.txt"))
    return lines


def son_frequent_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent business itemsets of user baskets (SON); writes the text report."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-user", "user")
    _write_son_report(ws, candidates, frequent)
    return frequent


def son_frequent_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent user itemsets of business baskets (SON); writes the text report."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-business", "business")
    _write_son_report(ws, candidates, frequent)
    return frequent


def _candidates(spark: SparkSession, data_dir: str, job: str, orientation: str) -> DataFrame:
    ws = workspace(spark, job)
    baskets, n, s, key, chunk_sizes = _baskets(spark, data_dir, ws, orientation, False)
    if not n:
        return spark.createDataFrame([], CANDIDATES)
    return son_candidates(baskets, s, ws, key_col=key, n_chunks=SON_CHUNKS, known_chunk_sizes=chunk_sizes)[0]


def son_candidates_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size): first-phase SON candidates of user baskets over two md5 chunks."""
    return _candidates(spark, data_dir, "son-candidates-user", "user")


def son_candidates_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size): first-phase SON candidates of business baskets over two md5 chunks."""
    return _candidates(spark, data_dir, "son-candidates-business", "business")


def son_report_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, line) of the user-basket SON report, also written as one text file."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-report-user", "user")
    return _write_son_report(ws, candidates, frequent)


def son_report_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, line) of the business-basket SON report, also written as one text file."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-report-business", "business")
    return _write_son_report(ws, candidates, frequent)


def son_report_qualified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, line) of the report of the qualified-user SON run, also written as one text file."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-report-qualified-users", "user", qualified=True)
    return _write_son_report(ws, candidates, frequent)


def _candidate_support(spark: SparkSession, data_dir: str, job: str, qualified: bool) -> DataFrame:
    ws = workspace(spark, job)
    baskets, n, s, key, chunk_sizes = _baskets(spark, data_dir, ws, "user", qualified)
    if not n:
        return spark.createDataFrame([], "itemset array<string>, size int, support bigint, frequent boolean")
    candidates, _ = son_candidates(baskets, s, ws, key_col=key, n_chunks=SON_CHUNKS, known_chunk_sizes=chunk_sizes)
    counted = count_support(baskets, key, candidates.select("itemset"))
    return counted.withColumn("frequent", F.col("support") >= F.lit(s))


def candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size, support, frequent): every first-phase SON candidate of user baskets with its exact support.

    Shows how many chunk-local candidates the second phase rejects, the
    price of the two-chunk split.
    """
    return _candidate_support(spark, data_dir, "candidate-support", qualified=False)


def candidate_support_qualified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for qualified user baskets (more than five raw rows).

    Few baskets qualify, so the support floor dominates and the chunk
    thresholds are lowest relative to the basket count: this run has the
    most chunk-local candidates that the second phase rejects.
    """
    return _candidate_support(spark, data_dir, "candidate-support-qualified", qualified=True)


def son_qualified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of qualified user baskets (SON); writes the report and the itemset lines."""
    ws, candidates, frequent = _son_run(spark, data_dir, "son-qualified-users", "user", qualified=True)
    _write_son_report(ws, candidates, frequent)
    itemset_text.write_itemset_lines(frequent, ws.path("itemsets.txt"))
    return frequent


def son_qualified_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent user itemsets of business baskets with more than five raw rows (SON)."""
    _, _, frequent = _son_run(spark, data_dir, "son-qualified-businesses", "business", qualified=True)
    return frequent


def _fpgrowth_run(spark: SparkSession, data_dir: str, job: str, orientation: str, qualified: bool = False):
    ws = workspace(spark, job)
    baskets, n, s, _, _ = _baskets(spark, data_dir, ws, orientation, qualified)
    return ws, fpgrowth(baskets, s, ws, n_baskets=n)


def fpgrowth_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent business itemsets of user baskets from FP-Growth."""
    return _fpgrowth_run(spark, data_dir, "fpgrowth-user", "user")[1]


def fpgrowth_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent user itemsets of business baskets from FP-Growth."""
    return _fpgrowth_run(spark, data_dir, "fpgrowth-business", "business")[1]


def fpgrowth_qualified_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of qualified user baskets from FP-Growth (equal to the SON run)."""
    return _fpgrowth_run(spark, data_dir, "fpgrowth-qualified-users", "user", qualified=True)[1]


def compare_son_fpgrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SON itemsets, saved as text lines and read back, with FP-Growth's on the same baskets.

    Writes the ``Task2`` / ``Task3`` / ``Intersection`` lines and returns the
    four counts; both miners are exact, so all four equal the number of
    frequent itemsets.
    """
    ws = workspace(spark, "compare-son-fpgrowth")
    baskets, n, s, key, chunk_sizes = _baskets(spark, data_dir, ws, "user", True)
    if n:
        _, frequent = son(baskets, s, ws, key_col=key, n_chunks=SON_CHUNKS, known_chunk_sizes=chunk_sizes)
    else:
        frequent = spark.createDataFrame([], ITEMSETS)
    lines_path = ws.path("son-itemsets.txt")
    itemset_text.write_itemset_lines(frequent, lines_path)
    left = itemset_text.read_itemset_lines(spark, lines_path)
    right = fpgrowth(baskets, s, ws, n_baskets=n)
    order = [F.col("size"), F.col("itemset")]
    left_ranked = with_rank(left.select("itemset", "size"), order, ws, "left-ranked", "position")
    right_ranked = with_rank(right.select("itemset", "size"), order, ws, "right-ranked", "position")
    counts = ws.save(compare.compare_itemsets(left_ranked, right_ranked), "counts")
    write_report(comparison_report(counts), ws.path("comparison.txt"))
    return counts


def apriori_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-wise A-Priori over user baskets built from the typed reviews table."""
    ws = workspace(spark, "apriori-reviews")
    baskets, n = saved_baskets(review_pairs(spark, data_dir), "user_id", "business_id", ws)
    if not n:
        return spark.createDataFrame([], ITEMSETS)
    return apriori(baskets, user_support(n), ws, key_col="user_id")


def itemsets_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, itemset, size, support): the qualified-user itemsets numbered in report order."""
    ws, _, frequent = _son_run(spark, data_dir, "itemsets-ranked", "user", qualified=True)
    ranked = with_rank(frequent, [F.col("size"), F.col("itemset")], ws)
    return ranked.select("rank", "itemset", "size", "support")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(size, n_itemsets, line): one rendered group line per size of the qualified-user itemsets."""
    _, _, frequent = _son_run(spark, data_dir, "report-lines", "user", qualified=True)
    return group_lines(frequent)


def nv_chain_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction, qualification and mining in one job.

    Reviews of businesses listed in NV become (user_id, business_id) rows,
    written as headed CSV for other uses; users with more than five of those
    rows form the baskets; SON mines them and the report is written.
    """
    ws = workspace(spark, "nv-chain")
    extracted = review_pairs(spark, data_dir).join(state_businesses(spark, data_dir), "business_id") \
        .select("user_id", "business_id")
    write_interactions_csv(extracted, ws.path("interactions.csv"))
    baskets, n, chunk_sizes = saved_chunked_baskets(extracted, "user_id", "business_id", ws, SON_CHUNKS,
                                                    more_than=QUALIFY_MORE_THAN)
    if not n:
        candidates, frequent = spark.createDataFrame([], CANDIDATES), spark.createDataFrame([], ITEMSETS)
    else:
        candidates, frequent = son(baskets, user_support(n), ws, key_col="user_id", n_chunks=SON_CHUNKS,
                                   known_chunk_sizes=chunk_sizes)
    _write_son_report(ws, candidates, frequent)
    return frequent
