"""Jobs over saved itemsets of earlier runs: loading, rendering, comparing and recounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import compare
from basketry.operators.counting import count_support, match_itemsets
from basketry.operators.ordering import positions_within, with_rank
from basketry.plans.common import (LEFT_RUN, QUALIFY_MORE_THAN, RIGHT_RUN, USER_FLOOR, USER_PER, baskets_cte,
                                   interaction_rows, saved_baskets, user_support, workspace)
from basketry.plans.mining_jobs import FREQUENT_QUALIFIED_USERS_SQL
from basketry.plans.parsing import INTERACTION_LINES_CTE
from basketry.operators.mining import fpgrowth
from basketry.sources import itemset_text
from basketry.sources.reports import comparison_report, write_report
from basketry.sources.tables import read_table

# Reference SQL (DuckDB): saved itemset lines parsed into item lists, in line order.
LOADED_ITEMSETS_CTE = """
itemset_text AS (
    SELECT run_id, line_no,
           regexp_replace(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                          '[ \\t]+$', '') AS txt
    FROM itemset_lines
),
loaded_itemsets AS (
    SELECT run_id, line_no,
           list_transform(regexp_extract_all(txt, '(''[^'']*''|"[^"]*")', 1),
                          lambda t: substr(t, 2, length(t) - 2)) AS itemset
    FROM itemset_text WHERE txt <> ''
)"""

LOAD_SAVED_ITEMSETS_SQL = "WITH " + LOADED_ITEMSETS_CTE + """
SELECT run_id, line_no, itemset, len(itemset)::INTEGER AS size FROM loaded_itemsets"""

ITEMSET_LINES_ROUNDTRIP_SQL = "WITH " + LOADED_ITEMSETS_CTE + """
SELECT run_id, line_no,
       CASE WHEN len(list_filter(itemset, lambda x: contains(x, chr(39)) OR contains(x, chr(92)))) > 0 THEN NULL
            ELSE chr(39) || array_to_string(itemset, chr(39) || ', ' || chr(39)) || chr(39) END AS line
FROM loaded_itemsets"""

COMMON_ITEMSETS_SQL = "WITH " + LOADED_ITEMSETS_CTE + """
SELECT itemset, len(itemset)::INTEGER AS size FROM (
    SELECT list_sort(itemset) AS itemset FROM loaded_itemsets WHERE run_id = 'run-01'
    INTERSECT
    SELECT list_sort(itemset) FROM loaded_itemsets WHERE run_id = 'run-02'
)"""

POSITIONED_ITEMSETS_CTE = LOADED_ITEMSETS_CTE + """,
positioned AS (
    SELECT run_id, itemset, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS position
    FROM loaded_itemsets WHERE run_id IN ('run-01', 'run-02')
)"""

POSITIONAL_MATCHES_SQL = "WITH " + POSITIONED_ITEMSETS_CTE + """
SELECT l.position, l.itemset
FROM positioned l JOIN positioned r
  ON l.run_id = 'run-01' AND r.run_id = 'run-02' AND l.position = r.position AND l.itemset = r.itemset"""

COMPARISON_LINES_SQL = "WITH " + POSITIONED_ITEMSETS_CTE + """,
counts AS (
    SELECT (SELECT count(*) FROM positioned WHERE run_id = 'run-01') AS left_count,
           (SELECT count(*) FROM positioned WHERE run_id = 'run-02') AS right_count,
           (SELECT count(*) FROM (SELECT list_sort(itemset) FROM positioned WHERE run_id = 'run-01'
                                  INTERSECT SELECT list_sort(itemset) FROM positioned WHERE run_id = 'run-02'))
               AS intersection
)
SELECT 1 AS line_no, 'Task2,' || left_count AS line FROM counts
UNION ALL SELECT 2, 'Task3,' || right_count FROM counts
UNION ALL SELECT 3, 'Intersection,' || intersection FROM counts"""

USER_LISTS_CTE = INTERACTION_LINES_CTE + ",\n" + baskets_cte(
    "user", "interactions", "user_id", "business_id", USER_FLOOR, USER_PER) + """,
user_lists AS (SELECT b, list(i) AS items FROM user_pairs GROUP BY b)"""

SAVED_ITEMSET_SUPPORT_SQL = "WITH " + USER_LISTS_CTE + ",\n" + LOADED_ITEMSETS_CTE + """,
targets AS (SELECT DISTINCT list_sort(itemset) AS itemset FROM loaded_itemsets),
counted AS (
    SELECT t.itemset, count(u.b) AS support
    FROM targets t LEFT JOIN user_lists u ON list_has_all(u.items, t.itemset)
    GROUP BY t.itemset
)
SELECT itemset, len(itemset)::INTEGER AS size, support, support >= (SELECT s FROM user_params) AS frequent
FROM counted"""

CONTAINING_BASKETS_SQL = "WITH " + USER_LISTS_CTE + ",\n" + LOADED_ITEMSETS_CTE + """,
targets AS (SELECT DISTINCT list_sort(itemset) AS itemset FROM loaded_itemsets WHERE run_id = 'run-01')
SELECT u.b AS user_id, t.itemset FROM user_lists u JOIN targets t ON list_has_all(u.items, t.itemset)"""

COMPARE_SAVED_RUN_WITH_MINING_SQL = "WITH " + LOADED_ITEMSETS_CTE + """,
left_rows AS (
    SELECT itemset, row_number() OVER (ORDER BY line_no) AS position FROM loaded_itemsets WHERE run_id = 'run-01'
),
right_rows AS (
    SELECT itemset, row_number() OVER (ORDER BY size, itemset) AS position FROM (""" + FREQUENT_QUALIFIED_USERS_SQL + """)
)
SELECT (SELECT count(*) FROM left_rows) AS left_count,
       (SELECT count(*) FROM right_rows) AS right_count,
       (SELECT count(*) FROM (SELECT list_sort(itemset) FROM left_rows INTERSECT SELECT itemset FROM right_rows))
           AS intersection,
       (SELECT count(*) FROM left_rows l JOIN right_rows r ON l.position = r.position AND l.itemset = r.itemset)
           AS positional_matches"""



def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemset_text.load_saved_itemsets(read_table(spark, data_dir, "itemset_lines"))


def load_saved_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, line_no, itemset, size) parsed from saved itemset lines."""
    return _loaded(spark, data_dir)


def itemset_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, line_no, line): saved itemsets rendered back to text; null for unsafe items."""
    return itemset_text.render_saved_lines(_loaded(spark, data_dir))


def itemsets_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved itemsets written to Parquet and read back unchanged."""
    ws = workspace(spark, "itemsets-parquet")
    path = ws.path("itemsets")
    itemset_text.write_itemsets_parquet(_loaded(spark, data_dir), path)
    return itemset_text.read_itemsets_parquet(spark, path, itemset_text.SAVED_ITEMSETS)


def _run(loaded: DataFrame, run_id: str) -> DataFrame:
    return loaded.where(F.col("run_id") == run_id)


def common_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size): distinct itemsets (items sorted) saved by both compared runs."""
    loaded = _loaded(spark, data_dir)
    return compare.common_itemsets(_run(loaded, LEFT_RUN), _run(loaded, RIGHT_RUN))


def _positioned(loaded: DataFrame, ws, run_ids: tuple[str, ...]) -> DataFrame:
    rows = loaded.where(F.col("run_id").isin(*run_ids)).select("run_id", "line_no", "itemset")
    return positions_within(rows, "run_id", "line_no", ws)


def positional_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, itemset) where both runs list the same itemset at the same position."""
    ws = workspace(spark, "positional-matches")
    positioned = _positioned(_loaded(spark, data_dir), ws, (LEFT_RUN, RIGHT_RUN))
    return compare.positional_matches(_run(positioned, LEFT_RUN), _run(positioned, RIGHT_RUN))


def comparison_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, line): ``Task2,n``, ``Task3,n`` and ``Intersection,n`` for two saved runs; written as text."""
    ws = workspace(spark, "comparison-lines")
    positioned = _positioned(_loaded(spark, data_dir), ws, (LEFT_RUN, RIGHT_RUN))
    counts = compare.compare_itemsets(_run(positioned, LEFT_RUN), _run(positioned, RIGHT_RUN))
    lines = ws.save(comparison_report(counts), "lines")
    write_report(lines, ws.path("comparison.txt"))
    return lines


def saved_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """(itemset, size, support, frequent): exact support of every saved itemset on current user baskets."""
    ws = workspace(spark, "saved-support")
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    s = user_support(n)
    counted = count_support(baskets, "user_id", _loaded(spark, data_dir).select("itemset"))
    return counted.withColumn("frequent", F.col("support") >= F.lit(s))


def containing_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, itemset): user baskets paired with the saved itemsets of one run they contain."""
    ws = workspace(spark, "containing-baskets")
    baskets, _ = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    itemsets = _run(_loaded(spark, data_dir), LEFT_RUN).select("itemset")
    return match_itemsets(baskets, "user_id", itemsets)


def compare_saved_run_with_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, intersection and positional matches of a saved run against freshly mined itemsets."""
    ws = workspace(spark, "saved-vs-mined")
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws,
                               more_than=QUALIFY_MORE_THAN)
    mined = fpgrowth(baskets, user_support(n), ws) if n else baskets.sparkSession.createDataFrame(
        [], "itemset array<string>, size int, support bigint")
    right = with_rank(mined, [F.col("size"), F.col("itemset")], ws, "mined-ranked", "position")
    left = _positioned(_loaded(spark, data_dir), ws, (LEFT_RUN,))
    return compare.compare_itemsets(left.select("position", "itemset"), right.select("position", "itemset"))
