"""Parameters and shared steps of the jobs: inputs, baskets and thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import relative_min_support
from basketry.operators.baskets import build_baskets, chunk_count_metrics, filter_baskets, observed_chunk_sizes
from basketry.operators.mining import apriori, fpgrowth, son
from basketry.sources.interactions import interactions
from basketry.sources.storage import Workspace
from basketry.sources.tables import read_table

# Support threshold of user baskets (businesses as items): max(4, ceil(N / 1000)).
USER_FLOOR, USER_PER = 4, 1000
# Support threshold of business baskets (users as items): max(8, ceil(N / 500)).
BUSINESS_FLOOR, BUSINESS_PER = 8, 500
# A basket qualifies with strictly more raw rows than this.
QUALIFY_MORE_THAN = 5
# State whose businesses the extraction jobs keep (exact, case-sensitive match).
STATE = "NV"
# Number of SON chunks.
SON_CHUNKS = 2
# Saved runs compared by the comparison jobs.
LEFT_RUN, RIGHT_RUN = "run-01", "run-02"


def levelwise_cte(name: str, pairs: str, params: str) -> str:
    """DuckDB recursive CTE ``name(b, itemset, last_item, k)``: one row per basket and frequent itemset.

    ``pairs`` is a view of distinct ``(b, i)`` basket/item pairs and
    ``params`` a one-row view with the support ``s``. Prefixes grow by one
    larger item at a time and only while frequent.
    """
    return f"""{name}(b, itemset, last_item, k) AS (
    SELECT b, [i], i, 1 FROM {pairs} QUALIFY count(*) OVER (PARTITION BY i) >= (SELECT s FROM {params})
    UNION ALL
    SELECT m.b, list_append(m.itemset, p.i), p.i, m.k + 1
    FROM {name} m JOIN {pairs} p ON p.b = m.b AND p.i > m.last_item
    QUALIFY count(*) OVER (PARTITION BY m.itemset, p.i) >= (SELECT s FROM {params})
)"""


def levelwise_sql(ctes: str, pairs: str, params: str) -> str:
    """DuckDB reference query: ``(itemset, size, support)`` of every frequent itemset of ``pairs``."""
    return ("WITH RECURSIVE " + ctes + ",\n" + levelwise_cte("mined", pairs, params)
            + "\nSELECT itemset, k::INTEGER AS size, count(*)::BIGINT AS support FROM mined GROUP BY itemset, k")


def chunk_candidates_cte(name: str, pairs: str, params: str) -> str:
    """DuckDB CTEs ending in ``name(itemset, k)``: two-chunk SON candidates of ``pairs``.

    ``params`` has ``n`` (baskets) and ``s``; a basket's chunk is the first
    8 hex digits of md5(b) modulo 2 and its threshold ceil(n_c * s / n).
    """
    return f"""{name}_chunked AS (
    SELECT b, i, ('0x' || left(md5(b), 8))::BIGINT % 2 AS chunk FROM {pairs}
),
{name}_thresholds AS (
    SELECT chunk, (count(DISTINCT b) * (SELECT s FROM {params}) + (SELECT n FROM {params}) - 1)
                  // (SELECT n FROM {params}) AS t
    FROM {name}_chunked GROUP BY chunk
),
{name}_input AS (SELECT b, i, chunk, t FROM {name}_chunked JOIN {name}_thresholds USING (chunk)),
{name}_levels(chunk, t, b, itemset, last_item, k) AS (
    SELECT chunk, t, b, [i], i, 1 FROM {name}_input QUALIFY count(*) OVER (PARTITION BY chunk, i) >= t
    UNION ALL
    SELECT c.chunk, c.t, c.b, list_append(c.itemset, p.i), p.i, c.k + 1
    FROM {name}_levels c JOIN {name}_input p ON p.b = c.b AND p.i > c.last_item
    QUALIFY count(*) OVER (PARTITION BY c.chunk, c.itemset, p.i) >= c.t
),
{name} AS (SELECT DISTINCT itemset, k FROM {name}_levels)"""


def grouped_levelwise_sql(ctes: str, grouped: str, group_alias: str, max_size: int | None = None) -> str:
    """DuckDB reference query: frequent itemsets per group of the view ``grouped(g, s, b, i)``.

    Each group ``g`` has its own threshold ``s``; the output is
    ``(<group_alias>, itemset, size, support)``.
    """
    limit = f" AND m.k < {max_size}" if max_size else ""
    return f"""WITH RECURSIVE {ctes},
grouped_levels(g, s, b, itemset, last_item, k) AS (
    SELECT g, s, b, [i], i, 1 FROM {grouped} QUALIFY count(*) OVER (PARTITION BY g, i) >= s
    UNION ALL
    SELECT m.g, m.s, m.b, list_append(m.itemset, p.i), p.i, m.k + 1
    FROM grouped_levels m JOIN {grouped} p ON p.g = m.g AND p.b = m.b AND p.i > m.last_item{limit}
    QUALIFY count(*) OVER (PARTITION BY m.g, m.itemset, p.i) >= m.s
)
SELECT g AS {group_alias}, itemset, k::INTEGER AS size, count(*)::BIGINT AS support
FROM grouped_levels GROUP BY g, itemset, k"""


def baskets_cte(prefix: str, source: str, basket_col: str, item_col: str, floor: int, per: int,
                more_than: int | None = None) -> str:
    """DuckDB CTEs ``<prefix>_pairs(b, i)`` (distinct) and ``<prefix>_params(n, s)`` over ``source``.

    With ``more_than``, only baskets with more raw rows than that are kept.
    """
    keep = ""
    if more_than is not None:
        keep = (f" WHERE {basket_col} IN (SELECT {basket_col} FROM {source} GROUP BY {basket_col} "
                f"HAVING count(*) > {more_than})")
    return f"""{prefix}_pairs AS (SELECT DISTINCT {basket_col} AS b, {item_col} AS i FROM {source}{keep}),
{prefix}_params AS (
    SELECT count(DISTINCT b) AS n, greatest({floor}, CAST(ceil(count(DISTINCT b) / {per}.0) AS BIGINT)) AS s
    FROM {prefix}_pairs
)"""


def user_support(n_baskets: int) -> int:
    return relative_min_support(n_baskets, USER_FLOOR, USER_PER)


def business_support(n_baskets: int) -> int:
    return relative_min_support(n_baskets, BUSINESS_FLOOR, BUSINESS_PER)


def workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, job)


def interaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, business_id) rows parsed from the raw interaction lines."""
    return interactions(read_table(spark, data_dir, "interaction_lines"))


def saved_baskets(rows: DataFrame, basket_col: str, item_col: str, ws: Workspace,
                  more_than: int | None = None) -> tuple[DataFrame, int]:
    """Distinct-item baskets, optionally qualified, written once; returns them and their count."""
    baskets = build_baskets(rows, basket_col, item_col)
    if more_than is not None:
        baskets = filter_baskets(baskets, more_than)
    return ws.save_counted(baskets, "baskets")


def saved_chunked_baskets(rows: DataFrame, basket_col: str, item_col: str, ws: Workspace, n_chunks: int,
                          more_than: int | None = None) -> tuple[DataFrame, int, dict[int, int]]:
    """Like :func:`saved_baskets`, also returning the baskets per non-empty md5 chunk, counted by the write."""
    baskets = build_baskets(rows, basket_col, item_col)
    if more_than is not None:
        baskets = filter_baskets(baskets, more_than)
    saved, observed = ws.save_observed(baskets, "baskets", F.count(F.lit(1)).alias("n"),
                                       *chunk_count_metrics(basket_col, n_chunks))
    return saved, int(observed["n"]), observed_chunk_sizes(observed, n_chunks)


def mine(baskets: DataFrame, min_support: int, ws: Workspace, key_col: str, miner: str = "apriori",
         n_baskets: int | None = None) -> DataFrame:
    """Frequent itemsets with one of the exact miners (all give the same rows)."""
    if miner == "fpgrowth":
        return fpgrowth(baskets, min_support, ws, n_baskets=n_baskets)
    if miner == "son":
        return son(baskets, min_support, ws, key_col=key_col, n_chunks=SON_CHUNKS)[1]
    return apriori(baskets, min_support, ws, key_col=key_col)


def review_pairs(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Reviews with non-null user and business ids."""
    cols = ["user_id", "business_id", *(extra or [])]
    reviews = read_table(spark, data_dir, "reviews", cols)
    return reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())


def state_businesses(spark: SparkSession, data_dir: str, state: str = STATE) -> DataFrame:
    """business_id of every record whose state equals ``state`` exactly (one row per record)."""
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])
    return businesses.where(F.col("state") == state).select("business_id")
