"""Baskets: interaction rows grouped by a key column (a user or a business).

A basket keeps its raw row count ``n_rows`` (repeated rows included) next to
its items, because qualification filters count raw rows, never distinct
items. Rows with a null key or item are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.thresholds import md5_chunk


def non_null_pairs(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    return rows.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull()).select(basket_col, item_col)


def build_baskets(rows: DataFrame, basket_col: str, item_col: str, keep_repeats: bool = False) -> DataFrame:
    """(basket_col, n_rows, items, n_items), one row per basket key.

    ``items`` is sorted ascending in binary string order; it holds every row's
    item when ``keep_repeats`` is set (so its length is ``n_rows``) and the
    distinct items otherwise. Distinct baskets take one aggregate: sets are
    merged map-side before the shuffle, so repeated rows never cross the
    network twice. With repeats, rows are first counted per (basket, item)
    map-side, so a pair repeated many times crosses the shuffle as one row
    and a busy basket's group holds its distinct items with their counts;
    the repeats are written out only in the final projection.
    """
    pairs = non_null_pairs(rows, basket_col, item_col)
    if keep_repeats:
        runs = pairs.groupBy(basket_col, item_col).agg(F.count(F.lit(1)).alias("_c"))
        grouped = runs.groupBy(basket_col).agg(
            F.sum("_c").cast("long").alias("n_rows"),
            F.array_sort(F.collect_list(F.struct(item_col, "_c"))).alias("_runs"))
        items = F.flatten(F.transform("_runs", lambda run: F.array_repeat(run[item_col], run["_c"].cast("int"))))
        return grouped.select(basket_col, "n_rows", items.alias("items"), F.size("_runs").cast("int").alias("n_items"))
    grouped = pairs.groupBy(basket_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set(item_col)).alias("items"))
    return grouped.withColumn("n_items", F.size("items").cast("int"))


def filter_baskets(baskets: DataFrame, more_than: int) -> DataFrame:
    """Baskets with strictly more than ``more_than`` raw rows."""
    return baskets.where(F.col("n_rows") > F.lit(more_than))


def basket_stats(rows: DataFrame, basket_col: str, item_col: str, more_than: int) -> DataFrame:
    """One row: n_rows, n_baskets, n_qualified (baskets with more than ``more_than`` rows), n_items.

    Per-basket and per-item aggregates are stacked and folded in one final
    aggregate; an empty input gives one row of zeros.
    """
    pairs = non_null_pairs(rows, basket_col, item_col)
    per_basket = pairs.groupBy(basket_col).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("b").alias("kind"), "n")
    per_item = pairs.select(item_col).distinct().select(F.lit("i").alias("kind"), F.lit(0).cast("long").alias("n"))
    both = per_basket.unionByName(per_item)
    is_basket = F.col("kind") == "b"
    return both.agg(
        F.coalesce(F.sum(F.when(is_basket, F.col("n"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.when(is_basket, 1)).cast("long").alias("n_baskets"),
        F.count(F.when(is_basket & (F.col("n") > more_than), 1)).cast("long").alias("n_qualified"),
        F.count(F.when(~is_basket, 1)).cast("long").alias("n_items"),
    )


def basket_size_histogram(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """(n_rows, n_items, n_users): how many baskets have each raw size and distinct size."""
    pairs = non_null_pairs(rows, basket_col, item_col)
    per_item = pairs.groupBy(basket_col, item_col).agg(F.count(F.lit(1)).alias("c"))
    per_basket = per_item.groupBy(basket_col).agg(
        F.sum("c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_items"))
    return per_basket.groupBy("n_rows", "n_items").agg(F.count(F.lit(1)).alias("n_users"))


def assign_chunks(baskets: DataFrame, key_col: str, n_chunks: int) -> DataFrame:
    """Add ``chunk_id`` from the md5 of the basket key (independent of partitioning)."""
    return baskets.withColumn("chunk_id", md5_chunk(F.col(key_col), n_chunks))


def chunk_count_metrics(key_col: str, n_chunks: int) -> list[Column]:
    """Aggregates counting the baskets of each chunk, to be observed while the baskets are written."""
    chunk = md5_chunk(F.col(key_col), n_chunks)
    return [F.count(F.when(chunk == c, 1)).alias(f"chunk_{c}") for c in range(n_chunks)]


def observed_chunk_sizes(observed: dict, n_chunks: int) -> dict[int, int]:
    """Baskets per non-empty chunk from the observed ``chunk_count_metrics``, as :func:`chunk_sizes` gives."""
    sizes = {c: int(observed[f"chunk_{c}"]) for c in range(n_chunks)}
    return {c: n for c, n in sizes.items() if n}


def chunk_sizes(chunked: DataFrame) -> dict[int, int]:
    """Baskets per chunk, collected to the driver (at most one row per chunk)."""
    return {row["chunk_id"]: row["count"] for row in chunked.groupBy("chunk_id").count().collect()}
