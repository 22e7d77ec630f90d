"""Approximate statistics stay within their stated error against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from basketry.operators import approx
from basketry.operators.mining import apriori
from basketry.plans import analysis, basket_jobs
from basketry.sources.tables import read_table


def test_distinct_counts_within_ten_percent(spark, medium_dir):
    reviews = read_table(spark, medium_dir, "reviews", ["business_id", "user_id"])
    got = {r["business_id"]: r["approx_users"] for r in analysis.approx_distinct_reviewers(spark, medium_dir).collect()}
    exact = {r["business_id"]: r["n"] for r in reviews.where("business_id is not null and user_id is not null")
             .groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_sketch_path_for_large_groups(spark):
    rows = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 9001).cast("string").alias("v"))
    got = {r["g"]: r["approx"] for r in approx.approx_distinct(rows, "g", "v").collect()}
    for g in range(3):
        exact = len({i % 9001 for i in range(g, 20000, 3)})
        assert abs(got[g] - exact) <= 0.1 * exact


def test_heavy_hitters_bounds(spark, medium_dir):
    reviews = read_table(spark, medium_dir, "reviews", ["business_id"]).where("business_id is not null")
    total = reviews.count()
    counts = {r["business_id"]: r["count"] for r in reviews.groupBy("business_id").count().collect()}
    got = {r["business_id"]: r["approx_rows"] for r in analysis.approx_top_items(spark, medium_dir).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def test_quantiles_are_observed_values_near_their_rank(spark, medium_dir):
    sizes = sorted(r["n_rows"] for r in basket_jobs.baskets_by_user(spark, medium_dir).select("n_rows").collect())
    n = len(sizes)
    for row in analysis.approx_basket_size_quantiles(spark, medium_dir).collect():
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, v in enumerate(sizes) if v == row["value"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sampled_itemsets_are_truly_frequent(spark, medium_dir):
    found = analysis.sampled_frequent_itemsets(spark, medium_dir).collect()
    baskets, s, ws, key = _user_baskets(spark, medium_dir)
    exact = {tuple(r["itemset"]): r["support"] for r in apriori(baskets, s, ws, key_col=key).collect()}
    assert found
    for r in found:
        assert exact[tuple(r["itemset"])] == r["support"]
        assert r["sample_support"] <= r["support"]
    # Recall on these tables is about 0.95 (half the baskets, threshold lowered to 0.8 of scale).
    assert len({tuple(r["itemset"]) for r in found}) >= 0.85 * len(exact)


def _user_baskets(spark, data_dir):
    from basketry.plans.common import interaction_rows, saved_baskets, user_support, workspace

    ws = workspace(spark, "t-sampled")
    baskets, n = saved_baskets(interaction_rows(spark, data_dir), "user_id", "business_id", ws)
    return baskets, user_support(n), ws.child("mine"), "user_id"
