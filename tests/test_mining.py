"""Miners: fixed cases, agreement with brute force, and laws of frequent itemsets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.operators.mining import apriori, fpgrowth, frequent_levels, son, son_candidates
from basketry.sources.reports import son_report
from basketry.sources.storage import Workspace
from tests.helpers import as_support_map, baskets_of, brute_force_frequent

X1 = "u1: a b c; u2: a b; u3: a c; u4: a b c; u5: b d"


def test_user_orientation(spark):
    baskets = baskets_of(spark, X1)
    found = as_support_map(apriori(baskets, 2, Workspace(spark, "t-x1"), key_col="user_id"))
    assert found == {("a",): 4, ("b",): 4, ("c",): 3, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 2,
                     ("a", "b", "c"): 2}


def test_business_orientation(spark):
    baskets = baskets_of(spark, X1, "business_id", "user_id")
    _, frequent = son(baskets, 2, Workspace(spark, "t-x1b"), key_col="business_id")
    assert as_support_map(frequent) == {
        ("u1",): 3, ("u2",): 2, ("u3",): 2, ("u4",): 3, ("u5",): 2, ("u1", "u2"): 2, ("u1", "u3"): 2,
        ("u1", "u4"): 3, ("u2", "u4"): 2, ("u3", "u4"): 2, ("u1", "u2", "u4"): 2, ("u1", "u3", "u4"): 2}


def test_caller_chunks_and_report(spark):
    baskets = baskets_of(spark, X1).withColumn(
        "chunk", F.when(F.col("user_id").isin("u1", "u2", "u3"), 0).otherwise(1))
    ws = Workspace(spark, "t-report")
    candidates, chunks = son_candidates(baskets, 2, ws, key_col="user_id", chunk_col="chunk")
    assert chunks == {0: (3, 2), 1: (2, 1)}
    _, frequent = son(baskets, 2, ws.child("son"), key_col="user_id", chunk_col="chunk")
    lines = [r["line"] for r in son_report(candidates, frequent).orderBy("line_no").collect()]
    assert "\n".join(lines) == (
        "Candidates:\n"
        "('a'),('b'),('c'),('d')\n\n"
        "('a', 'b'),('a', 'c'),('b', 'c'),('b', 'd')\n\n"
        "('a', 'b', 'c')\n\n"
        "Frequent Itemsets:\n"
        "('a'),('b'),('c')\n\n"
        "('a', 'b'),('a', 'c'),('b', 'c')\n\n"
        "('a', 'b', 'c')")


def test_multi_character_items_are_not_split(spark):
    baskets = baskets_of(spark, "u1: 1 2; u2: 1 2; u3: 12 12")
    for miner in ("apriori", "son", "fpgrowth"):
        ws = Workspace(spark, f"t-x3-{miner}")
        if miner == "apriori":
            result = apriori(baskets, 2, ws, key_col="user_id")
        elif miner == "son":
            result = son(baskets, 2, ws, key_col="user_id")[1]
        else:
            result = fpgrowth(baskets, 2, ws)
        assert as_support_map(result) == {("1",): 2, ("2",): 2, ("1", "2"): 2}, miner


def test_absolute_threshold_is_exact(spark):
    spec = "; ".join([f"p{i}: a z" for i in range(7)] + [f"q{i}: z" for i in range(18)])
    baskets = baskets_of(spark, spec)
    assert as_support_map(fpgrowth(baskets, 7, Workspace(spark, "t-x4"))) == {
        ("a",): 7, ("z",): 25, ("a", "z"): 7}


def test_empty_and_invalid_thresholds(spark):
    baskets = baskets_of(spark, X1)
    ws = Workspace(spark, "t-x9")
    assert apriori(baskets, 6, ws, key_col="user_id").count() == 0
    assert son(baskets, 6, ws.child("son"), key_col="user_id")[1].count() == 0
    assert fpgrowth(baskets, 6, ws.child("fp")).count() == 0
    empty = baskets.where(F.lit(False))
    assert son(empty, 2, ws.child("empty"), key_col="user_id")[1].count() == 0
    assert fpgrowth(empty, 2, ws.child("empty-fp")).count() == 0
    with pytest.raises(ValueError):
        apriori(baskets, 0, ws.child("zero"), key_col="user_id")
    with pytest.raises(ValueError):
        son(baskets, 0, ws.child("zero-son"), key_col="user_id")


def _random_spec(seed: int, n_baskets: int = 40, n_items: int = 9) -> tuple[str, list[set[str]]]:
    rng = random.Random(seed)
    items = [f"i{k}" for k in range(n_items)] + ["I0", "i0 ", "100", "98"]
    spec, sets = [], []
    for b in range(n_baskets):
        chosen = rng.sample(items, rng.randint(1, 6))
        repeated = chosen + rng.sample(chosen, min(2, len(chosen)))
        spec.append(f"u{b}: " + " ".join(x.replace(" ", "_") for x in repeated))
        sets.append({x.replace(" ", "_") for x in chosen})
    return "; ".join(spec), sets


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miners_agree_with_brute_force(spark, seed):
    spec, sets = _random_spec(seed)
    baskets = baskets_of(spark, spec)
    expected = brute_force_frequent(sets, 4)
    ws = Workspace(spark, f"t-diff-{seed}")
    assert as_support_map(apriori(baskets, 4, ws, key_col="user_id")) == expected
    assert as_support_map(son(baskets, 4, ws.child("son"), key_col="user_id")[1]) == expected
    assert as_support_map(son(baskets, 4, ws.child("son-lw"), key_col="user_id", local_miner="levelwise",
                              verify="levelwise")[1]) == expected
    assert as_support_map(fpgrowth(baskets, 4, ws.child("fp"))) == expected


def test_laws(spark):
    spec, sets = _random_spec(11, n_baskets=60)
    baskets = baskets_of(spark, spec)
    ws = Workspace(spark, "t-laws")
    low = as_support_map(apriori(baskets, 3, ws, key_col="user_id"))
    high = as_support_map(apriori(baskets, 6, ws.child("high"), key_col="user_id"))
    assert set(high) <= set(low)
    for itemset, support in low.items():
        for k in range(len(itemset)):
            subset = itemset[:k] + itemset[k + 1:]
            if subset:
                assert low[subset] >= support
    candidates, _ = son_candidates(baskets, 3, ws.child("cand"), key_col="user_id")
    assert set(low) <= {tuple(r["itemset"]) for r in candidates.collect()}
    for n_chunks in (1, 3):
        again = son(baskets, 3, ws.child(f"chunks-{n_chunks}"), key_col="user_id", n_chunks=n_chunks)[1]
        assert as_support_map(again) == low
    shuffled = baskets.repartition(7)
    assert as_support_map(apriori(shuffled, 3, ws.child("shuffled"), key_col="user_id")) == low


def test_grouped_thresholds(spark):
    spec, sets = _random_spec(5)
    baskets = baskets_of(spark, spec).withColumn("g", F.when(F.col("user_id") < "u2", "x").otherwise("y")) \
        .withColumn("t", F.when(F.col("g") == "x", F.lit(2)).otherwise(F.lit(5)))
    rows = baskets.select("g", "items", "t").collect()
    result = frequent_levels(baskets, Workspace(spark, "t-groups"), key_col="user_id", threshold_col="t",
                             group_cols=["g"])
    by_group = {}
    for r in result.collect():
        by_group.setdefault(r["g"], {})[tuple(r["itemset"])] = r["support"]
    for g in ("x", "y"):
        members = [set(r["items"]) for r in rows if r["g"] == g]
        threshold = next(r["t"] for r in rows if r["g"] == g)
        assert by_group.get(g, {}) == brute_force_frequent(members, threshold)


def test_one_basket_much_larger_than_the_others(spark):
    spec = "big: " + " ".join(f"i{k}" for k in range(12)) + "; u1: i0 i1 i2; u2: i0 i1; u3: i1 i2 i3"
    baskets = baskets_of(spark, spec)
    expected = brute_force_frequent([set(r["items"]) for r in baskets.collect()], 2)
    found = apriori(baskets, 2, Workspace(spark, "t-huge"), key_col="user_id", max_size=3)
    assert as_support_map(found) == {k: v for k, v in expected.items() if len(k) <= 3}


def test_empty_report_layout(spark):
    empty = spark.createDataFrame([], "itemset array<string>, size int")
    lines = [r["line"] for r in son_report(empty, empty).orderBy("line_no").collect()]
    assert lines == ["Candidates:", "", "", "Frequent Itemsets:", ""]
    one = spark.createDataFrame([(["a"], 1)], "itemset array<string>, size int")
    lines = [(r["line_no"], r["line"]) for r in son_report(one, empty).orderBy("line_no").collect()]
    assert lines == [(1, "Candidates:"), (2, "('a')"), (3, ""), (4, "Frequent Itemsets:"), (5, "")]
