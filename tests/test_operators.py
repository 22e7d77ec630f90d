"""Baskets, counting, comparison, ordering, derived itemsets and data-quality operators."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from basketry.operators import baskets as basket_ops
from basketry.operators import cleaning, postprocess
from basketry.operators.compare import compare_itemsets, common_itemsets, positional_matches
from basketry.operators.counting import count_support, item_counts, match_itemsets, pair_counts
from basketry.operators.mining import apriori
from basketry.operators.ordering import positions_within, with_rank
from basketry.sources.storage import Workspace
from tests.helpers import as_support_map, baskets_of, brute_force_frequent, interaction_frame


def test_duplicates_and_qualification(spark):
    rows = interaction_frame(spark, "u1: a a a; u2: a b; u3: b c d")
    baskets = basket_ops.build_baskets(rows, "user_id", "business_id")
    kept = {r["user_id"] for r in basket_ops.filter_baskets(baskets, 2).collect()}
    assert kept == {"u1", "u3"}
    counts = {r["business_id"]: (r["occurrences"], r["support"]) for r in item_counts(rows, "user_id", "business_id").collect()}
    assert counts["a"] == (4, 2)
    with_repeats = {r["user_id"]: r for r in basket_ops.build_baskets(rows, "user_id", "business_id", True).collect()}
    assert with_repeats["u1"]["items"] == ["a", "a", "a"] and with_repeats["u1"]["n_items"] == 1


def test_repeated_items_match_brute_force(spark):
    rows = [("u1", "b"), ("u1", " b"), ("u1", "b"), ("u1", "a"), ("u1", "b"), ("u2", "100"), ("u2", "98"),
            ("u2", "98"), ("u3", None), (None, "a"), ("u4", "z")]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    got = {r["user_id"]: (r["n_rows"], list(r["items"]), r["n_items"])
           for r in basket_ops.build_baskets(df, "user_id", "business_id", keep_repeats=True).collect()}
    want = {}
    for user, item in rows:
        if user is not None and item is not None:
            want.setdefault(user, []).append(item)
    assert got == {u: (len(items), sorted(items), len(set(items))) for u, items in want.items()}


def test_chunk_sizes_observed_while_saving(spark):
    from basketry.plans.common import saved_chunked_baskets

    rows = interaction_frame(spark, "; ".join(f"u{i}: a b{i % 3}" for i in range(40)) + "; u40: a a")
    ws = Workspace(spark, "t-chunks")
    for n_chunks in (1, 2, 5):
        baskets, n, sizes = saved_chunked_baskets(rows, "user_id", "business_id", ws.child(f"c{n_chunks}"), n_chunks)
        assert n == 41
        assert sizes == basket_ops.chunk_sizes(basket_ops.assign_chunks(baskets, "user_id", n_chunks))
    _, n, sizes = saved_chunked_baskets(rows, "user_id", "business_id", ws.child("qualified"), 2, more_than=5)
    assert (n, sizes) == (0, {})


def test_basket_stats_on_empty_input(spark):
    empty = spark.createDataFrame([], "user_id string, business_id string")
    assert tuple(basket_ops.basket_stats(empty, "user_id", "business_id", 5).first()) == (0, 0, 0, 0)


def test_pair_counts_brute_force(spark):
    spec = "u1: a b c; u2: a b; u3: a c; u4: a b c d; u5: b d; u6: d e"
    baskets = baskets_of(spark, spec)
    got = {(r["item_a"], r["item_b"]): r["support"] for r in pair_counts(baskets, "user_id", 2).collect()}
    sets = [set(r["items"]) for r in baskets.collect()]
    frequent = {i for i in "abcde" if sum(i in s for s in sets) >= 2}
    want = {}
    for s in sets:
        for a, b in combinations(sorted(s & frequent), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_containment_join(spark):
    baskets = baskets_of(spark, "u1: 1 2 x; u2: 12 x; u3: 1 2; u4: y")
    itemsets = spark.createDataFrame([(["12"],), (["2", "1"],), (["x"],), (["zz"],), (["1", "x", "2"],)],
                                     "itemset array<string>")
    pairs = {(r["user_id"], tuple(r["itemset"])) for r in match_itemsets(baskets, "user_id", itemsets).collect()}
    assert pairs == {("u2", ("12",)), ("u1", ("1", "2")), ("u3", ("1", "2")), ("u1", ("x",)), ("u2", ("x",)),
                     ("u1", ("1", "2", "x"))}
    support = {tuple(r["itemset"]): r["support"] for r in count_support(baskets, "user_id", itemsets).collect()}
    assert support == {("12",): 1, ("1", "2"): 2, ("x",): 2, ("zz",): 0, ("1", "2", "x"): 1}


def test_compare_positional_and_set(spark):
    left = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, ["c"]), (4, ["a", "b"])], "position long, itemset array<string>")
    right = spark.createDataFrame([(1, ["a"]), (2, ["c"]), (3, ["a", "b"])], "position long, itemset array<string>")
    assert tuple(compare_itemsets(left, right).first()) == (4, 3, 3, 1)
    assert {tuple(r["itemset"]) for r in common_itemsets(left, right).collect()} == {("a",), ("c",), ("a", "b")}
    assert [tuple(r) for r in positional_matches(left, right).collect()] == [(1, ["a"])]


def test_ranks_are_consecutive(spark):
    df = spark.range(0, 2000, 1, 7).select((F.col("id") * 7919 % 2000).alias("v"), (F.col("id") % 5).alias("g"))
    ranked = with_rank(df, [F.col("v")], Workspace(spark, "t-rank"))
    assert sorted((r["rank"], r["v"]) for r in ranked.collect()) == [(i + 1, i) for i in range(2000)]
    positioned = positions_within(df, "g", "v", Workspace(spark, "t-pos"))
    for g in range(5):
        values = sorted(r["v"] for r in positioned.where(F.col("g") == g).collect())
        positions = {r["v"]: r["position"] for r in positioned.where(F.col("g") == g).collect()}
        assert [positions[v] for v in values] == list(range(1, len(values) + 1))


def test_maximal_closed_and_rules(spark):
    spec = "u1: a b c; u2: a b; u3: a c; u4: a b c; u5: b d; u6: a b c d; u7: c d"
    baskets = baskets_of(spark, spec)
    frequent = apriori(baskets, 2, Workspace(spark, "t-post"), key_col="user_id")
    support = brute_force_frequent([set(r["items"]) for r in baskets.collect()], 2)
    maximal = {k for k in support if not any(set(k) < set(o) for o in support)}
    closed = {k for k in support if not any(set(k) < set(o) and support[o] == support[k] for o in support)}
    assert set(as_support_map(postprocess.maximal_itemsets(frequent))) == maximal
    assert set(as_support_map(postprocess.closed_itemsets(frequent))) == closed
    n = baskets.count()
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], round(r["confidence"], 9), round(r["lift"], 9))
             for r in postprocess.association_rules(frequent, n, 0.5).collect()}
    want = {}
    for z, sz in support.items():
        if len(z) < 2:
            continue
        for y in z:
            x = tuple(i for i in z if i != y)
            conf = sz / support[x]
            if conf >= 0.5:
                want[(x, y)] = (sz, round(conf, 9), round(conf * n / support[(y,)], 9))
    assert rules == want


def test_review_cleaning(spark):
    # Review and business records made up for the test.
    cols = "review_id string, user_id string, business_id string, stars int, useful int, funny int, cool int, text string, date timestamp"
    rows = [("r1", "u1", "b1", 5, 0, 0, 0, "t", None), ("r1", "u1", "b1", 5, 0, 0, 0, "t", None),
            ("r2", "u2", "zz", 3, 0, 0, 0, None, None), ("r3", "u3", None, None, 0, 0, 0, "", None)]
    reviews = spark.createDataFrame(rows, cols)
    businesses = spark.createDataFrame([("b1", "NV"), ("b1", "NV"), ("b2", "nv"), ("b3", " NV")],
                                       "business_id string, state string")
    assert {tuple(r) for r in cleaning.duplicate_reviews(reviews).collect()} == {("r1", 2)}
    assert cleaning.dedupe_reviews(reviews).count() == 3
    assert {tuple(r) for r in cleaning.orphan_reviews(reviews, businesses).collect()} == {("r2", "zz")}
    misses = {r["state"]: (r["n_businesses"], r["n_reviews"]) for r in
              cleaning.state_filter_misses(businesses, reviews).collect()}
    assert misses == {"nv": (1, 0), " NV": (1, 0)}
    conflicts = cleaning.business_record_conflicts(businesses)
    assert {tuple(r) for r in conflicts.collect()} == {("b1", 2, 1)}
    new = spark.createDataFrame([("r2", "u2", "b1", 4, 1, 0, 0, "edited", None)], cols)
    merged = cleaning.merge_by_key(cleaning.dedupe_reviews(reviews), new)
    again = cleaning.merge_by_key(merged, new)
    assert {(r["review_id"], r["source"]) for r in merged.collect()} == {("r1", "table"), ("r2", "drop"), ("r3", "table")}
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_extraction_multiplies_repeats(spark):
    from collections import Counter

    from basketry.plans.extraction import extract_interactions

    # Business and review records made up for the test.
    businesses = spark.createDataFrame([("b1", "NV"), ("b2", "AZ"), ("b3", "nv"), ("b4", None)],
                                       "business_id string, state string")
    reviews = spark.createDataFrame([("u1", "b1"), ("u1", "b1"), ("u2", "b1"), ("u2", "b2"), ("u3", "b3"),
                                     ("u3", "b4"), ("u4", "b9"), (None, "b1")], "user_id string, business_id string")
    nv = businesses.where(F.col("state") == "NV")
    rows = Counter(tuple(r) for r in extract_interactions(reviews, nv).collect())
    assert rows == Counter({("u1", "b1"): 2, ("u2", "b1"): 1})
    doubled = nv.unionByName(nv)
    rows = Counter(tuple(r) for r in extract_interactions(reviews, doubled).collect())
    assert rows == Counter({("u1", "b1"): 4, ("u2", "b1"): 2})
