"""Itemsets and rules over time against enumeration of all itemsets, on small made-up baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from basketry.operators.changes import compare_supports, rule_hits
from basketry.operators.mining import fpgrowth
from basketry.operators.postprocess import association_rules
from basketry.sources.storage import Workspace
from tests.helpers import baskets_of, brute_force_frequent


def made_up(seed: int, users: range) -> dict[str, set[str]]:
    choose = random.Random(seed)
    return {f"u{n}": set(choose.sample("abcde", choose.randint(1, 4))) for n in users}


def as_baskets(spark, held: dict[str, set[str]]):
    return baskets_of(spark, "; ".join(f"{user}: {' '.join(items)}" for user, items in held.items()))


def support(held, itemset) -> int:
    return sum(set(itemset) <= items for items in held.values())


def test_supports_before_and_after(spark):
    old = made_up(1, range(40))
    new = {user: items for user, items in old.items() if user not in ("u1", "u2")} | made_up(2, range(30, 55))
    before, after = as_baskets(spark, old), as_baskets(spark, new)
    found = compare_supports(fpgrowth(before, 9, Workspace(spark, "old")), fpgrowth(after, 11, Workspace(spark, "new")),
                             before, after, "user_id", Workspace(spark, "compare"))
    frequent = brute_force_frequent(list(old.values()), 9), brute_force_frequent(list(new.values()), 11)
    change = lambda itemset: "kept" if itemset in frequent[0] and itemset in frequent[1] else (
        "lost" if itemset in frequent[0] else "new")
    expected = {(itemset, len(itemset), support(old, itemset), support(new, itemset), change(itemset))
                for itemset in {*frequent[0], *frequent[1]}}
    assert {(tuple(r["itemset"]), *r[1:]) for r in found.collect()} == expected
    assert len({row[-1] for row in expected}) == 3


def test_rules_tested_on_later_rows(spark):
    held, later = made_up(3, range(50)), made_up(4, range(20, 70))
    baskets = as_baskets(spark, held)
    rules = association_rules(fpgrowth(baskets, 6, Workspace(spark, "rules")), len(held), 0.3)
    rows = [(user, item) for user, items in later.items() for item in items]
    found = rule_hits(baskets, "user_id", rules, spark.createDataFrame(rows + rows, "user_id string, business_id string"),
                      "business_id").collect()
    expected = Counter()
    for size in (1, 2, 3):
        for antecedent in combinations("abcde", size):
            for user, items in held.items():
                if set(antecedent) <= items:
                    expected.update((antecedent, item) for item in later.get(user, set()) - items)
    assert found and any(r["n_hits"] for r in found)
    assert all(r["n_hits"] == expected[tuple(r["antecedent"]), r["consequent"]] for r in found)
