"""Similarity, groups, sequences and recommendations against plain Python on small made-up reviews."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.components import linked_groups
from basketry.operators.nearest import Together, best_products
from basketry.operators.sequences import frequent_sequences
from basketry.operators.similarity import most_similar, similar_members
from basketry.operators.taste import unseen_favourites
from basketry.sources.storage import Workspace

ROWS = "user string, item string, extra int"


def random_holdings(seed: int, users: int, items: int) -> dict[str, set[str]]:
    """Users with a few items each, most of them also holding one item that everybody likes."""
    choose = random.Random(seed)
    return {f"u{n}": {f"i{choose.randrange(items)}" for _ in range(choose.randint(1, 6))}
            | ({"popular"} if choose.random() < 0.7 else set()) for n in range(users)}


def as_rows(spark, held: dict[str, set[str]]):
    rows = [(user, item, n) for user, items in held.items() for n, item in enumerate(sorted(items))]
    return spark.createDataFrame(rows + rows[:5] + [(None, "i1", 0), ("u1", None, 0)], ROWS).repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_most_similar_items(spark, seed):
    held = random_holdings(seed, 60, 15)
    members = defaultdict(set)
    for user, items in held.items():
        for item in items:
            members[item].add(user)
    expected = set()
    for item, users in members.items():
        others = [(-Fraction(len(users & also), len(users | also)), other, len(users & also))
                  for other, also in members.items() if other != item and users & also]
        expected |= {(item, n, other, common, -float(share))
                     for n, (share, other, common) in enumerate(sorted(others)[:4], 1)}
    found = most_similar(as_rows(spark, held), "item", "user", 4, Workspace(spark, "similar"))
    assert set(map(tuple, found.collect())) == expected


def groups_of(links: list[tuple]) -> dict:
    """Smallest node of the group of every linked node, by merging sets."""
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= {node: joined for node in joined}
    return {node: (min(nodes), len(nodes)) for node, nodes in group.items()}


@pytest.mark.parametrize("min_common, share", [(3, Fraction(1, 2)), (1, Fraction(1, 3)), (2, Fraction(9, 10))])
def test_groups_of_similar_members(spark, min_common, share):
    held = random_holdings(3, 120, 9)
    links = [(a, b) for a, b in combinations(held, 2)
             if len(held[a] & held[b]) >= max(min_common, share * len(held[a] | held[b]))]
    found = similar_members(as_rows(spark, held), "user", "item", min_common, share, Workspace(spark, "groups"))
    assert {r["member"]: (r["group_id"], r["group_size"]) for r in found.collect()} == groups_of(links)


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(n, n + 1) for n in range(60)], [(0, n) for n in range(1, 40)], [(99, n) for n in range(40)],
    [(n, (n * 7) % 50) for n in range(50)], [(5, 3), (3, 5), (5, 3), (8, 8), (9, 8)],
], ids=["none", "loop", "chain", "hub", "late hub", "cycles", "repeats"])
def test_linked_groups(spark, links):
    found = linked_groups(spark.createDataFrame([*links, (None, 4)], "a int, b int"), Workspace(spark, "links"))
    assert {r["node"]: (r["group_id"], r["group_size"]) for r in found.collect()} == groups_of(links)


def holds(visits: list[tuple[int, str]], sequence: tuple[str, ...]) -> bool:
    after = -1
    for item in sequence:
        times = [time for time, seen in visits if seen == item and time > after]
        if not times:
            return False
        after = min(times)
    return True


def test_frequent_sequences(spark):
    choose = random.Random(4)
    visits = {f"u{n}": [(choose.randrange(6), choose.choice("abc")) for _ in range(choose.randint(1, 7))]
              for n in range(40)}
    expected = {}
    for length in range(1, 7):
        for sequence in product("abc", repeat=length):
            support = sum(holds(seen, sequence) for seen in visits.values())
            if support >= 5:
                expected[sequence] = support
    rows = [(user, item, time) for user, seen in visits.items() for time, item in seen]
    events = spark.createDataFrame(rows + rows[:9] + [(None, "a", 1), ("u1", "a", None)], "user string, item string, at int")
    found = frequent_sequences(events, "user", "item", "at", 5, Workspace(spark, "sequences"))
    assert {tuple(r["sequence"]): r["support"] for r in found.collect()} == expected
    assert max(map(len, expected)) >= 3
    assert frequent_sequences(events, "user", "item", "at", 999, Workspace(spark, "sequences")).count() == 0


def test_recommendations_follow_taste(spark):
    """Two made-up crowds like different halves of the items and dislike the other half."""
    choose = random.Random(6)
    rows = []
    for n in range(80):
        for item in choose.sample(range(20), 9):
            rows.append((f"u{n}", f"i{item}", 5 if item % 2 == n % 2 else 1))
    rows += [("all", f"i{n}", 4) for n in range(17)] + [(None, "i1", 5), ("u1", None, 5), ("u1", "i19", None)]
    ratings = spark.createDataFrame(rows, "user string, item string, stars int")
    found = unseen_favourites(ratings, "user", "item", "stars", 4, Workspace(spark, "taste")).collect()
    seen = {(user, item) for user, item, _ in rows}
    assert not seen & {(r["user"], r["item"]) for r in found}
    ranks = defaultdict(list)
    for r in found:
        ranks[r["user"]].append(r["rank"])
    assert all(sorted(given) == list(range(1, 1 + min(4, 20 - sum(user == u for u, i in seen if i))))
               for user, given in ranks.items()) and len(ranks) == 81
    right = [int(r["item"][1:]) % 2 == int(r["user"][1:]) % 2 for r in found if r["user"] != "all" and r["rank"] == 1]
    assert sum(right) / len(right) > 0.9


def test_no_ratings(spark):
    none = spark.createDataFrame([], "user string, item string, stars int").where(F.lit(True))
    assert unseen_favourites(none, "user", "item", "stars", 4, Workspace(spark, "taste")).count() == 0


def test_best_products_equal_all_pairs(spark):
    """Made-up vectors of very different lengths; most items can't be among the best and are never scored."""
    draw = np.random.default_rng(4)
    users, items = (draw.normal(size=(n, 6)).astype("f4") * draw.lognormal(0, 1.5, (n, 1)).astype("f4") for n in (700, 9000))
    users[5] = 0
    known = [(int(u), int(i)) for u, i in zip(draw.integers(0, 700, 9000), np.argsort(-np.linalg.norm(items, axis=1)), strict=True)]
    tables = [spark.createDataFrame([(n, v) for n, v in enumerate(m.tolist())], "id int, features array<float>")
              for m in (users, items)]
    found = best_products(*tables, spark.createDataFrame(known, "user_no int, item_no int"), 10).collect()
    scores = users.astype("f8") @ items.T.astype("f8")
    scores[tuple(np.array(known).T)] = -np.inf
    best = -np.sort(-scores, axis=1)[:, :10]
    assert len({(r["user_no"], r["item_no"]) for r in found}) == len(found) == 7000 and not {
        (r["user_no"], r["item_no"]) for r in found} & set(known)
    for r in found:
        assert r["score"] == pytest.approx(scores[r["user_no"], r["item_no"]], rel=1e-4, abs=1e-5)
        assert r["score"] == pytest.approx(best[r["user_no"], r["rank"] - 1], rel=1e-4, abs=1e-5)


def test_few_items_are_scored():
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(100_000, 8)) * draw.lognormal(0, 1, (100_000, 1))).astype("f4")
    together = Together(np.arange(50), (vectors[:1] + 0.01 * draw.normal(size=(50, 8))).astype("f4"), [np.zeros(0, int)] * 50, 10)
    scored, score = [], together._score
    together._score = lambda items, found: (scored.append(len(items)), score(items, found))
    together.search(np.arange(100_000), vectors, vectors @ together.centre, np.linalg.norm(vectors, axis=1))
    assert sum(scored) < 5_000
