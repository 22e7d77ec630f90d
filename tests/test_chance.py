"""Pairs beyond chance against baskets shuffled many times, and ratings against a direct solution."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from basketry.operators.chance import pairs_beyond_chance
from basketry.operators.leniency import adjusted_means
from basketry.sources.storage import Workspace


def shuffled_support(baskets: list[set[int]], n_items: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of all pairs' support while baskets keep trading the items that only one of two holds."""
    choose, held = random.Random(5), [set(basket) for basket in baskets]
    seen = []
    for turn in range(rounds + 10):
        for _ in range(3 * len(held)):
            one, other = choose.sample(range(len(held)), 2)
            common, mine = held[one] & held[other], held[one] - held[other]
            pool = list(held[one] ^ held[other])
            choose.shuffle(pool)
            held[one], held[other] = common | set(pool[:len(mine)]), common | set(pool[len(mine):])
        table = np.zeros((len(held), n_items))
        for row, basket in enumerate(held):
            table[row, list(basket)] = 1
        if turn >= 10:
            seen.append(table.T @ table)
    return np.mean(seen, axis=0), np.std(seen, axis=0)


def test_chance_equals_shuffling(spark):
    choose = random.Random(3)
    weights = [1 / (n + 2) for n in range(40)]
    baskets = [set(choose.choices(range(40), weights, k=choose.randint(1, 9))) | ({0} if choose.random() < 0.5 else set())
               for _ in range(250)]
    for basket in baskets[:15]:
        basket |= {30, 31}
    rows = [(f"b{n}", [f"i{item:02d}" for item in sorted(basket)]) for n, basket in enumerate(baskets)]
    found = pairs_beyond_chance(spark.createDataFrame(rows, "basket string, items array<string>"), "basket", 4,
                                Workspace(spark, "chance")).collect()
    mean, deviation = shuffled_support(baskets, 40, 400)
    support = {(a, b): n for a, b in combinations(range(40), 2)
               if (n := sum({a, b} <= basket for basket in baskets)) >= 4}
    pairs = {(int(r["item_a"][1:]), int(r["item_b"][1:])): r for r in found}
    assert {pair: r["support"] for pair, r in pairs.items()} == support
    wrong = [pair for pair, r in pairs.items() if abs(r["expected"] - mean[pair]) > 0.3 + 0.1 * mean[pair]
             or abs(r["spread"] - deviation[pair]) > 0.1 + 0.2 * deviation[pair]]
    assert len(wrong) <= len(pairs) / 100
    assert pairs[30, 31]["beyond_chance"]
    assert sum(r["beyond_chance"] for r in found) < len(found) / 10


def test_items_in_every_basket_meet_by_chance(spark):
    rows = [(f"b{n}", ["everywhere", "usual"] if n % 2 else ["everywhere"]) for n in range(20)]
    found = pairs_beyond_chance(spark.createDataFrame(rows, "basket string, items array<string>"), "basket", 4,
                                Workspace(spark, "chance")).first()
    assert found["support"] == 10 and not found["beyond_chance"]
    assert found["expected"] == pytest.approx(10, abs=0.3) and found["spread"] < 0.1


RATINGS = "rater string, item string, stars int"


def test_adjusted_means_minimise_the_penalised_error(spark):
    choose = random.Random(8)
    rows = [(f"r{choose.randrange(30)}", "hot" if choose.random() < 0.3 else f"i{choose.randrange(12)}",
             choose.randint(1, 5)) for _ in range(300)]
    raters, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(raters) + len(items)))
    for n, (rater, item, _) in enumerate(rows):
        design[n, raters.index(rater)] = design[n, len(raters) + items.index(item)] = 1
    stars = np.array([r[2] for r in rows], float)
    solved = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    broken = [(None, "i1", 5), ("r1", None, 5), ("r1", "i1", None)]
    found = adjusted_means(spark.createDataFrame(rows + broken, RATINGS), "rater", "item", "stars", 5,
                           Workspace(spark, "ratings")).collect()
    assert {r["item"]: r["n"] for r in found} == {item: sum(r[1] == item for r in rows) for item in items}
    for r in found:
        assert r["mean"] == pytest.approx(np.mean([row[2] for row in rows if row[1] == r["item"]]))
        assert r["adjusted"] == pytest.approx(stars.mean() + solved[len(raters) + items.index(r["item"])], abs=1e-7)


def test_equal_ratings_stay_and_no_ratings_give_no_rows(spark):
    same = spark.createDataFrame([("a", "x", 4), ("b", "x", 4), ("a", "y", 4)], RATINGS)
    found = adjusted_means(same, "rater", "item", "stars", 5, Workspace(spark, "ratings")).collect()
    assert sorted((r["item"], r["adjusted"]) for r in found) == [("x", 4.0), ("y", 4.0)]
    assert not adjusted_means(same.limit(0), "rater", "item", "stars", 5, Workspace(spark, "ratings")).collect()
