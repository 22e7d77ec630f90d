"""Sets that earn much together, against every set of every order."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from basketry.operators.revenue import earning_sets
from basketry.plans.sales import HIGH_REVENUE_BRAND_SETS_SQL, high_revenue_brand_sets
from basketry.sources.storage import Workspace
from tests.oracle import duckdb_rows

ROWS = "order int, brand string, revenue double"


@pytest.mark.parametrize("part", [3, 20, 400])
def test_earning_sets(spark, part):
    choose = random.Random(part)
    rows = [(choose.randrange(40), choose.choice("abcdefg"), float(choose.choice([0, 1, 5, 80]))) for _ in range(160)]
    orders: dict = defaultdict(lambda: defaultdict(float))
    for order, brand, revenue in rows:
        orders[order][brand] += revenue
    sets: dict = defaultdict(lambda: [0, 0.0])
    for brands in orders.values():
        for size in range(1, len(brands) + 1):
            for chosen in combinations(sorted(brands), size):
                sets[chosen][0] += 1
                sets[chosen][1] += sum(brands[brand] for brand in chosen)
    least = sum(row[2] for row in rows) / part
    expected = {chosen: (len(chosen), *found) for chosen, found in sets.items() if found[1] >= least}
    ignored = [(1, "a", None), (1, None, 5.0), (None, "a", 5.0), (1, "z", -1.0), (2, "z", float("nan")), (2, "z", float("inf"))]
    found = earning_sets(spark.createDataFrame(rows + ignored, ROWS), "order", "brand", "revenue", part, Workspace(spark, "sets"))
    assert {tuple(r["itemset"]): (r["size"], r["support"], r["revenue"]) for r in found.collect()} == expected


def test_a_set_can_earn_enough_when_none_of_its_parts_does(spark):
    rows = [(1, "a", 6.0), (1, "b", 6.0), (2, "c", 4.0), (3, "d", 4.0)]
    found = earning_sets(spark.createDataFrame(rows, ROWS), "order", "brand", "revenue", 2, Workspace(spark, "sets"))
    assert [tuple(r) for r in found.collect()] == [(["a", "b"], 2, 1, 12.0)]


def test_no_revenue_gives_no_sets(spark):
    for rows in ([], [(1, "a", 0.0)]):
        found = earning_sets(spark.createDataFrame(rows, ROWS), "order", "brand", "revenue", 2, Workspace(spark, "sets"))
        assert not found.collect()


def test_brand_sets_equal_reference_sql(spark, small_dir):
    found = {tuple(r[0]): tuple(r[1:]) for r in high_revenue_brand_sets(spark, small_dir).collect()}
    expected = {tuple(row[0]): row[1:] for row in duckdb_rows(small_dir, HIGH_REVENUE_BRAND_SETS_SQL)}
    assert found.keys() == expected.keys() and expected
    for brands, row in found.items():
        assert row == pytest.approx(expected[brands])
