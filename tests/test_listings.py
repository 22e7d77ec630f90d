"""Duplicate listings against a comparison of all pairs. All places are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from itertools import combinations

import pytest

from basketry.operators.listings import same_places
from basketry.sources.storage import Workspace
from tests.test_affinity import groups_of

RECORDS = ("kind string, listing_id string, name string, address string, postal_code string, latitude double, "
           "longitude double")


def plain(text: str | None) -> str:
    decomposed = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c))
    return re.sub(r"[\W_]+", " ", decomposed.lower()).strip()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def metres(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = [map(math.radians, place) for place in (a, b)]
    chord = (math.sin((lat_b - lat_a) / 2) ** 2
             + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(math.sqrt(chord))


def match(a, b) -> bool:
    names = plain(a[2]), plain(b[2])
    if not all(names) or 5 * edits(*names) > max(map(len, names)):
        return False
    near = None not in (*a[5:], *b[5:]) and metres(a[5:], b[5:]) <= 150
    return near or bool(a[4] is not None and a[4] == b[4] and plain(a[3]) and plain(a[3]) == plain(b[3]))


@pytest.mark.parametrize("latitude, longitude", [(36.1, -115.2), (-89.9995, 10.0), (0.0, 180.0)],
                         ids=["city", "pole", "date line"])
def test_groups_equal_all_pairs(spark, latitude, longitude):
    choose = random.Random(3)
    names = ["Café Blau", "CAFE BLAU", "Cafe Blue", "Joe's Diner", "Joes Diner", "Joe s  Dinner", "X", "x!", "Y", "", "...",
             "Grand Silver Basin Casino Buffet", "Grand Silver Basin Casino Bufet & Bar", None, "aaaaaaaa", "aaaaaaa"]
    step = 0.0011 / max(math.cos(math.radians(latitude)), 0.01)
    rows = []
    for n in range(170):
        east = longitude + choose.randrange(6) * step
        rows.append((choose.choice(["business", "submission"]), f"id{n % 150:03}", choose.choice(names),
                     choose.choice(["1 Main St.", "1 MAIN ST", "2 Main St", "", None]), choose.choice(["10000", "20000", None]),
                     choose.choice([latitude, latitude + 0.0011, latitude + 0.01, None]), east - 360 * (east > 180)))
    listing = lambda row: (row[1], row[0])
    links = [(listing(a), listing(b)) for a, b in combinations(rows, 2) if listing(a) != listing(b) and match(a, b)]
    expected = {(kind, number, group[0], size) for (number, kind), (group, size) in groups_of(links).items()}
    found = same_places(spark.createDataFrame(rows, RECORDS).repartition(3), Workspace(spark, "places"))
    assert expected and set(map(tuple, found.collect())) == expected


def test_no_listings(spark):
    assert same_places(spark.createDataFrame([], RECORDS), Workspace(spark, "places")).count() == 0
