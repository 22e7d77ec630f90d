"""Listings that describe the same place: similar names at the same spot or address.

Records are only compared when they share both a place and one of their rarest
pairs of neighbouring letters. Names that differ by few typing errors must share
such a pair, so nothing is missed, and a place that thousands of records name as
theirs, such as the centre of a city, isn't compared all with all. Records equal
in name and place are compared once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import linked_groups
from basketry.sources.storage import Workspace

EARTH_RADIUS_M = 6_371_000
MAX_DISTANCE_M = 150
# Names may differ by one edit in this many characters of the longer one.
CHARS_PER_EDIT = 5


def folded(text: Column) -> Column:
    """``text`` without accents, case and punctuation: lower-case words joined by single spaces."""
    normalize, category, other = unicodedata.normalize, unicodedata.category, re.compile(r"[\W_]+")

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        plain = lambda value: "".join(c for c in normalize("NFD", value) if category(c)[0] != "M").lower()
        return values.map(lambda value: None if value is None else other.sub(" ", plain(value)).strip())

    return fold(text)


def _letter_pairs(names: DataFrame) -> DataFrame:
    """(name, pair): for each distinct name the rarest of its letter pairs, one more than allowed edits can change.

    The n-th occurrence of a pair counts as a pair of its own, and the ends of a
    name count as letters. An edit changes at most two pairs. The longest name
    within reach allows an edit for every ``CHARS_PER_EDIT - 1`` characters.
    """
    edged = F.concat(F.lit("^"), F.col("name"), F.lit("$"))
    places = F.sequence(F.lit(1), F.length("name") + 1)
    pairs = (names.select("name").distinct()
             .select("name", F.explode(F.transform(places, lambda n: F.substring(edged, n, F.lit(2)))).alias("letters"))
             .groupBy("name", "letters").agg(F.count(F.lit(1)).alias("n"))
             .select("name", F.explode(F.transform(F.sequence(F.lit(1), F.col("n")),
                                                   lambda n: F.concat("letters", n.cast("string")))).alias("pair")))
    usual = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n_names"))
    ranked = F.array_sort(F.collect_list(F.struct("n_names", "pair")))
    kept = 2 * F.floor(F.length("name") / (CHARS_PER_EDIT - 1)) + 1
    return (pairs.join(usual, "pair").groupBy("name").agg(ranked.alias("ranked"))
            .select("name", F.explode(F.slice("ranked", F.lit(1), kept.cast("int"))).alias("r"))
            .select("name", F.col("r.pair").alias("pair")))


def _grid(everywhere_near: bool) -> Column:
    """Cells, two distances wide, of a grid through the globe: a record's own, or all that hold something near it."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    steps = [axis * EARTH_RADIUS_M / (2 * MAX_DISTANCE_M) for axis in axes]
    options = []
    for step in steps:
        own = F.floor(step)
        beside = F.when(step - own < 0.5, own - 1).otherwise(own + 1)
        options.append([own, beside] if everywhere_near else [own])
    return F.array(*[F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
                     for x in options[0] for y in options[1] for z in options[2]])


def _distance_m() -> Column:
    half = lambda c: F.pow(F.sin(F.radians(F.col(f"{c}_b") - F.col(f"{c}_a")) / 2), 2)
    chord = half("latitude") + F.cos(F.radians("latitude_a")) * F.cos(F.radians("latitude_b")) * half("longitude")
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _links(records: DataFrame, place: list[str], cells: tuple[Column, Column], near: Column, pairs: DataFrame,
           workspace: Workspace) -> DataFrame:
    """(a, b): listings with similar names at places for which ``near`` holds; ``cells`` narrow these down."""
    spots = workspace.save(records.dropna(subset=place).groupBy("name", *place).agg(F.min("listing").alias("owner")), "spots")
    sides = [spots.select("*", F.explode(cell).alias("cell")).join(pairs, "name")
             .select("cell", "pair", *[F.col(c).alias(f"{c}_{side}") for c in ("owner", "name", *place)])
             for side, cell in zip("ab", cells)]
    longest = F.greatest(F.length("name_a"), F.length("name_b"))
    alike = F.levenshtein("name_a", "name_b") * CHARS_PER_EDIT <= longest
    similar = (sides[0].join(sides[1], ["cell", "pair"])
               .where((F.abs(F.length("name_a") - F.length("name_b")) * CHARS_PER_EDIT <= longest)
                      & (F.col("owner_a") != F.col("owner_b")) & near & alike)
               .select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b")))
    copies = (records.join(spots, ["name", *place]).where(F.col("listing") != F.col("owner"))
              .select(F.col("listing").alias("a"), F.col("owner").alias("b")))
    return similar.unionByName(copies).distinct()


def same_places(records: DataFrame, workspace: Workspace) -> DataFrame:
    """(kind, listing_id, group_id, group_size) of listings joined by chains of matching records.

    ``records`` has ``kind``, ``listing_id``, ``name``, ``address``,
    ``postal_code``, ``latitude`` and ``longitude``; a listing may have several.
    Two records match when their names differ by at most a fifth of the longer
    one's length, and they lie within 150 m or share postal code and address.
    Names and addresses compare without accents, case and punctuation; nulls
    and empty ones match nothing. Listings without a match have no row.
    """
    known = workspace.save(
        records.select(F.struct("listing_id", "kind").alias("listing"), folded(F.col("name")).alias("name"),
                       F.when(F.col("address").isNotNull(), folded(F.col("address"))).alias("address"),
                       "postal_code", "latitude", "longitude")
        .where(F.col("name") != "").withColumn("address", F.expr("nullif(address, '')")).distinct(), "records")
    pairs = workspace.save(_letter_pairs(known), "letter-pairs")
    near = _links(known, ["latitude", "longitude"], (_grid(False), _grid(True)), _distance_m() <= MAX_DISTANCE_M, pairs,
                  workspace.child("near"))
    address = F.array(F.struct("postal_code", "address"))
    housed = _links(known, ["postal_code", "address"], (address, address), F.lit(True), pairs, workspace.child("address"))
    groups = linked_groups(workspace.save(near.unionByName(housed), "links"), workspace)
    return groups.select("node.kind", "node.listing_id", F.col("group_id.listing_id").alias("group_id"), "group_size")
