"""Item ratings without the strictness or leniency of the people who gave them.

A rating is taken as the overall mean plus what its rater adds and what its
item adds. Both additions are drawn towards zero, so that few ratings move them
less than many. Finding them means solving one linear system, which conjugate
gradients do here: every step is two joins and sums over the distinct
(rater, item) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

# Solved when this sum of squares is left; no item would then move by more than a billionth.
SOLVED = 1e-18
MAX_STEPS = 500


def _returned(cells: DataFrame, given: DataFrame) -> DataFrame:
    """(item, back): what each item gets back when its raters hold ``given``, once for every rating."""
    return cells.join(given, "rater").groupBy("item").agg(F.sum(F.col("n") * F.col("given")).alias("back"))


def adjusted_means(ratings: DataFrame, rater_col: str, item_col: str, stars_col: str, pull: float,
                   workspace: Workspace) -> DataFrame:
    """(item, n, mean, adjusted): each item's plain mean and its mean without its raters' leniency.

    The additions ``a`` of raters and ``b`` of items minimise the sum of
    ``(stars - overall mean - a - b)^2`` plus ``pull`` times all their squares;
    ``adjusted`` is the overall mean plus ``b``. Every row counts as one rating.
    Rows with a null are ignored.

    The raters' part is eliminated, so that only items have unknowns. Each step
    writes one row per item and measures the error in the same pass.
    """
    rows = ratings.select(F.col(rater_col).alias("rater"), F.col(item_col).alias("item"),
                          F.col(stars_col).cast("double").alias("stars")).dropna()
    cells, totals = workspace.save_observed(
        rows.groupBy("rater", "item").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")), "ratings",
        F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    overall = totals["stars"] / totals["n"] if totals["n"] else 0.0
    excess = F.sum(F.col("stars") - F.col("n") * F.lit(overall))
    raters = workspace.save(
        cells.groupBy("rater").agg((F.sum("n") + F.lit(pull)).alias("weight"), excess.alias("excess")), "raters")
    items = workspace.save(
        cells.groupBy("item").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"), excess.alias("excess")), "items")

    given = raters.select("rater", (F.col("excess") / F.col("weight")).alias("given"))
    cells = workspace.save(cells.join(raters.select("rater", "weight"), "rater").select("rater", "item", "n", "weight"), "cells")
    error = F.col("excess") - F.col("back")
    weight = F.col("n") + F.lit(pull)
    state = items.join(_returned(cells, given), "item").select(
        "item", weight.alias("weight"), F.lit(0.0).alias("b"), error.alias("error"), (error / weight).alias("value"))
    for step in range(MAX_STEPS):
        given = cells.join(state.select("item", "value"), "item").groupBy("rater").agg(
            (F.sum(F.col("n") * F.col("value")) / F.first("weight")).alias("given"))
        moved = F.col("weight") * F.col("value") - F.col("back")
        state, sums = workspace.save_observed(
            state.join(_returned(cells, given), "item").select("*", moved.alias("moved")), f"step-{step}",
            F.sum(F.col("error") * F.col("error") / F.col("weight")).alias("left"),
            F.sum(F.col("error") * F.col("value")).alias("along"),
            F.sum(F.col("value") * F.col("moved")).alias("curve"),
            F.sum(F.col("error") * F.col("moved") / F.col("weight")).alias("cross"),
            F.sum(F.col("moved") * F.col("moved") / F.col("weight")).alias("square"))
        left = sums["left"] or 0.0
        if left <= SOLVED:
            break
        length = sums["along"] / sums["curve"]
        remaining = max(left - 2 * length * sums["cross"] + length ** 2 * sums["square"], 0.0)
        after = F.col("error") - F.lit(length) * F.col("moved")
        state = state.select(
            "item", "weight", (F.col("b") + F.lit(length) * F.col("value")).alias("b"), after.alias("error"),
            (after / F.col("weight") + F.lit(remaining / left) * F.col("value")).alias("value"))
    else:
        raise RuntimeError(f"ratings not solved in {MAX_STEPS} steps: a squared error of {left} is left")
    return items.join(state.select("item", "b"), "item").select(
        "item", "n", (F.col("stars") / F.col("n")).alias("mean"), (F.lit(overall) + F.col("b")).alias("adjusted"))
