"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to take documents
that meet the targets, with no document above a highest number of copies, the
mix stays closest to the corpus in relative entropy. Its dual has one variable
per source, the tilt: a document of ``size`` words is taken ``exp(tilt * size)``
times. Newton steps find all tilts together; the sums of each step are one
aggregation over the documents' sizes. Rates are then rounded into whole copies
so that a source's words follow its target from the longest documents to the
shortest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import ship_package
from basketry.operators.ordering import with_rank
from basketry.sources.storage import Workspace

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
TOLERANCE = 1e-6
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, workspace: Workspace, weights: tuple[int, ...] = WEIGHTS,
                   cap: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: shares of all words by weight, none above ``cap`` times its source.

    Weights repeat over the sources in code point order, null last. What a
    capped source leaves is shared among the others by weight, until no target
    is above its cap. Only sums over the sources reach the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_rank(totals, [F.col("source").asc_nulls_last()], workspace, "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = workspace.save(ranked.select("source", "source_size", weight.alias("weight")), "weights")
    limit, level, last = cap * F.col("source_size"), 0.0, None
    while level != last:
        capped, last = F.col("weight") * F.lit(level) > limit, level
        sums = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(capped, limit)).alias("taken"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        if sums["weight"]:
            level = (sums["all"] - (sums["taken"] or 0)) / sums["weight"]
    return sources.select("source", "source_size",
                          F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))


def tilted_rate(tilt: str = "tilt", size: str = "size") -> Column:
    return F.least(F.exp(F.col(tilt) * F.col(size)), F.lit(float(MAX_COPIES)))


def source_tilts(groups: DataFrame, targets: DataFrame, workspace: Workspace) -> DataFrame:
    """``source`` and ``tilt``, for which the words taken of ``groups`` (``source``, ``size``, ``n``) meet ``targets``.

    Each step sums the words taken (the dual's gradient) and their derivative
    (its Hessian) by source, and solves for the logarithm of the target. The
    tilt's bounds narrow with every step; their middle replaces a step that
    leaves them.
    """
    most = math.log(MAX_COPIES)
    share = F.log(F.try_divide("target", "source_size"))
    tilts = targets.select(
        "source", "target", F.when(F.col("target") >= MAX_COPIES * F.col("source_size"), most).otherwise(0.0).alias("tilt"),
        F.least(share, F.lit(0.0)).alias("low"), F.when(share > 0, most).otherwise(0.0).alias("high"))
    state = ["target", "tilt", "low", "high"]
    rate, words = tilted_rate(), F.col("size") * F.col("n")
    missed, step = 1.0, 0
    while missed > TOLERANCE:
        sums = (groups.join(tilts, groups["source"].eqNullSafe(tilts["source"])).select(groups["*"], *state)
                .groupBy("source", *state).agg(
                    F.sum(words * rate).alias("taken"),
                    F.sum(F.when(rate < MAX_COPIES, words * F.col("size") * rate).otherwise(0.0)).alias("slope")))
        error = F.coalesce(F.abs(F.try_divide("taken", "target") - 1), F.lit(0.0))
        sums = (sums.withColumn("error", error)
                .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
                .withColumn("high", F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))))
        newton = F.col("tilt") + F.log(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        moved = F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        tilts, seen = workspace.save_observed(
            sums.select("source", "target", F.when(F.col("error") > TOLERANCE, moved).otherwise(F.col("tilt")).alias("tilt"),
                        "low", "high", "error"), f"step-{step}", F.max("error").alias("missed"))
        missed, step = seen["missed"] or 0.0, step + 1
    return tilts.select("source", "tilt")


def _rounded(frame: pd.DataFrame) -> pd.DataFrame:
    """Copies for each document size of one source: ``base`` for all and one more for the first ``more`` documents."""
    frame = frame.sort_values("size", ascending=False)
    base = np.floor(frame["rate"] + 1e-9).astype("int64")
    wanted, taken, more = 0.0, 0, []
    for size, n, part, whole in zip(frame["size"].tolist(), frame["n"].tolist(), (frame["rate"] - base).tolist(),
                                    base.tolist(), strict=True):
        wanted += part * size * n
        count = min(n, max(0, round((wanted - taken) / size))) if size and whole < MAX_COPIES else 0
        taken += count * size
        more.append(count)
    return frame[["source", "size", "first", "rate"]].assign(base=base, more=more)


def _mixed(docs: DataFrame, workspace: Workspace, weights: tuple[int, ...]) -> DataFrame:
    """The rows of :func:`mixed_documents` with their ``source`` and ``text_hash``."""
    ship_package(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size"))
    ranked = with_rank(sizes, [F.col("source").asc_nulls_last(), "size", F.xxhash64("doc_id"), "doc_id", "text_hash"],
                       workspace, "documents", "place")
    ranked = workspace.save(ranked, "ranked")
    targets = workspace.save(source_targets(ranked, workspace.child("targets"), weights), "targets")
    groups = workspace.save(
        ranked.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("place").alias("first")), "groups")
    tilts = source_tilts(groups, targets, workspace.child("tilts"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    plan = groups.join(tilts, same(groups, tilts)).select(groups["*"], tilted_rate().alias("rate"))
    plan = workspace.save(
        plan.groupBy("source").applyInPandas(
            _rounded, "source string, size long, first long, rate double, base long, more long"), "plan")
    plan = plan.join(targets, same(plan, targets)).select(plan["*"], "source_size", "target")
    copies = F.col("base") + F.when(F.col("place") - F.col("first") < F.col("more"), 1).otherwise(0)
    return (ranked.join(plan, same(ranked, plan) & (ranked["size"] == plan["size"]))
            .select("doc_id", ranked["source"], "text_hash", ranked["size"], "source_size", "target", "rate", copies.cast("long").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(docs: DataFrame, workspace: Workspace, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``.

    ``size`` counts words, ``taken`` the words that the mix takes, at most
    three times ``size``. ``rate`` is the tilted rate that ``copies`` rounds; it
    depends on the source and on ``size``. Null and empty texts have size 0 and
    are taken once. A null source is a source of its own. Which documents of one source and size get a further
    copy depends on a hash of their id, so reruns agree. Other columns are
    ignored.

    A source is handled as a list of its distinct document sizes, so a source
    or a group of copies with most rows is never gathered in one task.
    """
    return _mixed(docs, workspace, weights).drop("source", "text_hash")


def mixture(docs: DataFrame, workspace: Workspace, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as :func:`mixed_documents` says, or not at all.

    Rows of one id, source and text are one document, taken as often as all of
    them together. Rows that share only their id, or have none, are documents
    of their own. Texts are compared by 64-bit hashes.
    """
    copies = (_mixed(docs, workspace, weights).groupBy("doc_id", "source", "text_hash")
              .agg(F.sum("copies").alias("_copies")).where("_copies > 0"))
    different = docs.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "_text_hash"])
    taken = different.join(copies, different["doc_id"].eqNullSafe(copies["doc_id"])
                           & different["source"].eqNullSafe(copies["source"])
                           & (different["_text_hash"] == copies["text_hash"])).select(different["*"], "_copies")
    return taken.withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)
