"""Learned decision lists that tell low-quality texts by their statistics.

Sequential covering: a rule grows one threshold condition at a time on two
thirds of the labelled documents, is pruned on the last third, and the
documents it covers are set aside before the next rule grows. Every step is
one grouped count over a small table of statistics; the driver sees counts by
feature and threshold. The result is an ordered conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_statistics import text_statistics
from basketry.sources.storage import Workspace

MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95
_CUTS = [n / 20 for n in range(1, 20)]
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capitals_per_character": ("n_capitals", "word_chars"),
    "characters_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "repeated_lines_per_word": ("n_dup_lines", "n_words"),
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """Ratios of texts without words are 0."""
        part, whole = FEATURES[self.feature]
        value = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    column = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        column = F.when(rule_column(rule), number).otherwise(column)
    return column


def _candidates(examples: DataFrame) -> list[tuple[Condition, int, int]]:
    """Each condition at a quantile of the low-quality or the other rows, with the low and other rows that meet it."""
    values = {name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for name, (a, b) in FEATURES.items()}
    quantiles = examples.groupBy("low").agg(
        *(F.percentile_approx(value, _CUTS, 10_000).alias(name) for name, value in values.items())).collect()
    cuts = {name: sorted({cut for row in quantiles for cut in row[name]}) for name in FEATURES}
    bins = F.array(*(
        F.struct(F.lit(name).alias("feature"),
                 F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut <= value)).alias("bin"))
        for name, value in values.items() if cuts[name]))
    if not any(cuts.values()):
        return []
    rows = (examples.select("low", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
            .agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("other")).collect())
    found = []
    for name, thresholds in cuts.items():
        own = [row for row in rows if row["feature"] == name]
        for n, threshold in enumerate(thresholds):
            for above in (True, False):
                met = [row for row in own if (row["bin"] > n) == above]
                found.append((Condition(name, above, threshold), sum(r["low"] for r in met), sum(r["other"] for r in met)))
    return found


def _grown(examples: DataFrame) -> Rule:
    counts = examples.agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("other")).first()
    low, other, rule = counts["low"], counts["other"], ()
    while low and other and len(rule) < MAX_CONDITIONS:
        share = math.log2(low / (low + other))
        gain, condition, low_left, other_left = max(
            ((p * (math.log2(p / (p + n)) - share), c, p, n)
             for c, p, n in _candidates(examples.where(rule_column(rule))) if p),
            default=(0, None, 0, 0))
        if gain <= 1e-9:
            break
        rule, low, other = (*rule, condition), low_left, other_left
    return rule


def learn_rules(examples: DataFrame, workspace: Workspace) -> list[Rule]:
    """An ordered list of rules for low quality from statistics with ``doc_id`` and a boolean ``low``."""
    examples = workspace.save(examples.withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "examples")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = examples.where(first_rule(rules).isNull())
        rule = _grown(left.where(~F.col("prune")))
        if not rule:
            break
        parts = [rule[:n] for n in range(1, len(rule) + 1)]
        checked = left.where("prune").agg(*(
            F.count_if(rule_column(part) & (F.col("low") == low)).alias(f"{kind}_{n}")
            for n, part in enumerate(parts) for kind, low in (("low", True), ("other", False)))).first()
        worth = [(checked[f"low_{n}"] - checked[f"other_{n}"]) / max(1, checked[f"low_{n}"] + checked[f"other_{n}"])
                 for n in range(len(parts))]
        best = worth.index(max(worth))
        if worth[best] < 2 * MIN_PRECISION - 1:
            break
        rules.append(parts[best])
    return rules


def judged_texts(docs: DataFrame, labels: DataFrame, workspace: Workspace) -> DataFrame:
    """One row per document: statistics, ``base_failed``, the ``rule`` met and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0: low); rows without either are
    left out. A text fails the base rules with fewer than 50 words or more
    than half of them in repeated passages; the learned rules judge the rest.
    Without labels no rule is learned. Null texts count as empty. Other
    columns are ignored.
    """
    statistics = text_statistics("text")
    counted = workspace.save(
        docs.select("doc_id", *(column.alias(name) for name, column in statistics.items()))
        .select("doc_id", F.col("of_words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                F.col("of_words.repeated").alias("n_repeat_words"), "n_exclamations", "n_capitals"), "statistics")
    counted = counted.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("low"))
    rules = learn_rules(counted.where(~F.col("base_failed")).join(known, "doc_id"), workspace)
    return (counted.withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
