"""Text reports of mining runs and the three-line comparison file.

The report lists, per section, one line per itemset size: all itemsets of
that size rendered as ``('a', 'b')`` and joined by commas in itemset order.
Sections are ``Candidates:`` and ``Frequent Itemsets:``, sizes are
separated by empty lines, and an empty section has one empty group line.
Each group line holds a whole size class in one string, so reports are for
readable results; large results belong in Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.itemsets import render_tuple, require_text_safe

def report_lines(itemsets: DataFrame) -> DataFrame:
    """(size, n_itemsets, line): one group line per itemset size.

    The rendering runs per row; only the finished strings of one size meet
    in one group, sorted by their itemsets.
    """
    rendered = itemsets.select(
        F.size("itemset").alias("size"), "itemset",
        require_text_safe(F.col("itemset"), render_tuple(F.col("itemset"))).alias("_text"))
    grouped = rendered.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_itemsets"),
        F.array_sort(F.collect_list(F.struct("itemset", "_text"))).alias("_sorted"))
    return grouped.select(
        F.col("size").cast("int").alias("size"), "n_itemsets",
        F.array_join(F.transform("_sorted", lambda x: x["_text"]), ",").alias("line"))


def son_report(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """(line_no, line) of the Candidates / Frequent Itemsets report.

    Sizes are contiguous from 1 (both inputs are closed under subsets), so
    each group line's number follows from its size and the number of
    candidate sizes: line 1 is the title, size k sits on line 2k with a
    blank line after it, and the frequent section starts after the last
    candidate blank. An empty section has one empty group line and no
    blank line ends the report. The numbering runs over the group table
    (one row per section and size), so the whole report is one plan.
    """
    cand = _padded(report_lines(candidates).select("size", "line")).withColumn("section", F.lit(0))
    freq = _padded(report_lines(frequent).select("size", "line")).withColumn("section", F.lit(1))
    everything = Window.partitionBy(F.lit(0))
    groups = (cand.unionByName(freq)
              .withColumn("kc", F.max(F.when(F.col("section") == 0, F.col("size"))).over(everything))
              .withColumn("kf", F.max(F.when(F.col("section") == 1, F.col("size"))).over(everything)))
    size, kc, kf = F.col("size"), F.col("kc"), F.col("kf")
    first_section = F.col("section") == 0

    def row(line_no, line):
        return F.struct(line_no.cast("int").alias("line_no"), line.alias("line"))

    title = F.when(size == 1, row(F.when(first_section, F.lit(1)).otherwise(2 * kc + 2),
                                  F.when(first_section, F.lit("Candidates:")).otherwise(F.lit("Frequent Itemsets:"))))
    body = row(F.when(first_section, 2 * size).otherwise(2 * kc + 1 + 2 * size), F.col("line"))
    blank = F.when(first_section | (size < kf),
                   row(F.when(first_section, 2 * size + 1).otherwise(2 * kc + 2 + 2 * size), F.lit("")))
    rows = groups.select(F.explode(F.array(title, body, blank)).alias("r")).where(F.col("r").isNotNull())
    return rows.select("r.line_no", "r.line")


def _padded(groups: DataFrame) -> DataFrame:
    """Group lines, or a single empty line of size 1 when there is none."""
    placeholder = groups.sparkSession.range(1).select(F.lit(1).alias("size"), F.lit("").alias("line"))
    return groups.unionByName(placeholder.join(groups.select("size"), "size", "left_anti"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write (line_no, line) rows as one text file in line order."""
    lines.coalesce(1).sortWithinPartitions("line_no").select(F.col("line").alias("value")) \
        .write.mode("overwrite").text(path)


def comparison_report(counts: DataFrame, labels: tuple[str, str, str] = ("Task2", "Task3", "Intersection")) -> DataFrame:
    """(line_no, line) rows ``<left label>,n``, ``<right label>,n`` and ``<both label>,n``.

    ``counts`` is the one-row result of a comparison with ``left_count``,
    ``right_count`` and ``intersection``.
    """
    left, right, both = labels
    stacked = counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("line_no"), F.concat(F.lit(left + ","), F.col("left_count").cast("string")).alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.concat(F.lit(right + ","), F.col("right_count").cast("string")).alias("line")),
        F.struct(F.lit(3).alias("line_no"), F.concat(F.lit(both + ","), F.col("intersection").cast("string")).alias("line")),
    )).alias("row"))
    return stacked.select(F.col("row.line_no").cast("int").alias("line_no"), F.col("row.line").alias("line"))
