"""Boilerplate lines by their frequency within a site.

For every site the different pages holding each line are counted and divided
by the site's different pages. A line above the ratio is navigation, a banner
or a notice, not content, and is dropped from all of the site's pages but the
first. Copies of a page count once, so an article is no boilerplate for being
copied. All of it runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

# A site of twenty like sections shows a notice of one of them on a twentieth of its pages.
MAX_RATIO = 0.05
MIN_PAGES = 5


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str, id_col: str, max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``boilerplate``, its lines held by more than ``max_ratio`` of its different pages.

    Each line is a struct of its hash ``line`` and the smallest ``id`` and text
    hash ``page`` among its pages. A line must be on ``min_pages`` pages at
    least, which spares small sites. A page counts once per line, and pages of
    equal text count as one. The list of a site is at most its mean number of
    lines a page divided by ``max_ratio``, however many pages it has.
    """
    rows = pages.select(F.col(site_col).alias("site"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("page"))
    totals = rows.groupBy("site").agg(F.count_distinct("page").alias("n_pages"))
    written = F.filter(_lines("text"), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(written, lambda line: F.xxhash64(line)))
    texts = rows.select("site", "id", "page", hashes.alias("lines")).groupBy("site", "page", "lines").agg(F.min("id").alias("id"))
    counts = (texts.select("site", "id", "page", F.explode("lines").alias("line")).groupBy("site", "line")
              .agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("page").alias("page")).where(F.col("n") >= min_pages))
    return (counts.join(totals, counts["site"].eqNullSafe(totals["site"]))
            .where(F.col("n") > F.lit(max_ratio) * F.col("n_pages"))
            .groupBy(counts["site"]).agg(F.collect_list(F.struct("line", "id", "page")).alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, workspace: Workspace, site_col: str = "source", text_col: str = "text",
                     id_col: str = "doc_id", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Each boilerplate line stays on the site's page of the smallest ``id_col``
    that holds it, so no line is lost to the site, even where near copies make
    up much of it. If none of its pages has an id, it stays on that of the
    smallest text hash. A null site is a site of its own. Null texts stay null
    with no lines, and blank lines are never boilerplate. Other columns are
    kept, except earlier ones named ``n_lines`` or ``n_dropped``. A page left
    without lines keeps its row with an empty text. Lines are compared by
    64-bit hashes.

    The short list of boilerplate is written first, so that Spark knows its
    size and joins it without moving texts where that size allows.
    """
    found = workspace.save(boilerplate_lines(pages, site_col, text_col, id_col, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("site").alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    stays = lambda line: F.coalesce(line["id"] == F.col(id_col), line["id"].isNull() & (line["page"] == F.xxhash64(text_col)))
    dropped = F.transform(F.filter("_boilerplate", lambda line: ~stays(line)), lambda line: line["line"])
    # As the element of an array, the page's list is made once and not for each of its lines.
    kept = F.transform(F.array(dropped), lambda hashes: F.filter(
        _lines(text_col), lambda line: ~F.array_contains(hashes, F.xxhash64(line))))[0]
    lines = F.coalesce(F.size(_lines(text_col)), F.lit(0))
    joined = pages.join(found, pages[site_col].eqNullSafe(found["_site"]), "left").withColumn(
        "_kept", F.when(F.col("_boilerplate").isNotNull() & F.col(text_col).isNotNull(), kept))
    return joined.select(
        *(F.coalesce(F.array_join("_kept", "\n"), pages[c]).alias(c) if c == text_col else pages[c]
          for c in pages.columns if c not in ("n_lines", "n_dropped")),
        F.when(F.col(text_col).isNull(), 0).otherwise(lines).alias("n_lines"),
        F.coalesce(lines - F.size("_kept"), F.lit(0)).alias("n_dropped"))
